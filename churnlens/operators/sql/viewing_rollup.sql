SELECT z.total,
       b2.any_customers + b3.any_customers AS low_viewing,
       b1.any_customers + b2.any_customers + b3.any_customers AS low_or_none,
       b4.win_customers AS win_over_10, b4.any_customers AS any_over_10, b1.win_customers AS win_none,
       (SELECT sum(customers) FROM viewing_patterns WHERE pattern IN ('Sub window only', 'Both')) AS watched_in_churned,
       (SELECT customers FROM viewing_patterns WHERE pattern = 'Outside window only') AS earlier_only,
       CASE WHEN z.total = 0 THEN 0.0 ELSE CAST(100 AS DOUBLE) * (b2.any_customers + b3.any_customers) / z.total END AS low_share
FROM zero_split z, viewing_buckets b1, viewing_buckets b2, viewing_buckets b3, viewing_buckets b4
WHERE b1.ord = 1 AND b2.ord = 2 AND b3.ord = 3 AND b4.ord = 4
