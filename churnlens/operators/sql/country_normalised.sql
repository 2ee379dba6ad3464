SELECT n.country, n.customers, CASE WHEN z.zero = 0 THEN 0.0 ELSE CAST(100 AS DOUBLE) * n.customers / z.zero END AS share
FROM normalised n, zero_split z
