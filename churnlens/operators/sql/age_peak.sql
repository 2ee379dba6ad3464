SELECT p.bucket, p.customers,
       CASE WHEN z.zero = 0 THEN 0.0 ELSE CAST(100 AS DOUBLE) * p.customers / z.zero END AS share,
       CASE WHEN p.hi < 1000 THEN CAST(DATE '${end}' - p.hi AS DATE) END AS span_from,
       CASE WHEN p.hi < 1000 THEN CAST(DATE '${end}' - p.lo AS DATE) END AS span_to,
       (SELECT sum(customers) FROM subscription_age) AS age_total
FROM age_peak_row p, zero_split z
