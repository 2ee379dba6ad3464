SELECT b.country, b.customers, CASE WHEN z.zero = 0 THEN 0.0 ELSE CAST(100 AS DOUBLE) * b.customers / z.zero END AS share
FROM by_country b, zero_split z
