SELECT row_number() OVER (ORDER BY tried_rate DESC, method ASC) AS rank, method, channel, customers, tried_rate,
       CASE WHEN z.zero = 0 THEN 0.0 ELSE CAST(100 AS DOUBLE) * z.failed / z.zero END AS overall_rate
FROM payment_total, zero_split z WHERE customers >= 100
