SELECT rank, method, country_hint, customers, sum(customers) OVER () AS top_total,
       CASE WHEN z.zero = 0 THEN 0.0 ELSE CAST(100 AS DOUBLE) * sum(customers) OVER () / z.zero END AS top_share
FROM (SELECT method, country_hint, customers, row_number() OVER (ORDER BY customers DESC, method ASC) AS rank
      FROM payment_total WHERE channel = 'partner') t, zero_split z
WHERE rank <= 4
