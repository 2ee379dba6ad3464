SELECT method, customers, tried_rate,
       row_number() OVER (ORDER BY tried_rate DESC, method ASC) = 1 AS is_max
FROM payment_total
WHERE customers >= 20 AND customers < 100
  AND tried_rate > (SELECT tried_rate FROM channel_rates WHERE channel = 'app')
