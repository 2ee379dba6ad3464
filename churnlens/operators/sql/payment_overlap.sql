SELECT coalesce((SELECT sum(no_session) FROM payment_by_tried), 0) AS method_sum, z.nosess,
       coalesce((SELECT sum(no_session) FROM payment_by_tried), 0) - z.nosess AS excess
FROM zero_split z
