SELECT (SELECT country FROM ranked_countries WHERE rank = 1) AS first_country,
       (SELECT country FROM ranked_countries WHERE rank = 2) AS second_country,
       coalesce((SELECT sum(customers) FROM ranked_countries WHERE rank <= 2), 0) AS top2,
       coalesce((SELECT sum(customers) FROM ranked_countries WHERE rank <= 4), 0) AS top4,
       CASE WHEN z.zero = 0 THEN 0.0 ELSE CAST(100 AS DOUBLE) * coalesce((SELECT sum(customers) FROM ranked_countries WHERE rank <= 2), 0) / z.zero END AS top2_share,
       CASE WHEN z.zero = 0 THEN 0.0 ELSE CAST(100 AS DOUBLE) * coalesce((SELECT sum(customers) FROM ranked_countries WHERE rank <= 4), 0) / z.zero END AS top4_share
FROM zero_split z
