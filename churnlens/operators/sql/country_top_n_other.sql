SELECT rank, country, customers, CASE WHEN z.zero = 0 THEN 0.0 ELSE CAST(100 AS DOUBLE) * customers / z.zero END AS share
FROM (
    SELECT rank, country, customers FROM ranked_countries WHERE rank <= 12
    UNION ALL
    SELECT 13, 'All other (' || CAST(count(*) AS VARCHAR) || ' entries)',
           (SELECT zero FROM zero_split) - (SELECT sum(customers) FROM ranked_countries WHERE rank <= 12)
    FROM ranked_countries WHERE rank > 12
    HAVING count(*) > 0
       AND (SELECT zero FROM zero_split) - (SELECT sum(customers) FROM ranked_countries WHERE rank <= 12) > 0
) t, zero_split z
