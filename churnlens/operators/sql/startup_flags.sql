SELECT coalesce(CAST(startuperror AS VARCHAR), 'NULL') AS flag, count(*) AS sessions, count(DISTINCT viewerId) AS customers
FROM raw WHERE zero_play GROUP BY 1
