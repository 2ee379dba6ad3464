, played AS (
    SELECT viewerId, CAST(startdate AS DATE) AS day, lower(country) AS country FROM loaded_all
    WHERE playingunixtimems > 0 AND asset_id NOT IN ('', 'null') AND viewerId NOT IN ('', 'null')
)
SELECT period_id, country, count(DISTINCT viewerId) AS viewers
FROM report_periods JOIN played ON day BETWEEN period_start AND period_end GROUP BY 1, 2
UNION ALL
SELECT period_id, 'all', count(DISTINCT viewerId)
FROM report_periods LEFT JOIN played ON day BETWEEN period_start AND period_end GROUP BY 1
