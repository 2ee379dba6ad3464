, counted AS (
    SELECT * EXCLUDE (side), count(CASE WHEN side = 'new' THEN 1 END) AS now, count(CASE WHEN side = 'old' THEN 1 END) AS was
    FROM (SELECT *, 'new' AS side FROM subscriptions UNION ALL BY NAME SELECT *, 'old' AS side FROM subscriptions_before)
    GROUP BY ALL
)
SELECT 'kept' AS change, least(was, now) AS copies, * EXCLUDE (was, now) FROM counted WHERE was > 0 AND now > 0
UNION ALL
SELECT 'added', now - was, * EXCLUDE (was, now) FROM counted WHERE now > was
UNION ALL
SELECT 'removed', was - now, * EXCLUDE (was, now) FROM counted WHERE was > now
