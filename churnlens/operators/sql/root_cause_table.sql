SELECT o.ord, o.cause, e.label, e.root_cause, e.first_check, s.customers, s.sessions,
       coalesce((SELECT list(country ORDER BY rank) FROM cause_top t WHERE t."primary" = o.cause AND t.rank <= 4), []) AS top_countries
FROM (VALUES (1, 'entitlement'), (2, 'silent'), (3, 'ios'), (4, 'cdn'), (5, 'drm')) o(ord, cause)
JOIN cause_summary s ON s."primary" = o.cause AND s.customers > 0
LEFT JOIN error_causes e ON e.cause = o.cause
