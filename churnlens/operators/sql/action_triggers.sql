SELECT o.ord, o.cause, e.first_check AS action, s.customers,
       coalesce((SELECT list(CASE WHEN country IN ('Unknown', 'Others') OR length(country) = 0 THEN country
                ELSE array_to_string(list_transform(range(1, length(country) + 1), lambda i:
                     CASE WHEN i = 1 OR NOT regexp_matches(substring(country, i - 1, 1), '\p{L}')
                          THEN upper(substring(country, i, 1)) ELSE lower(substring(country, i, 1)) END), '') END
                ORDER BY rank)
                 FROM cause_top t WHERE t."primary" = o.cause AND t.rank <= o.k), []) AS countries
FROM (VALUES (1, 'entitlement', 4), (2, 'silent', 5), (3, 'cdn', 3), (4, 'drm', 3), (5, 'ios', 4), (6, 'other', 0)) o(ord, cause, k)
JOIN cause_summary s ON s."primary" = o.cause AND s.customers > 0
LEFT JOIN error_causes e ON e.cause = o.cause
