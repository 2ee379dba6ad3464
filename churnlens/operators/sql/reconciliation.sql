SELECT check_id, "check", CAST(actual AS BIGINT) AS actual, CAST(expected AS BIGINT) AS expected, actual = expected AS ok
FROM (
    SELECT 1 AS check_id, 'window buckets add to total' AS "check", (SELECT sum(win_customers) FROM viewing_buckets) AS actual, (SELECT total FROM zero_split) AS expected
    UNION ALL SELECT 2, 'any-viewing buckets add to total', (SELECT sum(any_customers) FROM viewing_buckets), (SELECT total FROM zero_split)
    UNION ALL SELECT 3, 'watching types add to total', (SELECT sum(customers) FROM viewing_patterns), (SELECT total FROM zero_split)
    UNION ALL SELECT 4, 'no-viewing = earlier-only + none in window', (SELECT win_customers FROM viewing_buckets WHERE ord = 1),
                    (SELECT sum(customers) FROM viewing_patterns WHERE pattern IN ('Outside window only', 'No viewing'))
    UNION ALL SELECT 5, 'login buckets add to no-viewing group', coalesce((SELECT sum(customers) FROM login_recency), 0), (SELECT zero FROM zero_split)
    UNION ALL SELECT 6, 'cause customers add to tried', coalesce((SELECT sum(customers) FROM cause_summary), 0), (SELECT failed FROM zero_split)
    UNION ALL SELECT 7, 'retry customers add to tried', coalesce((SELECT sum(customers) FROM retry_buckets), 0), (SELECT failed FROM zero_split)
)
