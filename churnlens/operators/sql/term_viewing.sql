, terms AS (
    SELECT DISTINCT cid, subscription_id, sub_start, term_end FROM all_terms WHERE eligible
), chosen AS (
    SELECT t.*, d.session_date
    FROM (SELECT DISTINCT viewerId, session_date FROM usable) d
    JOIN terms t ON t.cid = d.viewerId AND d.session_date BETWEEN t.sub_start AND coalesce(t.term_end, DATE '${end}')
    QUALIFY row_number() OVER (PARTITION BY t.cid, d.session_date
                               ORDER BY t.sub_start DESC, t.subscription_id DESC, t.term_end DESC NULLS FIRST) = 1
)
SELECT t.cid, t.subscription_id, t.sub_start, t.term_end, CAST(coalesce(sum(u.play_ms), 0) AS BIGINT) AS play_ms,
       count(DISTINCT CASE WHEN u.play_ms > 0 THEN u.session_date END) AS active_days
FROM terms t
LEFT JOIN chosen c ON c.cid = t.cid AND c.subscription_id = t.subscription_id AND c.sub_start = t.sub_start
    AND c.term_end IS NOT DISTINCT FROM t.term_end
LEFT JOIN usable u ON u.viewerId = c.cid AND u.session_date = c.session_date
GROUP BY 1, 2, 3, 4
