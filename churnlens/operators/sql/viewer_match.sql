, months AS (
    SELECT CAST(unnest(generate_series(date_trunc('month', DATE '${history}'), DATE '${end}', INTERVAL 1 MONTH)) AS DATE) AS month
), subscribers AS (
    SELECT DISTINCT m.month, t.cid
    FROM months m JOIN all_terms t
      ON greatest(m.month, DATE '${history}', t.sub_start)
         <= least(CAST(m.month + INTERVAL 1 MONTH AS DATE) - 1, DATE '${end}', coalesce(t.term_end, DATE '${end}'))
), viewers AS (
    SELECT DISTINCT CAST(date_trunc('month', session_date) AS DATE) AS month, viewerId FROM usable
)
SELECT coalesce(s.month, v.month) AS month, count(CASE WHEN s.cid = v.viewerId THEN 1 END) AS "both",
       count(CASE WHEN v.viewerId IS NULL THEN 1 END) AS only_subscribed, count(CASE WHEN s.cid IS NULL THEN 1 END) AS only_viewing
FROM subscribers s FULL JOIN viewers v ON s.month = v.month AND s.cid = v.viewerId
GROUP BY 1
