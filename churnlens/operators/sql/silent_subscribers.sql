, running AS (
    SELECT cid, max(sub_start) AS sub_start FROM all_terms
    WHERE eligible AND (term_end IS NULL OR term_end >= DATE '${end}') GROUP BY 1
), logins AS (
    SELECT Customer_External_ID AS cid, max(CAST(Last_login_date AS DATE)) AS last_login FROM subscriptions GROUP BY 1
), plays AS (
    SELECT viewerId, max(session_date) AS last_play FROM usable WHERE play_ms > 0 GROUP BY 1
)
SELECT r.cid, l.last_login, p.last_play,
       CAST(DATE '${end}' - greatest(coalesce(l.last_login, r.sub_start), r.sub_start) AS INT) AS silent_days
FROM running r JOIN logins l ON l.cid = r.cid LEFT JOIN plays p ON p.viewerId = r.cid
WHERE DATE '${end}' - greatest(coalesce(l.last_login, r.sub_start), r.sub_start) >= 14
