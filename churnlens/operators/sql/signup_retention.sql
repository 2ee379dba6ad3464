, firsts AS (
    SELECT Customer_External_ID AS cid, min(CAST(Subscription_start_date AS DATE)) AS first_day
    FROM subscriptions
    WHERE non_commercial <> 1 AND daily_weekly_flag <> 1 AND promo <> 1
      AND Customer_External_ID IS NOT NULL AND trim(Customer_External_ID) NOT IN ('', 'null')
    GROUP BY 1 HAVING min(CAST(Subscription_start_date AS DATE)) BETWEEN DATE '${history}' AND DATE '${end}'
), months AS (
    SELECT cid, CAST(date_trunc('month', first_day) AS DATE) AS start_month FROM firsts
), grid AS (
    SELECT start_month, customers,
           unnest(range(0, CAST(date_diff('month', start_month, DATE '${end}') AS BIGINT) + 1)) AS month_no
    FROM (SELECT start_month, count(*) AS customers FROM months GROUP BY 1)
), active AS (
    SELECT m.start_month, date_diff('month', m.start_month, u.session_date) AS month_no, count(DISTINCT m.cid) AS active
    FROM months m JOIN usable u ON u.viewerId = m.cid AND u.play_ms > 0
    GROUP BY 1, 2
)
SELECT g.start_month, CAST(g.month_no AS INT) AS month_no, g.customers, coalesce(a.active, 0) AS active,
       100.0::DOUBLE * coalesce(a.active, 0) / g.customers AS active_share
FROM grid g LEFT JOIN active a ON a.start_month = g.start_month AND a.month_no = g.month_no
