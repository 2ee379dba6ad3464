, scored AS (
    SELECT Customer_External_ID AS cid, bool_or(Subscription_type_gp_${grace} = 'churned') AS has_left,
           min(Subscription_calender_date_gp_${grace}) - ${grace} AS ended,
           min(lower(trim(coalesce(Country, '')))) AS country, min(coalesce(Payment_method, '')) AS method
    FROM subscriptions
    WHERE non_commercial <> 1 AND daily_weekly_flag <> 1 AND promo <> 1 AND Subscription_type_gp_${grace} IS NOT NULL
      AND Customer_External_ID IS NOT NULL AND trim(Customer_External_ID) NOT IN ('', 'null')
      AND Subscription_calender_date_gp_${grace} BETWEEN DATE '${start}' AND DATE '${end}'
    GROUP BY 1
), engaged AS (
    SELECT s.*,
           EXISTS (SELECT 1 FROM loaded l WHERE l.viewerId = s.cid AND (l.playingunixtimems IS NULL OR l.playingunixtimems <= 0)
                   AND CAST(l.startdate AS DATE) BETWEEN s.ended - 30 AND s.ended - 1) AS failure,
           NOT EXISTS (SELECT 1 FROM usable u WHERE u.viewerId = s.cid AND u.play_ms > 0
                       AND u.session_date BETWEEN s.ended - 30 AND s.ended - 1) AS silence,
           2 * coalesce((SELECT sum(play_ms) FROM usable u WHERE u.viewerId = s.cid
                         AND u.session_date BETWEEN s.ended - 30 AND s.ended - 1), 0)
             < coalesce((SELECT sum(play_ms) FROM usable u WHERE u.viewerId = s.cid
                         AND u.session_date BETWEEN s.ended - 60 AND s.ended - 31), 0) AS fading
    FROM scored s
    WHERE (SELECT sum(play_ms) FROM usable u WHERE u.viewerId = s.cid AND u.session_date < s.ended) > 600000
), compared AS (
    SELECT * FROM engaged e WHERE (SELECT count(DISTINCT has_left) FROM engaged o WHERE o.country = e.country AND o.method = e.method) = 2
), signs AS (
    SELECT 'failure' AS sign, *, failure AS shown FROM compared UNION ALL SELECT 'silence', *, silence FROM compared
    UNION ALL SELECT 'fading', *, fading FROM compared
), groups AS (
    SELECT sign, country, method, count(CASE WHEN has_left THEN 1 END) AS n,
           100.0::DOUBLE * count(CASE WHEN has_left AND shown THEN 1 END) AS left_shown,
           100.0::DOUBLE * count(CASE WHEN NOT has_left AND shown THEN 1 END) / count(CASE WHEN NOT has_left THEN 1 END) AS stayed_percent,
           count(CASE WHEN NOT has_left THEN 1 END) AS stayed
    FROM signs GROUP BY 1, 2, 3
)
SELECT s.sign, CAST(coalesce(sum(n), 0) AS BIGINT) AS left_customers, CAST(coalesce(sum(stayed), 0) AS BIGINT) AS stayed_customers,
       sum(left_shown) / sum(n) AS left_share, sum(n * stayed_percent) / sum(n) AS stayed_share,
       sum(left_shown) / sum(n) - sum(n * stayed_percent) / sum(n) AS difference
FROM (VALUES ('failure'), ('silence'), ('fading')) s(sign) LEFT JOIN groups g ON g.sign = s.sign GROUP BY 1
