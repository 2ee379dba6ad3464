, extra AS (
    SELECT Subscription_ID, unnest(range(1, copies)) AS copy
    FROM (SELECT *, count(*) AS copies FROM subscriptions GROUP BY ALL)
), clashing AS (
    SELECT Subscription_ID FROM subscriptions GROUP BY 1
    HAVING count(DISTINCT coalesce(Subscription_type_gp_${grace}, '(none)')) > 1
), issues AS (
    SELECT 'no_customer' AS issue, Subscription_ID AS id FROM subscriptions
    WHERE Customer_External_ID IS NULL OR trim(Customer_External_ID, ' ') IN ('', 'null')
    UNION ALL SELECT 'no_flag', Subscription_ID FROM subscriptions
    WHERE non_commercial IS NULL OR daily_weekly_flag IS NULL OR promo IS NULL
    UNION ALL SELECT 'no_start', Subscription_ID FROM subscriptions WHERE Subscription_start_date IS NULL
    UNION ALL SELECT 'no_churn_date', Subscription_ID FROM subscriptions
    WHERE Subscription_type_gp_${grace} = 'churned' AND Subscription_calender_date_gp_${grace} IS NULL
    UNION ALL SELECT 'repeated', Subscription_ID FROM extra
    UNION ALL SELECT 'conflict', Subscription_ID FROM subscriptions
    WHERE Subscription_ID IN (SELECT Subscription_ID FROM clashing)
)
SELECT k.issue, count(i.id) AS affected_rows, count(DISTINCT i.id) AS subscriptions,
       coalesce(100.0::DOUBLE * count(i.id) / nullif((SELECT count(*) FROM subscriptions), 0), 0) AS row_share
FROM (SELECT unnest(['no_customer', 'no_flag', 'no_start', 'no_churn_date', 'repeated', 'conflict']) AS issue) k
LEFT JOIN issues i ON i.issue = k.issue
GROUP BY k.issue
