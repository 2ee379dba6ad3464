SELECT Customer_External_ID AS customer_external_id, Subscription_ID AS subscription_id, 30 AS grace_days,
       Subscription_type_gp_30 AS status, Subscription_calender_date_gp_30 AS churn_date FROM subscriptions
UNION ALL
SELECT Customer_External_ID, Subscription_ID, 60, Subscription_type_gp_60, Subscription_calender_date_gp_60 FROM subscriptions
UNION ALL
SELECT Customer_External_ID, Subscription_ID, 90, Subscription_type_gp_90, Subscription_calender_date_gp_90 FROM subscriptions
