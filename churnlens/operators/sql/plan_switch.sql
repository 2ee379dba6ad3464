, owned AS (
    SELECT DISTINCT cid, subscription_id, churn_date, coalesce(nullif(offer_type, ''), 'Unknown') AS offer_type,
           coalesce(nullif(payment_method, ''), 'Unknown') AS payment_method
    FROM cohort
), next_ones AS (
    SELECT o.*, coalesce(nullif(s.Offer_type, ''), 'Unknown') AS new_offer_type,
           coalesce(nullif(s.Payment_method, ''), 'Unknown') AS new_payment_method
    FROM owned o JOIN subscriptions s
      ON s.Customer_External_ID = o.cid AND s.Subscription_ID <> o.subscription_id
     AND CAST(s.Subscription_start_date AS DATE) - o.churn_date BETWEEN 1 AND 90
    QUALIFY rank() OVER (PARTITION BY o.cid, o.subscription_id, o.churn_date, o.offer_type, o.payment_method
                         ORDER BY CAST(s.Subscription_start_date AS DATE)) = 1
), returned AS (
    SELECT offer_type, payment_method, count(DISTINCT cid) AS returned FROM next_ones GROUP BY 1, 2
)
SELECT n.offer_type, n.payment_method, new_offer_type, new_payment_method, count(DISTINCT cid) AS customers, returned,
       100.0::DOUBLE * count(DISTINCT cid) / returned AS move_share
FROM next_ones n JOIN returned r ON r.offer_type = n.offer_type AND r.payment_method = n.payment_method
WHERE n.offer_type <> new_offer_type OR n.payment_method <> new_payment_method
GROUP BY 1, 2, 3, 4, returned
