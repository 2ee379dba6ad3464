SELECT (SELECT count(DISTINCT cid) FROM cohort) AS customers,
       (SELECT count(*) FROM cohort) AS subscription_rows,
       (SELECT count(*) FROM (SELECT DISTINCT cid, subscription_id, sub_start FROM cohort)) AS distinct_subscriptions,
       (SELECT count(*) FROM (SELECT cid FROM (SELECT DISTINCT cid, sub_start FROM cohort)
                              GROUP BY cid HAVING count(*) > 1)) AS multi_start_customers
