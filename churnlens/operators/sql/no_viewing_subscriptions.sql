SELECT cid, subscription_id, sub_start, churn_date, last_login, country, payment_method, offer_type, dir_indir, tried FROM nvd
