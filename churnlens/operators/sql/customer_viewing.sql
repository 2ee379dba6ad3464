SELECT cid, win_mins, out_mins, any_mins, win_bucket, any_bucket, wtype FROM customer_viewing
