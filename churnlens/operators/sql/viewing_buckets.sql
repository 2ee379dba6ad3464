SELECT ord, bucket, win_customers, any_customers FROM viewing_buckets
