SELECT ord, bucket, customers FROM login_recency
