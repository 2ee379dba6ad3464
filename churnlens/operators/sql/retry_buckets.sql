SELECT ord, bucket, customers, sessions, failed, failed_share FROM retry_buckets
