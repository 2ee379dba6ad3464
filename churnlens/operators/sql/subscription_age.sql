SELECT ord, bucket, lo, hi, customers FROM subscription_age
