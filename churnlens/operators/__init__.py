"""DataFrame operators of the churn report, each keyed by report period."""
