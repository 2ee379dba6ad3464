"""Fixed vocabularies of the churn report: bucket labels and their order, cause orders and segment texts."""

# Viewing buckets by play time, in report order.
VIEWING_BUCKETS = ["No viewing", "0-1 min", "1-10 min", ">10 min"]
# Upper edges of the viewing buckets in milliseconds (1 and 10 minutes).
ONE_MINUTE_MS = 60_000
TEN_MINUTES_MS = 600_000

# Viewing patterns, in report order.
VIEWING_PATTERNS = ["Sub window only", "Both", "Outside window only", "No viewing"]

# Days from last login to the period end, in report order.
LOGIN_BUCKETS = ["Never logged in", "Within 7 days", "8-30 days", "31-90 days", "91-180 days", "180+ days"]

# Subscription age at the period end: (label, first day, last day), closed ranges, in report order.
AGE_BUCKETS = [
    ("0-7 days", 0, 7),
    ("8-30 days", 8, 30),
    ("31-90 days", 31, 90),
    ("91-180 days", 91, 180),
    ("181-365 days", 181, 365),
    ("365+ days", 366, 1_000_000),
]
# An age bucket whose last day reaches this many days has no meaningful start-date span.
OPEN_AGE_BUCKET_DAYS = 1000

# Attempts (sessions) per customer who tried, in report order.
RETRY_BUCKETS = ["1 attempt", "2-3", "4-10", "11-50", "50+"]
HEAVY_RETRY_BUCKETS = ["11-50", "50+"]

# Failure causes named on the root-cause table, in table order.
ROOT_CAUSE_ORDER = ["entitlement", "silent", "ios", "cdn", "drm"]

# Recommended actions: cause and how many of its top countries the action names, in action order.
ACTION_COUNTRIES = [("entitlement", 4), ("silent", 5), ("cdn", 3), ("drm", 3), ("ios", 4), ("other", 0)]

# Causes a repeating-problem hot spot can belong to.
HOTSPOT_CAUSES = ["entitlement", "silent", "ios", "cdn", "drm"]
HOTSPOT_MIN_SESSIONS = 50
HOTSPOT_MIN_PER_CUSTOMER = 10

# Segments of the no-viewing group that are not failure causes.
DORMANT_SEGMENT = "Dormant, no session"
DORMANT_ROOT_CAUSE = "Disengagement; no session opened"
OTHER_SEGMENT = "Tried, other errors"
TOTAL_SEGMENT = "Total no viewing"

# Country names that are never title-cased.
UNCASED_COUNTRIES = ["Unknown", "Others"]
UNKNOWN = "Unknown"

# Chart sizes: countries shown before "All other", payment methods, partner channels, offers.
TOP_COUNTRIES = 12
TOP_PAYMENT_METHODS = 10
TOP_PARTNERS = 4
TOP_OFFERS = 6
CAUSE_TOP_COUNTRIES = 4

# Tried-rate thresholds: methods shown on the rate chart, and the small-sample band.
RATE_MIN_CUSTOMERS = 100
SMALL_SAMPLE_MIN_CUSTOMERS = 20

# Headline thresholds.
USUAL_ZERO_SHARE = (0.17, 0.23)
LONG_SILENT_SHARE = 0.5
WAVE_SHARE = 0.5
HEAVY_RETRY_SHARE = 0.45
