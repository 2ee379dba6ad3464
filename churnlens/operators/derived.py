"""Figures derived from the per-group counts: roll-ups, top-n lists, rates, segments and headline flags.

Every function works per ``period_id`` on small aggregated frames, so one job can produce the
figures of many report periods. Missing groups count as 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions import labels as L
from churnlens.functions import vocab


def _sum_if(label: str, values: list[str], value: str, name: str):
    return F.expr(f"sum(CASE WHEN {label} IN ({L.sql_list(values)}) THEN {value} END) AS {name}")


def _filled(periods: DataFrame, agg: DataFrame, columns: list[str]) -> DataFrame:
    """``agg`` with a row for every period and missing sums as 0."""
    return periods.select("period_id").join(agg, "period_id", "left").selectExpr(
        "period_id", *[f"{L.zero_if_null(c)} AS {c}" for c in columns])


def viewing_rollup(buckets: DataFrame, patterns: DataFrame, zero: DataFrame, periods: DataFrame) -> DataFrame:
    b = buckets.groupBy("period_id").agg(
        _sum_if("bucket", ["0-1 min", "1-10 min"], "any_customers", "low_viewing"),
        _sum_if("bucket", ["No viewing"], "any_customers", "any_none"),
        _sum_if("bucket", [">10 min"], "win_customers", "win_over_10"),
        _sum_if("bucket", [">10 min"], "any_customers", "any_over_10"),
        _sum_if("bucket", ["No viewing"], "win_customers", "win_none"),
    )
    p = patterns.groupBy("period_id").agg(
        _sum_if("pattern", ["Sub window only", "Both"], "customers", "watched_in_churned"),
        _sum_if("pattern", ["Outside window only"], "customers", "earlier_only"),
    )
    t = (_filled(periods, b, ["low_viewing", "any_none", "win_over_10", "any_over_10", "win_none"])
         .join(_filled(periods, p, ["watched_in_churned", "earlier_only"]), "period_id")
         .join(zero.select("period_id", "total"), "period_id"))
    return t.selectExpr(
        "period_id", "total", "low_viewing", "low_viewing + any_none AS low_or_none", "win_over_10", "any_over_10",
        "win_none", "watched_in_churned", "earlier_only", f"{L.share('low_viewing', 'total')} AS low_share")


def login_rollup(login: DataFrame, zero: DataFrame, periods: DataFrame) -> DataFrame:
    s = login.groupBy("period_id").agg(
        _sum_if("bucket", ["91-180 days", "180+ days"], "customers", "over_90"),
        _sum_if("bucket", ["Within 7 days", "8-30 days"], "customers", "within_30"),
        _sum_if("bucket", ["Never logged in"], "customers", "never"),
    )
    t = _filled(periods, s, ["over_90", "within_30", "never"]).join(zero.select("period_id", "zero"), "period_id")
    return t.selectExpr("period_id", "over_90", "within_30", "never", "zero",
                        f"{L.share('over_90', 'zero')} AS over_90_share")


def retry_rollup(retry: DataFrame, raw: DataFrame, zero: DataFrame, periods: DataFrame) -> DataFrame:
    s = retry.groupBy("period_id").agg(
        _sum_if("bucket", vocab.HEAVY_RETRY_BUCKETS, "customers", "heavy_customers"),
        _sum_if("bucket", vocab.HEAVY_RETRY_BUCKETS, "sessions", "heavy_sessions"),
        _sum_if("bucket", ["50+"], "customers", "over_50_customers"),
        _sum_if("bucket", ["1 attempt"], "customers", "once_customers"),
    )
    t = (_filled(periods, s, ["heavy_customers", "heavy_sessions", "over_50_customers", "once_customers"])
         .join(raw.selectExpr("period_id", "sessions AS raw_sessions"), "period_id")
         .join(zero.select("period_id", "failed"), "period_id"))
    return t.selectExpr(
        "period_id", "heavy_customers", "heavy_sessions", "over_50_customers", "once_customers",
        f"{L.share('heavy_sessions', 'raw_sessions')} AS heavy_session_share",
        f"{L.share('heavy_customers', 'failed')} AS heavy_customer_share")


def channel_rates(total: DataFrame, periods: DataFrame) -> DataFrame:
    """Two rows per period, 'app' and 'partner': customers, tried, tried_rate; top app method by tried."""
    agg = total.groupBy("period_id", "channel").agg(
        F.expr("sum(customers) AS customers"), F.expr("sum(tried) AS tried"),
        F.expr("min_by(method, struct(-tried, method)) AS top_method"))
    dim = periods.selectExpr("period_id", "explode(array('app', 'partner')) AS channel")
    return dim.join(agg, ["period_id", "channel"], "left").selectExpr(
        "period_id", "channel", f"{L.zero_if_null('customers')} AS customers", f"{L.zero_if_null('tried')} AS tried",
        f"{L.share('coalesce(tried, 0)', 'coalesce(customers, 0)')} AS tried_rate",
        "CASE WHEN channel = 'app' THEN top_method END AS top_method")


def payment_tried_rate(total: DataFrame, zero: DataFrame) -> DataFrame:
    big = total.where(f"customers >= {vocab.RATE_MIN_CUSTOMERS}")
    return big.join(zero.select("period_id", "failed", "zero"), "period_id").selectExpr(
        "period_id",
        "CAST(row_number() OVER (PARTITION BY period_id ORDER BY tried_rate DESC, method ASC) AS INT) AS rank",
        "method", "channel", "customers", "tried_rate", f"{L.share('failed', 'zero')} AS overall_rate")


def small_sample_outlier(total: DataFrame, channels: DataFrame) -> DataFrame:
    app = channels.where("channel = 'app'").selectExpr("period_id", "tried_rate AS app_rate")
    small = total.where(f"customers >= {vocab.SMALL_SAMPLE_MIN_CUSTOMERS} AND customers < {vocab.RATE_MIN_CUSTOMERS}")
    return small.join(app, "period_id").where("tried_rate > app_rate").selectExpr(
        "period_id", "method", "customers", "tried_rate",
        "row_number() OVER (PARTITION BY period_id ORDER BY tried_rate DESC, method ASC) = 1 AS is_max")


def payment_overlap(by_tried: DataFrame, zero: DataFrame, periods: DataFrame) -> DataFrame:
    s = by_tried.groupBy("period_id").agg(F.expr("sum(no_session) AS method_sum"))
    return _filled(periods, s, ["method_sum"]).join(zero.select("period_id", "nosess"), "period_id").selectExpr(
        "period_id", "method_sum", "nosess", "method_sum - nosess AS excess")


def _ranked(df: DataFrame, order: str) -> DataFrame:
    return df.selectExpr("*", f"CAST(row_number() OVER (PARTITION BY period_id ORDER BY {order}) AS INT) AS rank")


def country_top_n_other(normalised: DataFrame, zero: DataFrame, n: int = vocab.TOP_COUNTRIES) -> DataFrame:
    """The ``n`` largest countries and, when more exist and customers remain, one 'All other (N entries)' row."""
    r = _ranked(normalised, "customers DESC, country ASC")
    top = r.where(f"rank <= {n}").select("period_id", "rank", "country", "customers")
    rest = r.groupBy("period_id").agg(
        F.expr(f"sum(CASE WHEN rank <= {n} THEN customers END) AS top_sum"),
        F.expr(f"count_if(rank > {n}) AS left_out"),
    ).join(zero.select("period_id", "zero"), "period_id")
    other = rest.where("left_out > 0 AND zero - top_sum > 0").selectExpr(
        "period_id", f"{n + 1} AS rank", "format_string('All other (%d entries)', left_out) AS country",
        "CAST(zero - top_sum AS BIGINT) AS customers")
    return top.unionByName(other).join(zero.select("period_id", "zero"), "period_id").selectExpr(
        "period_id", "rank", "country", "customers", f"{L.share('customers', 'zero')} AS share")


def country_concentration(normalised: DataFrame, zero: DataFrame, periods: DataFrame) -> DataFrame:
    agg = _ranked(normalised, "customers DESC, country ASC").groupBy("period_id").agg(
        F.expr("max(CASE WHEN rank = 1 THEN country END) AS first_country"),
        F.expr("max(CASE WHEN rank = 2 THEN country END) AS second_country"),
        F.expr("sum(CASE WHEN rank <= 2 THEN customers END) AS top2"),
        F.expr("sum(CASE WHEN rank <= 4 THEN customers END) AS top4"),
    )
    return periods.select("period_id").join(agg, "period_id", "left").join(
        zero.select("period_id", "zero"), "period_id").selectExpr(
        "period_id", "first_country", "second_country",
        f"{L.zero_if_null('top2')} AS top2", f"{L.zero_if_null('top4')} AS top4",
        f"{L.share(L.zero_if_null('top2'), 'zero')} AS top2_share",
        f"{L.share(L.zero_if_null('top4'), 'zero')} AS top4_share")


def payment_top_n(total: DataFrame, by_tried: DataFrame, n: int = vocab.TOP_PAYMENT_METHODS) -> DataFrame:
    r = _ranked(total, "customers DESC, method ASC").where(f"rank <= {n}").select(
        "period_id", "rank", "method", "customers")
    split = by_tried.selectExpr("period_id", "method", "no_session", "tried AS tried_customers")
    return r.join(split, ["period_id", "method"], "left").selectExpr(
        "period_id", "rank", "method", "customers", "no_session", "tried_customers AS tried")


def top_partners(total: DataFrame, zero: DataFrame, n: int = vocab.TOP_PARTNERS) -> DataFrame:
    r = _ranked(total.where("channel = 'partner'"), "customers DESC, method ASC").where(f"rank <= {n}")
    return r.join(zero.select("period_id", "zero"), "period_id").selectExpr(
        "period_id", "rank", "method", "country_hint", "customers",
        "CAST(sum(customers) OVER (PARTITION BY period_id) AS BIGINT) AS top_total", "zero"
    ).selectExpr("period_id", "rank", "method", "country_hint", "customers", "top_total",
                 f"{L.share('top_total', 'zero')} AS top_share")


def age_peak(age: DataFrame, zero: DataFrame, periods: DataFrame) -> DataFrame:
    """The age bucket with most customers (ties to the lowest ord), its share and start-date span.

    No row when no bucket has customers; the span is null for the open-ended oldest bucket.
    """
    agg = age.groupBy("period_id").agg(
        F.expr("min_by(struct(bucket, customers, lo, hi), struct(-customers, ord)) AS peak"),
        F.expr("CAST(sum(customers) AS BIGINT) AS age_total"),
    )
    j = agg.join(zero.select("period_id", "zero"), "period_id").join(
        periods.select("period_id", "period_end"), "period_id")
    open_ended = f"peak.hi >= {vocab.OPEN_AGE_BUCKET_DAYS}"
    return j.selectExpr(
        "period_id", "peak.bucket AS bucket", "CAST(peak.customers AS BIGINT) AS customers",
        f"{L.share('peak.customers', 'zero')} AS share",
        f"CASE WHEN NOT ({open_ended}) THEN date_sub(period_end, peak.hi) END AS span_from",
        f"CASE WHEN NOT ({open_ended}) THEN date_sub(period_end, peak.lo) END AS span_to",
        "age_total")


def direct_indirect(offers: DataFrame, periods: DataFrame) -> DataFrame:
    agg = offers.groupBy("period_id").agg(
        F.expr("sum(customers) AS offer_total"),
        F.expr("sum(CASE WHEN lower(dir_indir) = 'indirect' THEN customers END) AS indirect"))
    return _filled(periods, agg, ["offer_total", "indirect"]).selectExpr(
        "period_id", "offer_total", "indirect", "offer_total - indirect AS direct",
        f"{L.share('indirect', 'offer_total')} AS indirect_share",
        f"{L.share('offer_total - indirect', 'offer_total')} AS direct_share")


def repeat_hotspots(by_country: DataFrame) -> DataFrame:
    """Cause x country rows where few customers make many failed sessions; ``is_top`` marks the worst."""
    hot = by_country.where(
        f"primary IN ({L.sql_list(vocab.HOTSPOT_CAUSES)}) AND customers > 0 "
        f"AND sessions >= {vocab.HOTSPOT_MIN_SESSIONS} AND sessions >= customers * {vocab.HOTSPOT_MIN_PER_CUSTOMER}")
    return hot.selectExpr(
        "period_id", "primary", "country", "customers", "sessions",
        "CAST(sessions AS DOUBLE) / customers AS per_customer",
        f"{L.country_display('country')} AS shown",
    ).selectExpr(
        "period_id", "primary", "country", "customers", "sessions", "per_customer",
        "row_number() OVER (PARTITION BY period_id ORDER BY per_customer DESC, shown DESC, customers DESC, "
        "sessions DESC, primary ASC, country ASC) = 1 AS is_top")


def _cause_order(periods: DataFrame, causes: list[tuple]) -> DataFrame:
    """Per period one row per cause: (period_id, ord, cause, k)."""
    structs = ", ".join(f"named_struct('ord', {i}, 'cause', {L.sql_text(c)}, 'k', {k})"
                        for i, (c, k) in enumerate(causes, 1))
    return periods.selectExpr("period_id", f"inline(array({structs}))")


def root_cause_table(summary: DataFrame, error_causes: DataFrame, periods: DataFrame,
                     k: int = vocab.CAUSE_TOP_COUNTRIES) -> DataFrame:
    s = summary.where("customers > 0").selectExpr(
        "period_id", "primary AS cause", "customers", "sessions",
        f"transform(slice(countries, 1, {int(k)}), c -> c.country) AS top_countries")
    ec = error_causes.select("cause", "label", "root_cause", "first_check")
    return (
        _cause_order(periods, [(c, k) for c in vocab.ROOT_CAUSE_ORDER])
        .join(s, ["period_id", "cause"], "inner")
        .join(ec, "cause", "left")
        .selectExpr("period_id", "ord", "cause", "label", "root_cause", "first_check", "customers", "sessions",
                    "top_countries")
    )


def segment_summary(summary: DataFrame, zero: DataFrame) -> DataFrame:
    """Dormant, each named cause in named_rank order, other errors (when above 0), and the total."""
    z = zero.select("period_id", "zero", "total", "nosess")
    dormant = z.selectExpr("period_id", "0 AS pos", f"{L.sql_text(vocab.DORMANT_SEGMENT)} AS segment",
                           "nosess AS customers", f"{L.sql_text(vocab.DORMANT_ROOT_CAUSE)} AS root_cause")
    named = summary.where("named_rank IS NOT NULL").selectExpr(
        "period_id", "named_rank AS pos", "label AS segment", "customers", "root_cause")
    other = summary.where("primary = 'other' AND customers > 0").selectExpr(
        "period_id", "1000 AS pos", f"{L.sql_text(vocab.OTHER_SEGMENT)} AS segment", "customers", "root_cause")
    total = z.selectExpr("period_id", "1001 AS pos", f"{L.sql_text(vocab.TOTAL_SEGMENT)} AS segment",
                         "zero AS customers", "CAST(NULL AS STRING) AS root_cause")
    rows = dormant.unionByName(named).unionByName(other).unionByName(total)
    return rows.join(z, "period_id").selectExpr(
        "period_id", "CAST(row_number() OVER (PARTITION BY period_id ORDER BY pos) AS INT) AS ord", "segment",
        "CAST(customers AS BIGINT) AS customers",
        f"{L.share('customers', 'zero')} AS share_of_zero", f"{L.share('customers', 'total')} AS share_of_total",
        "root_cause")


def action_triggers(summary: DataFrame, error_causes: DataFrame, periods: DataFrame) -> DataFrame:
    """Causes present this period in action order, each with its action and the countries to name."""
    s = summary.where("customers > 0").selectExpr("period_id", "primary AS cause", "customers", "countries")
    ec = error_causes.selectExpr("cause", "first_check AS action")
    shown = L.country_display("c.country")
    return (
        _cause_order(periods, vocab.ACTION_COUNTRIES)
        .join(s, ["period_id", "cause"], "inner")
        .join(ec, "cause", "left")
        .selectExpr("period_id", "ord", "cause", "action", "customers",
                    f"transform(slice(countries, 1, k), c -> {shown}) AS countries")
    )


def narrative_flags(
    cohort_size: DataFrame,
    zero: DataFrame,
    login: DataFrame,
    channels: DataFrame,
    peak: DataFrame,
    offers: DataFrame,
    retry: DataFrame,
    raw: DataFrame,
) -> DataFrame:
    """The true/false conditions behind the report headlines. A share over a zero denominator is false."""
    ch = channels.groupBy("period_id").agg(
        F.expr("max(CASE WHEN channel = 'app' THEN tried_rate END) AS app_rate"),
        F.expr("max(CASE WHEN channel = 'partner' THEN tried_rate END) AS partner_rate"))
    j = (zero.select("period_id", "total", "zero", "failed", "nosess")
         .join(cohort_size.select("period_id", "multi_start_customers"), "period_id")
         .join(login.select("period_id", "over_90", "never"), "period_id")
         .join(ch, "period_id", "left")
         .join(peak.selectExpr("period_id", "customers AS peak_customers", "age_total"), "period_id", "left")
         .join(offers.select("period_id", "offer_total", "indirect"), "period_id")
         .join(retry.select("period_id", "heavy_sessions"), "period_id")
         .join(raw.selectExpr("period_id", "sessions AS raw_sessions"), "period_id"))

    def above(num: str, den: str, x: float, inclusive: bool = False) -> str:
        op = ">=" if inclusive else ">"
        return f"coalesce({L.ratio(num, den)} {op} {x}, false)"

    lo, hi = vocab.USUAL_ZERO_SHARE
    return j.selectExpr(
        "period_id",
        "nosess > failed AS silent_over_failed",
        f"coalesce({L.ratio('zero', 'total')} BETWEEN {lo} AND {hi}, false) AS zero_share_usual",
        f"{above('over_90', 'zero', vocab.LONG_SILENT_SHARE)} AS mostly_long_silent",
        "coalesce(app_rate, 0.0D) > coalesce(partner_rate, 0.0D) AS app_above_partner",
        f"{above('coalesce(peak_customers, 0)', 'zero', vocab.WAVE_SHARE)} "
        f"AND {above('indirect', 'offer_total', vocab.WAVE_SHARE)} AS acquisition_wave",
        f"{above('heavy_sessions', 'raw_sessions', vocab.HEAVY_RETRY_SHARE, True)} AS heavy_retry_half",
        "never = 0 AS none_never_logged",
        "multi_start_customers > 0 AS has_multi_start",
        "coalesce(age_total, 0) != zero OR offer_total != zero AS counts_overlap",
    )


# The seven reconciliation checks: id, name, left side, right side (columns computed below).
RECONCILIATION_CHECKS = [
    (1, "window buckets add to total", "win_sum", "total"),
    (2, "any-viewing buckets add to total", "any_sum", "total"),
    (3, "watching types add to total", "pattern_sum", "total"),
    (4, "no-viewing = earlier-only + none in window", "win_none", "earlier_or_none"),
    (5, "login buckets add to no-viewing group", "login_sum", "zero"),
    (6, "cause customers add to tried", "cause_sum", "failed"),
    (7, "retry customers add to tried", "retry_sum", "failed"),
]


def reconciliation(
    buckets: DataFrame, patterns: DataFrame, zero: DataFrame, login: DataFrame, summary: DataFrame,
    retry: DataFrame, periods: DataFrame,
) -> DataFrame:
    """The seven reconciliation checks per period; a failed check is a row with ok = false, never an error."""
    b = buckets.groupBy("period_id").agg(
        F.expr("sum(win_customers) AS win_sum"), F.expr("sum(any_customers) AS any_sum"),
        F.expr("sum(CASE WHEN bucket = 'No viewing' THEN win_customers END) AS win_none"))
    p = patterns.groupBy("period_id").agg(
        F.expr("sum(customers) AS pattern_sum"),
        F.expr("sum(CASE WHEN pattern IN ('Outside window only', 'No viewing') THEN customers END) AS earlier_or_none"))
    lg = login.groupBy("period_id").agg(F.expr("sum(customers) AS login_sum"))
    cs = summary.groupBy("period_id").agg(F.expr("sum(customers) AS cause_sum"))
    rt = retry.groupBy("period_id").agg(F.expr("sum(customers) AS retry_sum"))
    t = (periods.select("period_id").join(b, "period_id", "left").join(p, "period_id", "left")
         .join(lg, "period_id", "left").join(cs, "period_id", "left").join(rt, "period_id", "left")
         .join(zero.select("period_id", "total", "zero", "failed"), "period_id"))
    structs = ", ".join(
        f"named_struct('check_id', {i}, 'check', {L.sql_text(name)}, 'actual', {L.zero_if_null(a)}, "
        f"'expected', {L.zero_if_null(e)})"
        for i, name, a, e in RECONCILIATION_CHECKS)
    return t.selectExpr("period_id", f"inline(array({structs}))").selectExpr(
        "period_id", "check_id", "`check`", "actual", "expected", "actual = expected AS ok")
