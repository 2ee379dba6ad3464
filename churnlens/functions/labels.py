"""Expressions that label rows: buckets, patterns, error causes, names and safe ratios.

Each function takes column names (or SQL expressions) and returns Spark SQL expression text, so a
whole projection is sent to the JVM in one call (``selectExpr`` / ``F.expr``). All are built-in
expressions and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnlens.functions import vocab


def sql_text(value: str) -> str:
    """A Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_list(values) -> str:
    return ", ".join(sql_text(v) for v in values)


def viewing_bucket(ms: str) -> str:
    """Bucket of a play time in integer milliseconds; exact at the 1 and 10 minute edges."""
    return (f"CASE WHEN {ms} <= 0 THEN 'No viewing' WHEN {ms} <= {vocab.ONE_MINUTE_MS} THEN '0-1 min' "
            f"WHEN {ms} <= {vocab.TEN_MINUTES_MS} THEN '1-10 min' ELSE '>10 min' END")


def viewing_pattern(win_ms: str, out_ms: str) -> str:
    """Where a customer watched: only in the churned subscription, only before it, both, or not at all.

    Anything that is not one of the three clean cases (for example a negative total) is 'Both'.
    """
    return (f"CASE WHEN {win_ms} > 0 AND {out_ms} = 0 THEN 'Sub window only' "
            f"WHEN {win_ms} = 0 AND {out_ms} > 0 THEN 'Outside window only' "
            f"WHEN {win_ms} = 0 AND {out_ms} = 0 THEN 'No viewing' ELSE 'Both' END")


def login_bucket(period_end: str, last_login: str) -> str:
    """Days from last login to the period end; a login after the end counts as within 7 days."""
    days = f"datediff({period_end}, {last_login})"
    return (f"CASE WHEN {last_login} IS NULL THEN 'Never logged in' WHEN {days} <= 7 THEN 'Within 7 days' "
            f"WHEN {days} <= 30 THEN '8-30 days' WHEN {days} <= 90 THEN '31-90 days' "
            f"WHEN {days} <= 180 THEN '91-180 days' ELSE '180+ days' END")


def age_bucket_index(period_end: str, sub_start: str) -> str:
    """1-based index into AGE_BUCKETS of the subscription age at the period end; null when in no bucket."""
    age = f"datediff({period_end}, {sub_start})"
    arms = " ".join(f"WHEN {age} BETWEEN {lo} AND {hi} THEN {i}"
                    for i, (_, lo, hi) in enumerate(vocab.AGE_BUCKETS, start=1))
    return f"CASE {arms} END"


def retry_bucket(attempts: str) -> str:
    return (f"CASE WHEN {attempts} = 1 THEN '1 attempt' WHEN {attempts} <= 3 THEN '2-3' "
            f"WHEN {attempts} <= 10 THEN '4-10' WHEN {attempts} <= 50 THEN '11-50' ELSE '50+' END")


def classify_error(errorlist: str) -> str:
    """Failure cause read from a player error text; the first matching rule wins.

    Case never matters; only spaces count as blank; tokens match inside longer tokens.
    """
    e = f"upper(coalesce({errorlist}, ''))"
    return (f"CASE WHEN trim({e}) = '' THEN 'silent' "
            f"WHEN contains({e}, 'NOT_ENTITLED') THEN 'entitlement' "
            f"WHEN contains({e}, 'DRM') THEN 'drm' "
            f"WHEN contains({e}, 'NSURLERRORDOMAIN') OR contains({e}, '-1102') THEN 'ios' "
            f"WHEN contains({e}, 'DASH MANIFEST') OR contains({e}, '403') THEN 'cdn' "
            f"ELSE 'other' END")


def startup_flag(startuperror: str) -> str:
    """Start-up error flag as text ('1', '0'); unknown is 'NULL'."""
    return f"coalesce(CAST(CAST({startuperror} AS BIGINT) AS STRING), 'NULL')"


def zero_play(play_ms: str) -> str:
    """A session that played nothing: play time null or not positive."""
    return f"({play_ms} IS NULL OR {play_ms} <= 0)"


def missing_text(value: str) -> str:
    """An id that is absent: null, empty or the text 'null' (exact, untrimmed)."""
    return f"({value} IS NULL OR {value} IN ('', 'null'))"


def unknown_if_blank(value: str) -> str:
    """Null and '' become 'Unknown'; every other value is kept exactly."""
    return f"CASE WHEN {value} IS NULL OR {value} = '' THEN {sql_text(vocab.UNKNOWN)} ELSE {value} END"


def title_case(value: str) -> str:
    """Title case by letters: a letter is upper case when it starts the text or follows a non-letter.

    "côte d'ivoire" gives "Côte D'Ivoire" and 'guinea-bissau' gives 'Guinea-Bissau'. Spaces are kept.
    """
    s = value
    letter = "'\\\\p{L}'"
    return (f"CASE WHEN length({s}) > 0 THEN array_join(transform(sequence(1, length({s})), i -> "
            f"CASE WHEN i = 1 OR NOT substring({s}, i - 1, 1) RLIKE {letter} "
            f"THEN upper(substring({s}, i, 1)) ELSE lower(substring({s}, i, 1)) END), '') ELSE {s} END")


def country_display(value: str) -> str:
    """Country name as shown on the report: title-cased except 'Unknown' and 'Others'."""
    return f"CASE WHEN {value} IN ({sql_list(vocab.UNCASED_COUNTRIES)}) THEN {value} ELSE {title_case(value)} END"


def share(numerator: str, denominator: str) -> str:
    """100 * numerator / denominator as a double; 0 when the denominator is 0 or null."""
    return (f"CASE WHEN {denominator} IS NULL OR {denominator} = 0 THEN CAST(0 AS DOUBLE) "
            f"ELSE CAST(100 AS DOUBLE) * ({numerator}) / ({denominator}) END")


def ratio(numerator: str, denominator: str) -> str:
    """numerator / denominator as a double; null when the denominator is 0 or null."""
    return (f"CASE WHEN {denominator} IS NULL OR {denominator} = 0 THEN CAST(NULL AS DOUBLE) "
            f"ELSE CAST({numerator} AS DOUBLE) / ({denominator}) END")


def zero_if_null(value: str) -> str:
    return f"CAST(coalesce({value}, 0) AS BIGINT)"


def expr(text: str) -> Column:
    """A Column from expression text (one call to the JVM)."""
    return F.expr(text)
