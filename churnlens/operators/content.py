"""What churned customers watched: genres against all other viewers, and the titles they watched last."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions import labels as L

#: Longer play times are logging faults.
DAY_MS = 86_400_000


def genre_viewing(cohort: DataFrame, loaded: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Viewers and play time per genre, of churned customers and of everyone else, with their shares.

    Case and surrounding spaces of a genre do not matter; assets that are not listed or have no genre are
    'unknown'. Only sessions with a viewer, an asset and 1 ms to one day of play time count.
    """
    played = loaded.where(
        f"NOT {L.missing_text('asset_id')} AND NOT {L.missing_text('viewerId')} AND playingunixtimems BETWEEN 1 AND {DAY_MS}")
    genres = catalogue.selectExpr("asset_id", "nullif(lower(trim(genre)), '') AS genre")
    # One row per viewer and genre before customers are looked up, so a busy viewer is a few rows.
    per_viewer = played.join(genres, "asset_id", "left").groupBy(
        "viewerId", F.expr("coalesce(genre, 'unknown') AS genre")).agg(F.sum("playingunixtimems").alias("ms"))
    churned = cohort.select("cid").distinct()
    sums = per_viewer.join(churned, F.expr("viewerId = cid"), "left").groupBy("genre").agg(
        F.expr("count(cid) AS churned_viewers"), F.expr("count_if(cid IS NULL) AS other_viewers"),
        F.expr("coalesce(sum(ms) FILTER (WHERE cid IS NOT NULL), 0) AS churned_ms"),
        F.expr("coalesce(sum(ms) FILTER (WHERE cid IS NULL), 0) AS other_ms"))
    totals = sums.agg(F.sum("churned_ms").alias("churned_total"), F.sum("other_ms").alias("other_total"))
    return sums.join(totals, how="cross").selectExpr(
        *sums.columns, f"{L.share('churned_ms', 'churned_total')} AS churned_share",
        f"{L.share('other_ms', 'other_total')} AS other_share")


def last_titles(cohort: DataFrame, loaded: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Churned customers who watched each title, and those who watched nothing after it.

    All assets of a title count together. A customer whose last moment has sessions of several titles counts
    for each. Titles are told apart by id; the name is the first one in text order.
    """
    played = loaded.where("playingunixtimems > 0").join(
        cohort.selectExpr("cid AS viewerId").distinct(), "viewerId", "left_semi")
    seen = played.join(catalogue.select("asset_id", "title_id"), "asset_id").groupBy("viewerId", "title_id").agg(
        F.max("startdate").alias("latest"))
    # A customer has at most one row per title here.
    last = F.col("latest") == F.max("latest").over(Window.partitionBy("viewerId"))
    counts = seen.withColumn("last", last).groupBy("title_id").agg(
        F.count("*").alias("watchers"), F.count_if("last").alias("last_watchers"))
    names = catalogue.groupBy("title_id").agg(F.min("title").alias("title"))
    return counts.join(names, "title_id").selectExpr(
        "title_id", "title", "watchers", "last_watchers", f"{L.share('last_watchers', 'watchers')} AS last_share")
