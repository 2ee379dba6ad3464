"""Connected components of a link table, by Spark joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.session import kept


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(id, component) for every id that has a link; the component is its smallest id.

    Alternates two steps until only stars are left: every id's larger neighbours are tied to its smallest
    neighbour, then its smaller neighbours are. The number of rounds grows with the logarithm of the
    longest chain. Minima are aggregated before the shuffle and written out before each join, so an
    id with very many links is split over tasks by adaptive execution. Links of an id to itself are
    ignored; repeated links count once; an empty table gives an empty result.
    """
    edges = kept(
        links.select(F.greatest(a, b).cast("long").alias("u"), F.least(a, b).cast("long").alias("v"))
        .where("u <> v").distinct())
    while not _only_stars(edges):
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = kept(both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")))
        edges = kept(both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                     .distinct())
        low = kept(edges.groupBy("u").agg(F.min("v").alias("m")))
        edges = kept(
            edges.join(low, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionByName(low.select("u", F.col("m").alias("v"))).distinct())
    roots = edges.select(F.col("v").alias("id")).distinct()
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(
        roots.select("id", F.col("id").alias("component")))


def _only_stars(edges: DataFrame) -> bool:
    """Whether every id has one smaller neighbour that has none itself, or no smaller neighbour."""
    ends = edges.select(F.explode(F.array(
        F.struct(F.col("u").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("down")),
        F.struct(F.col("v").alias("id"), F.lit(0).alias("up"), F.lit(1).alias("down")))).alias("end"))
    degrees = ends.groupBy("end.id").agg(F.sum("end.up").alias("up"), F.max("end.down").alias("down"))
    return degrees.agg(F.count_if(F.expr("up > 1 or (up = 1 and down = 1)"))).first()[0] == 0
