"""Shards on a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns several arcs of the ring and a row belongs to the arc that the hash of its id falls in. A
shard takes no more than its share; rows beyond it continue clockwise to the next shard with room. Loads
are equal by construction, and a row leaves its own shard only when that is full.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.llm.session import kept

VIRTUAL_NODES = 64
RANGES, LANES = 32, 32


def ring_shards(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, shards: int = 8,
                virtual_nodes: int = VIRTUAL_NODES) -> DataFrame:
    """Every row's shard, with counts per shard at most one apart.

    Returns one row per input row: id, size (UTF-8 bytes of the text and 1, null text none), text_crc32
    (unsigned, of those bytes), shard and slot (its place in the shard, gapless from 0). Rows with a null
    id share one place on the ring, as do rows that repeat an id; they too are spread once a shard is
    full. Other columns are ignored. An empty table gives no rows.

    Only counts per arc are planned, so the plan depends on the number of shards, not of rows. A row takes
    its place by its rank within the arc. Ranks follow the hash of the id, so the same rows overflow however the
    table is stored; only within one of ``RANGES`` ranges of hashes do they follow the rows' order. They are counted
    by range and ``LANES`` sets of input partitions first: neither an arc nor a repeated id meets in one task.
    """
    arcs = ring_arcs(shards, virtual_nodes)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    name = F.coalesce(F.col(id_col).cast("string"), F.lit(""))
    place = F.crc32(name.cast("binary"))
    starts = F.array(*(F.lit(start) for start, _ in arcs))
    rows = kept(docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.size(F.filter(starts, lambda start: start <= place)).alias("arc"),
        (F.pmod(F.xxhash64(name), F.lit(RANGES)) * LANES + F.spark_partition_id() % LANES).alias("part"),
        F.monotonically_increasing_id().alias("nth")))
    counts = rows.groupBy("arc", "part").count()
    earlier = Window.partitionBy("arc").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("arc", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("base"))
    # One count per arc of the ring.
    loads = {r["arc"]: r["n"] for r in counts.groupBy("arc").agg(F.sum("count").alias("n")).collect()}
    runs = ring_plan([loads.get(arc, 0) for arc in range(len(arcs) + 1)], [arcs[-1][1], *(s for _, s in arcs)], shards)
    within = F.row_number().over(Window.partitionBy("arc", "part").orderBy("nth")) - 1
    ranked = rows.withColumn("rank", within).join(bases, ["arc", "part"]).withColumn("rank", F.col("base") + F.col("rank"))
    plan = docs.sparkSession.createDataFrame(runs, "arc int, first long, last long, shard int, slot long")
    plan = plan.groupBy("arc").agg(F.collect_list(F.struct("first", "last", "shard", "slot")).alias("runs"))
    run = F.filter("runs", lambda r: (r["first"] <= F.col("rank")) & (F.col("rank") < r["last"]))[0]
    # At most one run per arc and shard: small at any number of rows.
    return ranked.join(F.broadcast(plan), "arc").withColumn("run", run).select(
        F.col("id").alias(id_col), "size", "text_crc32", F.col("run.shard").alias("shard"),
        (F.col("run.slot") + F.col("rank") - F.col("run.first")).alias("slot"))


def ring_arcs(shards: int, virtual_nodes: int) -> list[tuple[int, int]]:
    """(start, shard) of every arc in ring order. More shards add arcs and leave the others in place."""
    starts = {zlib.crc32(f"shard {s} node {v}".encode()): s for s in reversed(range(shards)) for v in range(virtual_nodes)}
    return sorted(starts.items())


def ring_plan(loads: list[int], owners: list[int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """Who takes the rows of each arc: (arc, first rank, last rank (excluded), shard, slot of the first).

    First every arc's own shard takes what it has room for, in ring order; what is left moves on to the next
    other shard clockwise, until all rows have a place.
    """
    total = sum(loads)
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    slots, taken, runs = [0] * shards, [0] * len(loads), []
    routes = [list(dict.fromkeys(owners[arc:] + owners[:arc])) for arc in range(len(owners))]
    for step in range(shards):
        for arc, load in enumerate(loads):
            shard = routes[arc][step]
            count = min(load - taken[arc], room[shard] - slots[shard])
            if count > 0:
                runs.append((arc, taken[arc], taken[arc] + count, shard, slots[shard]))
                taken[arc] += count
                slots[shard] += count
    return runs
