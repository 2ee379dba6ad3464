"""Near-duplicate documents by bottom-k sketches.

One hash function orders the shingles of a document; the sketch keeps the k smallest hashes. Inverted
lists of retained hashes bring together documents that may be similar, the sketch of the union
estimates their similarity, and full shingle sets confirm it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.components import components
from churnlens.llm.grouping import block_pairs, similar_roots
from churnlens.llm.session import kept
from churnlens.llm.words import each_text, shingle_set, small_batches, split_words

SKETCH = 32
#: Standard deviations that an estimate may lie below the wanted similarity.
SIGMAS = 5.0
#: Members of an inverted list, and shingles of a candidate group, that one block holds.
LIST_BLOCK = 4096
SET_BLOCK = 2_000_000


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, shingle_words: int = 5,
                    percent: int = 80, list_block: int = LIST_BLOCK, set_block: int = SET_BLOCK) -> DataFrame:
    """Groups of documents whose word shingles overlap by at least ``percent`` of their union.

    Returns one row per input row: id, n_shingles, component_id (smallest id reachable by links) and
    kept (id = component_id). Letters A-Z count as a-z. A text of fewer words than a shingle is one
    shingle; a null, empty or blank text has none and links with nothing. Rows without an id are left
    out. Rows that repeat an id each get a row with the component of that id. Other columns are ignored.

    Equal sets are reduced to one representative first. Retained hashes are then taken from the rarest
    on: two sketches that overlap enough must share one of the first ones, so frequent shingles form no
    lists. Lists and groups larger than a block are compared block against block, all of it.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    sketches = kept(texts.mapInArrow(_sketcher(shingle_words), "id long, n long, same binary, low array<long>"))
    classes = kept(sketches.where("n > 0").groupBy("same").agg(F.min("id").alias("id")))
    chosen = sketches.join(classes, ["same", "id"], "left_semi").dropDuplicates(["id"])
    groups = components(_candidates(chosen, percent / 100, list_block), "id", "root")
    links = _confirmed(texts, groups, sketches, shingle_words, percent, set_block)
    merged = components(links, "id", "root")
    found = kept(classes.join(merged, "id", "left").select("same", F.coalesce("component", "id").alias("component")))
    component = F.coalesce("component", "id")
    return sketches.select("id", "n", F.when(F.col("n") > 0, F.col("same")).alias("same")).join(
        found, "same", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"),
        (F.col("id") == component).alias("kept"))


def _sketcher(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            counts, same, low = [], [], []
            for text in each_text(batch.column("text")):
                shingles = shingle_set(split_words(text, lower=True), shingle_words)
                counts.append(len(shingles))
                same.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                low.append(shingles[:SKETCH].view(np.int64))
            offsets = np.zeros(len(low) + 1, np.int32)
            np.cumsum([len(x) for x in low], out=offsets[1:])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(counts, pa.int64()), pa.array(same, pa.binary()),
                 pa.ListArray.from_arrays(offsets, np.concatenate([*low, np.empty(0, np.int64)]))],
                ["id", "n", "same", "low"])
    return run


def _candidates(chosen: DataFrame, wanted: float, list_block: int) -> DataFrame:
    """(id, root): documents of one inverted list whose estimated similarity may reach ``wanted``."""
    posts = chosen.select("id", F.explode("low").alias("value"))
    shared = kept(posts.groupBy("value").count().where("count > 1"))
    size = F.size("low")
    # Sketches of similar documents share this many hashes at least, so one of the others comes first.
    least = F.greatest(F.lit(1), F.floor(size * wanted - SIGMAS * F.sqrt(size * wanted * (1 - wanted))))
    rarest = posts.join(shared, "value").groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("count", "value"))).alias("common"))
    keys = chosen.join(rarest, "id").select(
        "id", F.transform("low", lambda v: F.shiftright(v, 32).cast("int")).alias("low"),
        F.expr("common").alias("common"), (size - least + 1 - (size - F.size("common"))).cast("int").alias("first"))
    lists = (
        keys.where("first > 0")
        .select("id", "low", F.explode(F.slice("common", F.lit(1), F.col("first"))).alias("key"))
        .select("id", "low", F.col("key.value").alias("value"), F.explode(
            block_pairs(F.col("id"), F.ceil(F.col("key.count") / list_block))).alias("part"))
        .groupBy("value", "part").agg(F.collect_list(F.struct("id", "low")).alias("members"))
        .where(F.size("members") > 1).select("members"))
    return lists.mapInArrow(_estimated(wanted), "id long, root long").distinct()


def _estimated(wanted: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts, members = _members(batch)
            ids, low = members.field(0).to_numpy(zero_copy_only=False), members.field(1)
            sizes = np.diff(low.offsets.to_numpy())
            table = np.full((len(ids), SKETCH), 0xFFFFFFFF, np.uint32)
            table[np.arange(SKETCH) < sizes[:, None]] = low.flatten().to_numpy().view(np.uint32)
            roots = ids.copy()
            for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
                roots[a:b] = ids[a:b][similar_roots(b - a, _by_sketch(table[a:b], sizes[a:b], wanted))]
            yield _links(ids, roots)
    return run


def _by_sketch(table: np.ndarray, sizes: np.ndarray, wanted: float):
    # Up to its limit a sketch knows every hash of its document.
    limits = np.where(sizes == SKETCH, table[:, -1], np.uint32(0xFFFFFFFF))

    def similar(item: int, rest: np.ndarray) -> np.ndarray:
        own = table[item, : sizes[item]]
        limit = np.minimum(limits[item], limits[rest])
        others = table[rest]
        known = (others <= limit[:, None]) & (np.arange(SKETCH) < sizes[rest][:, None])
        place = np.minimum(np.searchsorted(own, others), len(own) - 1)
        common = ((own[place] == others) & known).sum(1)
        union = np.searchsorted(own, limit, "right") + known.sum(1) - common
        whole = (sizes[item] < SKETCH) & (sizes[rest] < SKETCH)
        margin = np.where(whole, 0, SIGMAS * np.sqrt(wanted * (1 - wanted) / union))
        return common >= (wanted - margin) * union - 1e-9
    return similar


def _confirmed(texts: DataFrame, groups: DataFrame, sketches: DataFrame, shingle_words: int, percent: int,
               set_block: int) -> DataFrame:
    """(id, root): documents of one candidate group that full shingle sets link."""
    placed = groups.join(sketches.select("id", "n").distinct(), "id")
    blocks = placed.groupBy("component").agg(F.ceil(F.sum("n") / set_block).alias("blocks"))
    parts = kept(placed.join(blocks, "component").select(
        "id", "component", F.explode(block_pairs(F.col("id"), F.col("blocks"))).alias("part")))
    sets = texts.join(parts.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"]).mapInArrow(
        _full_sets(shingle_words), "id long, shingles binary")
    return (
        parts.join(sets, "id").groupBy("component", "part")
        .agg(F.collect_list(F.struct("id", "shingles")).alias("members")).select("members")
        .mapInArrow(_exact(percent), "id long, root long"))


def _full_sets(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets = [shingle_set(split_words(text, lower=True), shingle_words).tobytes()
                    for text in each_text(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sets, pa.binary())], ["id", "shingles"])
    return run


def _exact(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts, members = _members(batch)
            ids, roots = members.field(0).to_numpy(zero_copy_only=False), []
            for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
                sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in members.field(1)[a:b]]
                roots.append(ids[a:b][similar_roots(b - a, _by_set(sets, percent))])
            yield _links(ids, np.concatenate([*roots, np.empty(0, np.int64)]))
    return run


def _by_set(sets: list[np.ndarray], percent: int):
    sizes = np.array([len(x) for x in sets])

    def similar(item: int, rest: np.ndarray) -> np.ndarray:
        own, hit = sets[item], np.zeros(len(rest), bool)
        near = np.flatnonzero(100 * np.minimum(sizes[rest], len(own)) >= percent * np.maximum(sizes[rest], len(own)))
        if near.size:
            lengths = sizes[rest[near]]
            values = np.concatenate([sets[i] for i in rest[near]])
            found = own[np.minimum(np.searchsorted(own, values), len(own) - 1)] == values
            common = np.add.reduceat(found, np.cumsum(lengths) - lengths, dtype=np.int64)
            hit[near] = 100 * common >= percent * (len(own) + lengths - common)
        return hit
    return similar


def _members(batch: pa.RecordBatch) -> tuple[np.ndarray, pa.StructArray]:
    """Where each list of members starts, and the members of all lists one after another."""
    lists = batch.column("members")
    starts = lists.offsets.to_numpy()
    return starts - starts[0], lists.flatten()


def _links(ids: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
    linked = ids != roots
    return pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(roots[linked])], ["id", "root"])
