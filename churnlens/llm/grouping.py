"""Components of the similar items of one group, found inside a task without listing all pairs."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def similar_roots(count: int, similar: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """For items 0..count-1, the first item of each one's component.

    ``similar(i, rest)`` says which of ``rest`` are similar to item i. Items leave the search once they
    are reached, so a group of near copies costs a few comparisons per item, while items that belong
    nowhere are compared with every other item: no link is missed.
    """
    roots = np.arange(count)
    rest = np.arange(count)
    while rest.size:
        start, rest = rest[0], rest[1:]
        waiting = [start]
        while waiting and rest.size:
            hit = similar(waiting.pop(), rest)
            if hit.any():
                found, rest = rest[hit], rest[~hit]
                roots[found] = start
                waiting.extend(found.tolist())
    return roots


def block_pairs(item: Column, blocks: Column) -> Column:
    """The pairs of blocks (i <= j) that an item takes part in when a group is cut into ``blocks`` blocks.

    A group of one block gives (0, 0). In a larger one every two items meet in some pair of blocks, and
    no task holds more than two blocks.
    """
    own = F.pmod(F.xxhash64(item), blocks)
    return F.transform(
        F.sequence(F.lit(0).cast("long"), blocks.cast("long") - 1),
        lambda other: F.struct(F.least(own, other).alias("i"), F.greatest(own, other).alias("j")))
