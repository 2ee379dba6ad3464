"""Rows that a new subscription export added, removed or kept."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def export_changes(new: DataFrame, old: DataFrame) -> DataFrame:
    """One row per distinct row content and change, with the number of copies it concerns.

    Copies that both exports hold are kept; what one holds beyond that is added or removed. So kept and removed
    copies add up to the old rows, kept and added ones to the new rows. Both exports are counted in one pass. They must
    have the same columns; nulls equal each other.
    """
    sides = new.withColumns({"was": F.lit(0), "now": F.lit(1)}).unionByName(old.withColumns({"was": F.lit(1), "now": F.lit(0)}))
    counted = sides.groupBy(*(F.col(f"`{name}`") for name in new.columns)).agg(F.sum("was").alias("was"), F.sum("now").alias("now"))
    changes = F.expr("inline(filter(array(struct('kept' AS change, least(was, now) AS copies), "
                     "struct('added' AS change, now - was AS copies), struct('removed' AS change, was - now AS copies)), "
                     "x -> x.copies > 0))")
    return counted.select(changes, *(F.col(f"`{name}`") for name in new.columns))
