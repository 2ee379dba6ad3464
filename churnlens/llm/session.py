"""Cutting lineage: intermediate tables go to the checkpoint folder that all executors share."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession


def kept(frame: DataFrame) -> DataFrame:
    """The rows of ``frame`` written once to the checkpoint folder and read back from there.

    The folder is the session's ``spark.checkpoint.dir``. A session on one machine that has none gets
    a temporary folder; on a cluster that would not be shared, so there a missing setting is an error.
    """
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def shared_folder(spark: SparkSession) -> str:
    """The checkpoint folder of this session, set up if need be."""
    context = spark.sparkContext
    if context.getCheckpointDir():
        return context.getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not context.master.startswith("local[") and context.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="checkpoint-")
    context.setCheckpointDir(folder)
    return context.getCheckpointDir()
