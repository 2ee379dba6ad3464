"""Where report outputs go, and writers that replace an earlier run's output."""

from __future__ import annotations

import hashlib
import posixpath

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "spark.churnlens.outputDir"


def output_root(spark: SparkSession, output_dir: str | None = None) -> str:
    """The shared folder for report outputs.

    In order: the ``output_dir`` argument, the ``spark.churnlens.outputDir`` setting, a
    ``churnlens`` folder inside the cluster's checkpoint folder (``spark.checkpoint.dir`` or the
    folder given to ``setCheckpointDir``), else a ``churnlens`` folder in the session's table
    warehouse (``spark.sql.warehouse.dir``). A temporary folder is never invented.
    """
    if output_dir:
        return output_dir.rstrip("/")
    configured = spark.conf.get(OUTPUT_DIR_CONF, None) or spark.sparkContext.getConf().get(OUTPUT_DIR_CONF)
    if configured:
        return configured.rstrip("/")
    checkpoint = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir")
    if not checkpoint:
        current = spark.sparkContext.getCheckpointDir()
        checkpoint = posixpath.dirname(current.rstrip("/")) if current else None
    if not checkpoint:
        checkpoint = spark.conf.get("spark.sql.warehouse.dir")
    return posixpath.join(checkpoint.rstrip("/"), "churnlens")


def inputs_tag(*inputs: object) -> str:
    """A short name for what a run reads, so that runs over other tables or histories write elsewhere."""
    return hashlib.sha1(repr(inputs).encode()).hexdigest()[:12]


def remove_table(spark: SparkSession, path: str) -> None:
    """Delete a table that this run wrote for its own use."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)


def write_replacing(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` as parquet at ``path``, replacing an earlier run, and return the written table.

    The table is read with the schema that was written, so a result without rows can be read too.
    """
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    (writer.partitionBy(partition_by) if partition_by else writer).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
