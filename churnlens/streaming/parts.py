"""Parts of a table that a stream writes while others read it."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_once(part: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write one part of a table. A complete one stays as it is, since readers may hold its files; others are replaced.

    A batch that is repeated after a stop has the same rows, so nothing is lost.
    """
    spark = part.sparkSession
    mark = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    if not mark.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(mark):
        writer = part.write.mode("overwrite").option("partitionOverwriteMode", "static")
        (writer.partitionBy(partition_by) if partition_by else writer).parquet(path)
