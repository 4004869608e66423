"""Where jobs write tables, and how written tables are read back.

Intermediate and output tables go under the shared folder the cluster names in
``spark.checkpoint.dir``, so every executor sees them and a lost executor
loses nothing.  Each job run takes a fresh sub-folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; it must be set (the cluster sets it)."""
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        raise ValueError("spark.checkpoint.dir is not set; jobs need a shared folder to write to")
    return found.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared folder."""
    return f"{shared_dir(spark)}/armstats/{name}-{uuid.uuid4().hex}"


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (replacing it) and return the written table."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def remove_written(spark: SparkSession, path: str) -> None:
    """Remove a table that this run wrote at a :func:`fresh_path` and no longer reads."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
