"""Where jobs write, and how tables are versioned.

Jobs never overwrite a table they read: each run writes into a new folder, and versioned
tables are written as ``.../name/version=N`` or ``.../name/load_batch=N`` partitions that a
replay of the same step overwrites with the same rows (dynamic partition overwrite), so a
replayed step adds nothing.

Run folders live under the session's ``spark.checkpoint.dir``, the shared folder the cluster
provides for durable intermediate data.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder (``spark.checkpoint.dir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for job output")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``."""
    return f"{shared_root(spark)}/quizlake/{job}/{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet. With ``partition_by``, only the partitions present in ``df``
    are replaced, so rewriting one batch or version leaves the others alone."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def open_table(spark: SparkSession, path: str, schema: str, partition_by: str) -> DataFrame:
    """The partitioned table at ``path``, created empty unless it is there."""
    spark.createDataFrame([], schema).write.mode("ignore").partitionBy(partition_by).parquet(path)
    return spark.read.schema(schema).parquet(path)


def saved(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and read it back: a fresh, short plan for iterative jobs,
    durable on the shared folder if an executor is lost."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
