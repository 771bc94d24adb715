"""Building blocks for the Structured Streaming jobs.

* :func:`read_stream` turns a Parquet table (a folder of files, or a single file) into a
  streaming source; new files are picked up in arrival order.
* :func:`run` starts a query with a checkpoint and either a processing-time trigger (for a
  service that keeps running) or ``availableNow`` (process what is there, then stop), which
  is how the bounded jobs and the tests run.
* :func:`snapshot_sink` / :func:`latest_snapshot` keep the output of a complete-mode query
  as one folder per micro-batch, so a crash never leaves a half-written result and a replayed
  batch rewrites the same folder.
* :func:`changelog_sink` / :func:`latest_per_key` do the same for update-mode queries: each
  batch's updated rows go to their own folder, and the current value of a key is the one
  from the newest batch that touched it.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quizlake.plans.storage import write_table

BATCH = "batch_id"


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


def read_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet table at ``path``; its schema is taken from the table itself."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if _is_dir(spark, path):
        return reader.parquet(path)
    folder, name = os.path.split(path.rstrip("/"))
    return reader.option("pathGlobFilter", name).parquet(folder)


def run(
    writer_factory: Callable[[], object],
    checkpoint: str,
    trigger: str | None = None,
    until_idle: bool = False,
) -> StreamingQuery:
    """Start a streaming write with ``checkpoint``.

    ``trigger`` is a processing-time interval such as ``"5 seconds"``; the query then keeps
    running (a service) unless ``until_idle``, in which case it is stopped once everything
    available has been processed. ``None`` uses an ``availableNow`` trigger and waits for it.
    """
    writer = writer_factory().option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(processingTime=trigger)
    else:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if not trigger:
        query.awaitTermination()
    elif until_idle:
        query.processAllAvailable()
        query.stop()
    return query


def snapshot_sink(path: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function writing each batch's full result to ``path/batch_id=N``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_table(batch.withColumn(BATCH, F.lit(batch_id).cast("long")), path, [BATCH])

    return write


def latest_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The result written by the newest batch of a :func:`snapshot_sink`."""
    table = spark.read.parquet(path)
    newest = table.agg(F.max(BATCH)).scalar()
    return table.where(F.col(BATCH) == newest).drop(BATCH)


def changelog_sink(path: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function appending each batch's updated rows under ``batch_id=N``."""
    return snapshot_sink(path)


def latest_per_key(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Current rows of a :func:`changelog_sink`: per key, the row of the newest batch."""
    return newest_rows(spark.read.parquet(path), keys)


def newest_rows(table: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the rows of the newest batch that wrote any."""
    newest = F.max(BATCH).over(Window.partitionBy(*keys))
    return table.withColumn("__newest", newest).where(F.col(BATCH) == F.col("__newest")).drop(
        BATCH, "__newest"
    )
