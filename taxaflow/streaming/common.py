"""Helpers shared by the streaming and incremental jobs.

Exactly-once output relies on two things: the stream's checkpoint (source
offsets and operator state) and sinks that are idempotent per micro-batch.
Every micro-batch writes to its own ``epoch=<id>`` folder with overwrite,
so a batch replayed after a failure replaces its own output instead of
adding to it.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def stream_source_path(root: str, name: str) -> str:
    """Path a file stream source can list: a table folder, or a single-file
    table wrapped in a one-element glob."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    if "://" in path or os.path.isdir(path):
        return path
    return f"{root.rstrip('/')}/{{{name}.parquet}}"


def read_stream(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """A table read as a stream of files (schema taken from the table)."""
    schema = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet").schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(stream_source_path(root, name))


def write_epoch(df: DataFrame, folder: str, epoch_id: int) -> None:
    """Replace the output of one micro-batch."""
    df.write.mode("overwrite").parquet(f"{folder}/epoch={epoch_id}")


def _with_epoch(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField("epoch", T.LongType())])


def all_epochs(spark: SparkSession, folder: str, schema) -> DataFrame:
    """Every row written by committed micro-batches."""
    return read_written(spark, folder, _with_epoch(schema)).drop("epoch")


def read_written(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """The rows in ``folder``; none while nothing has been written there.
    Any other trouble with the folder is an error."""
    try:
        return spark.read.schema(schema).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def run_available(query_builder, checkpoint: str):
    """Start a stream that processes everything available, and wait."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def utc_day(df: DataFrame, name: str):
    """The UTC calendar date of a timestamp column, whatever the session
    time zone: a timestamp without time zone is read as UTC wall time, an
    instant is converted through its epoch seconds."""
    if isinstance(df.schema[name].dataType, T.TimestampNTZType):
        return F.to_date(F.col(name))
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(name)) / 86400).cast("int"))


def distinct_count_stream(rows: DataFrame, keys: list[str], group: list[str], name: str,
                          folder: str, checkpoint: str, schema: T.StructType) -> DataFrame:
    """Count distinct ``keys`` per ``group`` over a stream, exactly once.

    ``dropDuplicates`` keeps every key seen so far in the stream's state
    store (an indexed lookup per key, restored from ``checkpoint`` after a
    restart), so each micro-batch passes on only keys never seen before; the
    batch writes its per-group increments to its own epoch folder.  The
    count is the sum of the increments.
    """
    fresh = rows.select(*dict.fromkeys(group + keys)).dropDuplicates(keys)

    def write(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(batch.groupBy(*group).agg(F.count(F.lit(1)).alias(name)), folder, epoch_id)
    run_available(fresh.writeStream.foreachBatch(write), checkpoint)
    return (all_epochs(rows.sparkSession, folder, schema).groupBy(*group)
            .agg(F.sum(name).cast("bigint").alias(name)))


def row_count_stream(rows: DataFrame, group: list[str], name: str, folder: str, checkpoint: str,
                     schema: T.StructType) -> DataFrame:
    """Count rows per ``group`` over a stream, exactly once (stateless)."""
    def write(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(batch.groupBy(*group).agg(F.count(F.lit(1)).alias(name)), folder, epoch_id)
    run_available(rows.writeStream.foreachBatch(write), checkpoint)
    return (all_epochs(rows.sparkSession, folder, schema).groupBy(*group)
            .agg(F.sum(name).cast("bigint").alias(name)))
