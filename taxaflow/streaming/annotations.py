"""Continuous annotation loading: widen new line files as they land and
append them to the annotation table.

The file stream source records which files each micro-batch read, and the
file sink commits each batch's output once in its own log; together they
pick up every file once and append it exactly once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taxaflow.operators import annotations as AN
from taxaflow.session import fresh_dir
from taxaflow.sources import tables as TB
from taxaflow.streaming import common as C


def run_annotation_load(spark: SparkSession, root: str, table: str, checkpoint: str,
                        max_files: int | None = None) -> DataFrame:
    """Run (or resume) the widening stream into ``table``; return the table."""
    lines = C.read_stream(spark, root, TB.ANNOTATION_LINES, max_files).select(
        "accession", "record_type", "info")
    C.run_available(AN.widen(lines).writeStream.format("parquet").option("path", table)
                    .outputMode("append"), checkpoint)
    return spark.read.parquet(table)


def annotation_stream_load(spark: SparkSession, root: str) -> DataFrame:
    """The annotation table built by the continuous widening stream."""
    base = fresh_dir(spark, "annotation-stream")
    return run_annotation_load(spark, root, f"{base}/table", f"{base}/checkpoint")
