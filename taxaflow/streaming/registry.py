"""Registry streams: the latest version of every sample, and version counts
per update day.

Rows may arrive in any order, repeated, and with update times earlier than
versions already seen.  The arrival ``seq`` decides which version is the
latest, so late rows are never dropped and never win over a later seq.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxaflow.session import fresh_dir
from taxaflow.sources import tables as TB
from taxaflow.streaming import common as C

LATEST_TYPE = T.StructType([
    T.StructField("accession", T.StringType()), T.StructField("seq", T.LongType()),
    T.StructField("status", T.IntegerType()), T.StructField("taxId", T.LongType()),
    T.StructField("updated_at", T.TimestampNTZType())])


def latest_versions_stream(rows: DataFrame) -> DataFrame:
    """Streaming per-accession state: the highest-seq version seen so far.
    In update mode each micro-batch emits the accessions it changed."""
    return (rows.groupBy("accession")
            .agg(F.max_by(F.struct("seq", "status", "taxId", "updated_at"), F.col("seq")).alias("v"))
            .select("accession", "v.seq", "v.status", "v.taxId", "v.updated_at"))


def read_latest_table(spark: SparkSession, table: str) -> DataFrame:
    """The upserted table: per accession, its highest-seq upsert."""
    ups = C.all_epochs(spark, table, LATEST_TYPE)
    return (ups.groupBy("accession")
            .agg(F.max_by(F.struct("seq", "status", "taxId", "updated_at"), F.col("seq")).alias("v"))
            .select("accession", "v.seq", "v.status", "v.taxId", "v.updated_at"))


def run_registry_latest(spark: SparkSession, root: str, table: str, checkpoint: str,
                        max_files: int | None = None) -> DataFrame:
    """Run (or resume) the latest-version stream into ``table`` and return
    the table.  Each micro-batch upserts its changed accessions keyed by
    accession; re-running resumes from ``checkpoint``."""
    rows = C.read_stream(spark, root, TB.SAMPLE_REGISTRY, max_files).select(
        "accession", "seq", "status", "taxId", "updated_at")

    def upsert(batch: DataFrame, epoch_id: int) -> None:
        C.write_epoch(batch, table, epoch_id)
    C.run_available(latest_versions_stream(rows).writeStream.outputMode("update").foreachBatch(upsert),
                    checkpoint)
    return read_latest_table(spark, table)


def registry_latest_stream(spark: SparkSession, root: str) -> DataFrame:
    """The latest version of every sample, maintained from the registry
    read as a stream."""
    base = fresh_dir(spark, "registry-latest")
    return run_registry_latest(spark, root, f"{base}/table", f"{base}/checkpoint")


def _cell_type(name: str) -> T.StructType:
    return T.StructType([T.StructField("day", T.DateType()), T.StructField("status", T.IntegerType()),
                         T.StructField(name, T.LongType())])


def run_registry_daily(spark: SparkSession, root: str, folder: str, checkpoint: str,
                       max_files: int | None = None) -> DataFrame:
    """Run (or resume) the per-day version counts and return the counts.

    Two small streams over the registry: one keeps versions (seqs) never
    seen before, the other (day, status, accession) triples never seen
    before; each writes per-cell increments per micro-batch.  Nothing is
    dropped for being late: a late version counts in its own day.
    """
    def rows():
        source = C.read_stream(spark, root, TB.SAMPLE_REGISTRY, max_files)
        return source.select("seq", C.utc_day(source, "updated_at").alias("day"), "status", "accession")
    cell = ["day", "status"]
    versions = C.distinct_count_stream(rows(), ["seq"], cell, "n_versions", f"{folder}/versions",
                                       f"{checkpoint}/versions", _cell_type("n_versions"))
    accessions = C.distinct_count_stream(rows(), ["day", "status", "accession"], cell, "n_accessions",
                                         f"{folder}/accessions", f"{checkpoint}/accessions",
                                         _cell_type("n_accessions"))
    return versions.join(accessions, cell, "full").select(
        "day", "status", F.coalesce("n_versions", F.lit(0)).alias("n_versions"),
        F.coalesce("n_accessions", F.lit(0)).alias("n_accessions"))


def registry_daily_updates_stream(spark: SparkSession, root: str) -> DataFrame:
    """Registry versions per update day and status, counted as they stream in."""
    base = fresh_dir(spark, "registry-daily")
    return run_registry_daily(spark, root, f"{base}/state", f"{base}/checkpoint")


REGISTRY_LATEST_STREAM_SQL = """
SELECT accession, max(seq) AS seq, arg_max(status, seq) AS status, arg_max_null(taxId, seq) AS taxId,
       arg_max_null(updated_at, seq) AS updated_at
FROM biosamples GROUP BY accession
"""

REGISTRY_DAILY_UPDATES_STREAM_SQL = """
WITH v AS (SELECT DISTINCT seq, CAST(updated_at AS DATE) AS day, status, accession FROM biosamples)
SELECT day, status, count(DISTINCT seq) AS n_versions, count(DISTINCT accession) AS n_accessions
FROM v GROUP BY day, status
"""
