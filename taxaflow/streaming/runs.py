"""Run arrivals: distinct runs and samples per harvested study as archive
run reports stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxaflow.session import fresh_dir
from taxaflow.sources import tables as TB
from taxaflow.streaming import common as C

def _study_type(name: str) -> T.StructType:
    return T.StructType([T.StructField("study_id", T.StringType()), T.StructField(name, T.LongType())])


def run_run_arrivals(spark: SparkSession, root: str, folder: str, checkpoint: str,
                     max_files: int | None = None) -> DataFrame:
    """Run (or resume) the per-study arrival counts and return them.

    Three small streams over the run reports: distinct (study, run) pairs
    and distinct (study, sample) pairs are kept in the streams' state stores
    so each is counted once across micro-batches and restarts; row counts
    simply add up.
    """
    def rows():
        return C.read_stream(spark, root, TB.READ_RUNS, max_files).select(
            "study_id", "run_accession", "sample_accession")
    runs = C.distinct_count_stream(rows(), ["study_id", "run_accession"], ["study_id"], "n_runs",
                                   f"{folder}/runs", f"{checkpoint}/runs", _study_type("n_runs"))
    samples = C.distinct_count_stream(rows().filter(F.col("sample_accession") != ""),
                                      ["study_id", "sample_accession"], ["study_id"], "n_samples",
                                      f"{folder}/samples", f"{checkpoint}/samples", _study_type("n_samples"))
    total = C.row_count_stream(rows(), ["study_id"], "n_rows", f"{folder}/rows", f"{checkpoint}/rows",
                               _study_type("n_rows"))
    return (total.join(runs, "study_id", "left").join(samples, "study_id", "left")
            .select("study_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                  for c in ("n_runs", "n_samples", "n_rows")]))


def run_arrivals_stream(spark: SparkSession, root: str) -> DataFrame:
    """Distinct runs and samples per study as run reports stream in."""
    base = fresh_dir(spark, "run-arrivals")
    return run_run_arrivals(spark, root, f"{base}/state", f"{base}/checkpoint")


RUN_ARRIVALS_STREAM_SQL = """
SELECT study_id, count(DISTINCT run_accession) AS n_runs,
       count(DISTINCT sample_accession) FILTER (WHERE sample_accession <> '') AS n_samples,
       count(*) AS n_rows
FROM read_runs GROUP BY study_id
"""
