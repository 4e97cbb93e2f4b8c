"""Aggregates over archive reports (runs, assemblies, analyses).

Archive reports keep every field as text and use '' for a missing value.
Counts here are over distinct record accessions per sample; the
aggregations run map-side first, so a hot study or sample does not pile
raw rows onto one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxaflow.operators.skew import shuffled

DIGITS = r"^[0-9]+$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def digits_long(text: Column) -> Column:
    """An all-digit text as a bigint (null if not all digits or too big)."""
    return F.when(text.rlike(DIGITS), text.try_cast("bigint"))


def valid_date(text: Column) -> Column:
    """A ``YYYY-MM-DD`` text that is a real calendar date, as a date."""
    parsed = F.try_to_date(text, "yyyy-MM-dd")
    return F.when(text.rlike(ISO_DATE), parsed)


def runs_per_sample(read_runs: DataFrame) -> DataFrame:
    """``sample_accession, n_runs``: distinct runs per sample ('' excluded)."""
    return (read_runs.filter(F.col("sample_accession") != "")
            .groupBy("sample_accession")
            .agg(F.countDistinct("run_accession").alias("n_runs")))


def assemblies_per_sample(assemblies: DataFrame) -> DataFrame:
    """``sample_accession, n_assemblies``: distinct assemblies per sample."""
    return (assemblies.filter(F.col("sample_accession") != "")
            .groupBy("sample_accession")
            .agg(F.countDistinct("accession").alias("n_assemblies")))


def with_record_counts(samples: DataFrame, read_runs: DataFrame,
                       assemblies: DataFrame) -> DataFrame:
    """Add ``n_runs`` and ``n_assemblies`` (0 when none) to sample rows."""
    runs = runs_per_sample(read_runs).withColumnRenamed("sample_accession", "accession")
    asm = assemblies_per_sample(assemblies).withColumnRenamed("sample_accession", "accession")
    return (samples.join(shuffled(runs), "accession", "left").join(shuffled(asm), "accession", "left")
            .withColumn("n_runs", F.coalesce("n_runs", F.lit(0)))
            .withColumn("n_assemblies", F.coalesce("n_assemblies", F.lit(0))))
