"""Readers for the input tables.

Tables are Parquet files ``<root>/<name>.parquet`` (a file or a folder of
part files).  Readers select only the columns a job needs so that Parquet
column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxaflow import schemas

SAMPLE_REGISTRY = "biosamples"
READ_RUNS = "read_runs"
ASSEMBLIES = "genome_assemblies"
ANALYSES = "seq_analyses"
STUDY_REGISTRY = "study_registry"
TAXON_XML = "taxon_xml"
COMMON_NAMES = "common_names"
PORTAL_OVERRIDES = "portal_overrides"
PORTAL_SPECIES = "portal_species"
EXPERIMENT_XML = "experiment_xml"
ASSEMBLY_XML = "assembly_xml"
ANNOTATION_LINES = "annotation_lines"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, *columns: str) -> DataFrame:
    """Read one input table, optionally projecting to ``columns``."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def read_samples_jsonl(spark: SparkSession, path: str) -> DataFrame:
    """Harvested sample records, one JSON object per line, declared schema.

    Lines that do not parse fail the job (``FAILFAST``) rather than turning
    into silently empty samples.
    """
    return (spark.read.schema(schemas.SAMPLE_RECORD_TYPE)
            .option("mode", "FAILFAST").json(path))


def read_study_files(spark: SparkSession, path: str) -> DataFrame:
    """The sample records of all harvest files below ``path``, with the
    ``portal`` and ``study_id`` of their folders."""
    folders = [T.StructField(name, T.StringType()) for name in ("portal", "study_id")]
    return (spark.read.schema(T.StructType([*schemas.SAMPLE_RECORD_TYPE.fields, *folders]))
            .option("mode", "FAILFAST").json(path))


def read_annotation_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Annotation line files matching a glob, JSON Lines with a declared schema."""
    return (spark.read.schema(schemas.ANNOTATION_LINE_TYPE)
            .option("mode", "FAILFAST").json(pattern))


def read_portal_index(spark: SparkSession, path: str) -> DataFrame:
    """Portal species index pages: ``{"results": [{"_source": {...}}, ...]}``.

    Each page is unwrapped into one row per species document.
    """
    page = T.StructType([T.StructField("results", T.ArrayType(T.StructType([
        T.StructField("_source", schemas.PORTAL_SPECIES_TYPE)])))])
    return (spark.read.schema(page).option("multiLine", "true").json(path)
            .select(F.explode("results").alias("hit"))
            .select("hit._source.*"))
