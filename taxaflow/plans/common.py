"""Shared loading helpers for the jobs in this package."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taxaflow.operators import samples as SM
from taxaflow.sources import tables as TB


def load(spark: SparkSession, root: str, name: str, *columns: str) -> DataFrame:
    return TB.read_table(spark, root, name, *columns)


def readable(spark: SparkSession, root: str, *fields: str, extra=None) -> DataFrame:
    """Current readable samples with the named derived fields."""
    return SM.current_samples(load(spark, root, TB.SAMPLE_REGISTRY), list(fields), extra=extra)


def specimens(spark: SparkSession, root: str, *fields: str, with_taxon: bool = True) -> DataFrame:
    """Current readable specimens (optionally only those with a taxId)."""
    wanted = list(dict.fromkeys(["role", "taxId", *fields]))
    return SM.specimens_only(readable(spark, root, *wanted), with_taxon)


# DuckDB SQL fragments for the reference queries of the tests: the current
# version of every sample, the readable ones and their routing fields.
SQL_CURRENT = """
cur AS (
  SELECT * FROM biosamples
  QUALIFY row_number() OVER (PARTITION BY accession ORDER BY seq DESC) = 1
),
s AS (
  SELECT *, characteristics['ENA-CHECKLIST'][1].text AS checklist,
         characteristics['symbiont'][1].text AS symbiont_flag,
         CASE WHEN characteristics['ENA-CHECKLIST'][1].text = 'ERC000053' THEN
                CASE WHEN characteristics['symbiont'][1].text = 'Y' THEN 'symbiont' ELSE 'specimen' END
              WHEN characteristics['ENA-CHECKLIST'][1].text IN ('ERC000013', 'ERC000047') THEN 'metagenome'
              ELSE 'error' END AS role
  FROM cur WHERE status = 200
)"""


def sql_fold(key: str, part: str = "text") -> str:
    """DuckDB expression folding attribute ``key`` like the Spark jobs do."""
    return (f"array_to_string(list_filter(list_transform(characteristics['{key}'], "
            f"lambda x: x.{part}), lambda x: x IS NOT NULL), ', ')")
