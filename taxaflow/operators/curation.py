"""Name-search hits and curated portal documents.

Both tables are keyed by organism name and matched exactly (case, spaces
and Unicode count).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxaflow import schemas as S
from taxaflow.functions import documents as D
from taxaflow.operators.skew import lookup_join


def first_hits(common_names: DataFrame, first_rank_only: bool = False) -> DataFrame:
    """``scientific_name, hit_common_name``: the commonName of the
    smallest-ranked hit per name (or of hit rank 1 only)."""
    hits = common_names
    if first_rank_only:
        hits = hits.filter(F.col("hit_rank") == 1)
    return (hits.groupBy("scientific_name")
            .agg(F.min(F.struct("hit_rank", "commonName")).alias("h"))
            .select("scientific_name", F.col("h").getField("commonName").alias("hit_common_name")))


def resolved_common_name(organism: Column, hit_common_name: Column) -> Column:
    """Null for a null or '' organism; the hit's name; else 'Not specified'."""
    return (F.when(organism.isNull() | (organism == ""), F.lit(None).cast("string"))
            .otherwise(F.coalesce(hit_common_name, F.lit(S.NOT_SPECIFIED))))


def with_common_name(df: DataFrame, common_names: DataFrame, organism_col: str = "organism",
                     out_col: str = "common_name", first_rank_only: bool = False,
                     spread_by: str = "accession") -> DataFrame:
    """Add the resolved common name of ``organism_col``.  One organism may have
    a large share of the rows; they are spread by the column ``spread_by``."""
    hits = first_hits(common_names, first_rank_only).withColumnRenamed(
        "scientific_name", organism_col)
    return (lookup_join(df, hits, [organism_col], [spread_by])
            .withColumn(out_col, resolved_common_name(F.col(organism_col), F.col("hit_common_name")))
            .drop("hit_common_name"))


def readable_overrides(portal_overrides: DataFrame) -> DataFrame:
    """Curated documents that are readable JSON objects: ``organism, doc``."""
    return portal_overrides.filter(D.json_keys(F.col("doc")).isNotNull()).select("organism", "doc")


def annotated_organisms(portal_overrides: DataFrame) -> DataFrame:
    """Organisms whose curated document has a non-empty ``annotation`` list."""
    return (readable_overrides(portal_overrides)
            .filter(D.json_nonempty_array(F.col("doc"), "annotation"))
            .select("organism").distinct())


CURATED_TYPE = """
  annotation ARRAY<STRUCT<accession: STRING, annotation: MAP<STRING, STRING>>>,
  genome_notes ARRAY<STRUCT<id: STRING, title: STRING>>,
  goat_info STRUCT<genome_size: BIGINT, ploidy: INT>
"""


def structured_fields(doc: Column) -> dict[str, Column]:
    """``annotation``, ``genome_notes`` and ``goat_info`` of a curated document
    with their types; a null document counts as an empty one.

    ``annotation`` is null unless it is a list with members; the files of a
    member come by ascending type.  ``genome_notes`` is a list always.
    ``goat_info`` is null where the document says null, and a struct of nulls
    where it says nothing."""
    typed = F.from_json(F.coalesce(doc, F.lit("{}")), CURATED_TYPE)

    def files(annotation: Column) -> Column:
        return F.array_sort(F.transform(F.map_entries(annotation), lambda e: F.struct(
            e["key"].alias("type"), e["value"].alias("url"))))

    annotation = F.transform(typed["annotation"], lambda a: F.struct(
        a["accession"].alias("accession"), files(a["annotation"]).alias("files")))
    nothing = F.struct(F.lit(None).cast("bigint").alias("genome_size"), F.lit(None).cast("int").alias("ploidy"))
    return {
        "annotation": F.when(F.size(annotation) > 0, annotation),
        "genome_notes": F.coalesce(typed["genome_notes"], F.array()),
        "goat_info": F.when(D.json_has_key(doc, "goat_info"), typed["goat_info"]).otherwise(nothing),
    }
