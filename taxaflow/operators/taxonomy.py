"""Taxonomy documents: lineage extraction and rank pivots.

A taxonomy document lists the ancestors of a taxon, each with a rank.  A
species whose document is missing, malformed, or lacks ``taxon`` or
``lineage`` has no lineage (it goes to the phylogenetic error table); an
empty ``<lineage/>`` is a valid, empty lineage.  Only ancestors are read,
never the taxon itself, and when a rank repeats the last ancestor wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxaflow import schemas as S
from taxaflow.functions import documents as D
from taxaflow.operators.skew import shuffled


def parse_taxon_documents(taxon_xml: DataFrame) -> DataFrame:
    """``tax_id, taxon_name, has_lineage, lineage`` per document.

    ``lineage`` is the array of ancestor structs ``{_rank, _scientificName,
    _commonName, _taxId}`` in document order ([] for an empty lineage,
    null when there is none).
    """
    taxon = D.first_taxon(F.col("xml"))
    parsed = taxon_xml.select("tax_id", taxon.alias("taxon"))
    lineage_el = F.get(F.col("taxon").getField("lineage"), 0)
    ancestors = F.when(lineage_el.isNotNull(), F.coalesce(
        lineage_el.getField("taxon"),
        F.array().cast(parsed.schema["taxon"].dataType["lineage"].dataType.elementType["taxon"].dataType)))
    return parsed.select(
        "tax_id",
        F.col("taxon").getField("_scientificName").alias("taxon_name"),
        lineage_el.isNotNull().alias("has_lineage"),
        ancestors.alias("lineage"))


REVERSED_RANKS = "_reversed_ranks"


def with_reversed_ranks(df: DataFrame, lineage: str = "lineage") -> DataFrame:
    """Add the lineage's rank list, reversed, as a helper column.

    A rank's last ancestor is then found with one ``array_position`` on the
    reversed list instead of a lambda filter per rank.
    """
    return df.withColumn(REVERSED_RANKS, F.reverse(F.transform(F.col(lineage), lambda a: a.getField("_rank"))))


def _last_of_rank(lineage: Column, rank: str) -> Column:
    from_end = F.array_position(F.col(REVERSED_RANKS), F.lit(rank))
    return F.try_element_at(lineage, (F.size(lineage) + 1 - from_end).cast("int"))


def _name_or_other(value: Column) -> Column:
    return F.coalesce(F.nullif(value, F.lit("")), F.lit(S.OTHER))


def rank_entry(lineage: Column, rank: str) -> Column:
    """``{scientificName, commonName, tax_id}`` of ``rank``: the last ancestor
    with that rank; missing or empty names are 'Other', a missing id null.
    Needs the column added by :func:`with_reversed_ranks`."""
    hit = _last_of_rank(lineage, rank)
    return F.struct(
        _name_or_other(hit.getField("_scientificName")).alias("scientificName"),
        _name_or_other(hit.getField("_commonName")).alias("commonName"),
        F.nullif(hit.getField("_taxId"), F.lit("")).alias("tax_id"))


def rank_name(lineage: Column, rank: str) -> Column:
    """The scientific name of the last ancestor with ``rank``, as it stands in
    the document; null without one.  Needs the same column."""
    return _last_of_rank(lineage, rank).getField("_scientificName")


def rank_pivot(lineage: Column, ranks=S.TAXONOMY_RANKS) -> Column:
    """A struct with one :func:`rank_entry` per rank, named after it."""
    return F.struct(*[rank_entry(lineage, r).alias(r) for r in ranks])


def species_lineages(taxon_xml: DataFrame, species_ids: DataFrame) -> DataFrame:
    """Lineages of the given species (``tax_id`` column); only species whose
    document has a lineage are returned, with the helper column of
    :func:`with_reversed_ranks`."""
    docs = parse_taxon_documents(taxon_xml).filter(F.col("has_lineage"))
    return with_reversed_ranks(species_ids.join(shuffled(docs), "tax_id", "inner"))
