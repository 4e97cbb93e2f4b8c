"""Column expressions over the sample attribute bag.

``characteristics`` maps an attribute name to a list of values, each a
struct ``{text, unit, ontologyTerms}``.  Missing keys give null; the
expressions never fail on absent keys, empty lists or null parts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = ", "


def values_of(key: str, bag: str = "characteristics") -> Column:
    """The value list of attribute ``key``; null when the key is absent."""
    return F.try_element_at(F.col(bag), F.lit(key))


def first_text(key: str, bag: str = "characteristics") -> Column:
    """Text of the first value of ``key``; null if absent, empty or null."""
    return F.get(values_of(key, bag), 0).getField("text")


def fold_texts_of(values: Column) -> Column:
    """The values' texts joined with ', ', skipping nulls ('' if none)."""
    return F.array_join(F.transform(values, lambda v: v.getField("text")), SEPARATOR)


def fold_units_of(values: Column) -> Column:
    """The values' units joined with ', ', skipping nulls ('' if none)."""
    return F.array_join(F.transform(values, lambda v: v.getField("unit")), SEPARATOR)


def fold_first_terms_of(values: Column) -> Column:
    """Each value's first ontology term joined with ', ' ('' if none)."""
    return F.array_join(
        F.transform(values, lambda v: F.get(v.getField("ontologyTerms"), 0)), SEPARATOR)


def fold(key: str, bag: str = "characteristics") -> Column:
    """Texts of attribute ``key`` joined with ', '; null when absent."""
    return fold_texts_of(values_of(key, bag))


def all_texts(key: str, bag: str = "characteristics") -> Column:
    """Every text of attribute ``key`` as an array (null when absent)."""
    return F.transform(values_of(key, bag), lambda v: v.getField("text"))


def attribute_entries(bag: str = "characteristics") -> Column:
    """The bag as an array of folded ``{field_name, field_value, unit,
    ontology_term}`` structs sorted by field name."""
    entries = F.transform(
        F.map_entries(F.col(bag)),
        lambda e: F.struct(
            e.getField("key").alias("field_name"),
            F.coalesce(fold_texts_of(e.getField("value")), F.lit("")).alias("field_value"),
            F.coalesce(fold_units_of(e.getField("value")), F.lit("")).alias("unit"),
            F.coalesce(fold_first_terms_of(e.getField("value")), F.lit("")).alias("ontology_term"),
        ))
    return F.array_sort(entries)
