"""Column expressions over XML and JSON documents stored as text.

XML is parsed with ``from_xml``: the document's root element is the row,
so paths below are relative to the root whatever its name.  Every level is
read as an array so that "first match at each level" is ``[0]`` and an
empty element (``''``) stays distinct from a missing one (null).
Malformed documents give null structures; :func:`xml_parses` tells them
apart from well-formed documents that lack a path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_XML_OPTIONS = {"ignoreSurroundingSpaces": "false", "mode": "PERMISSIVE"}


def xml_parses(xml: Column) -> Column:
    """True when the text is well-formed XML."""
    probe = T.StructType([T.StructField("_corrupt_record", T.StringType())])
    parsed = F.from_xml(xml, probe, {**_XML_OPTIONS, "columnNameOfCorruptRecord": "_corrupt_record"})
    return parsed.getField("_corrupt_record").isNull() & xml.isNotNull()


def _path_type(path: list[str]) -> T.DataType:
    leaf: T.DataType = T.StringType()
    for name in reversed(path):
        leaf = T.StructType([T.StructField(name, T.ArrayType(leaf))])
    return leaf


def xml_path_texts(xml: Column, path: str) -> Column:
    """Texts of the elements at ``path`` ('A/B/C') below the root, taking the
    first match at every level but the last.  Null when a level is missing;
    an empty element gives ''."""
    names = path.split("/")
    node = F.from_xml(xml, _path_type(names), _XML_OPTIONS)
    for name in names[:-1]:
        node = F.get(node.getField(name), 0)
    return node.getField(names[-1])


def xml_path_text(xml: Column, path: str) -> Column:
    """Text of the first element at ``path`` below the root (see above)."""
    return F.get(xml_path_texts(xml, path), 0)


TAXON_ATTRS = ("_rank", "_scientificName", "_commonName", "_taxId")


def taxon_document_type() -> T.StructType:
    """``<root><taxon ...><lineage><taxon .../>...</lineage></taxon></root>``."""
    ancestor = T.StructType([T.StructField(a, T.StringType()) for a in TAXON_ATTRS])
    lineage = T.StructType([T.StructField("taxon", T.ArrayType(ancestor))])
    taxon = T.StructType(
        [T.StructField(a, T.StringType()) for a in TAXON_ATTRS]
        + [T.StructField("lineage", T.ArrayType(lineage))])
    return T.StructType([T.StructField("taxon", T.ArrayType(taxon))])


def first_taxon(xml: Column) -> Column:
    """The first ``taxon`` element below the root, or null."""
    doc = F.from_xml(xml, taxon_document_type(), _XML_OPTIONS)
    return F.get(doc.getField("taxon"), 0)


# ---------------------------------------------------------------- JSON ----

def json_keys(doc: Column) -> Column:
    """Top-level keys of a JSON object; null for unreadable JSON or a
    non-object."""
    return F.json_object_keys(doc)


def json_has_key(doc: Column, key: str) -> Column:
    """Whether the JSON object has ``key`` (even with a null value)."""
    return F.coalesce(F.array_contains(json_keys(doc), F.lit(key)), F.lit(False))


def json_text(doc: Column, key: str) -> Column:
    """The JSON text of ``key``'s value (null for a JSON null or absent)."""
    return F.get_json_object(doc, f"$.{key}")


def json_nonempty_array(doc: Column, key: str) -> Column:
    """True when ``key`` holds a non-empty JSON array."""
    return F.coalesce(F.json_array_length(json_text(doc, key)) > 0, F.lit(False))
