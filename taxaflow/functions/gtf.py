"""Parsing of GTF-style attribute strings (``key "value"; key "value";``).

An item is the text between semicolons.  It counts only when splitting it
on runs of white space gives exactly two tokens; the first token is the key
and the second, with every double quote removed, the value.  When a key
counts several times in one line the last one wins.  Items with one token
or with more than two (values containing spaces) are dropped.

The expressions use regular-expression extraction and array lookups, which
Spark compiles, rather than per-item lambdas: one pass finds every
two-token item with its key and value, and each listed key is then a
lookup of its last position in the key list.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from taxaflow import schemas as S

# An item of exactly two tokens: start of line or ';', optional blanks, a
# token, blanks, a token, optional blanks, then ';' or the end.
TWO_TOKEN_ITEM = r"(?:^|;)\s*([^\s;]+)\s+([^\s;]+)\s*(?=;|$)"
# Any item with at least one non-blank character: its first token and the rest.
NONBLANK_ITEM = r"(?:^|;)\s*([^\s;]+)([^;]*)"


def pair_keys(info: Column) -> Column:
    """Keys of the two-token items, in line order."""
    return F.regexp_extract_all(info, F.lit(TWO_TOKEN_ITEM), 1)


def pair_values(info: Column) -> Column:
    """Raw values of the two-token items, aligned with :func:`pair_keys`."""
    return F.regexp_extract_all(info, F.lit(TWO_TOKEN_ITEM), 2)


def last_value(reversed_keys: Column, values: Column, key: str) -> Column:
    """The value of the last two-token item with ``key``, quotes removed.

    ``reversed_keys`` is the key list reversed; a key that is absent has
    position 0, which points past the end of ``values`` and gives null.
    """
    index = (F.size(values) + 1 - F.array_position(reversed_keys, F.lit(key))).cast("int")
    return F.replace(F.try_element_at(values, index), F.lit('"'), F.lit(""))


def item_first_tokens(info: Column) -> Column:
    """First token of every non-blank item, in line order."""
    return F.regexp_extract_all(info, F.lit(NONBLANK_ITEM), 1)


def item_rests(info: Column) -> Column:
    """What follows the first token in every non-blank item."""
    return F.regexp_extract_all(info, F.lit(NONBLANK_ITEM), 2)


def token_count_class(rest: Column) -> Column:
    """1, 2 or 3 (meaning more than two) tokens, from the text after the
    first token of an item."""
    return (F.when(rest.rlike(r"^\s*$"), F.lit(1))
            .when(rest.rlike(r"^\s+[^\s]+\s*$"), F.lit(2))
            .otherwise(F.lit(3)))


LISTED_TWO_TOKEN_ITEM = (r"(?:^|;)\s*(?:" + "|".join(S.ANNOTATION_KEYS)
                         + r")\s+[^\s;]+\s*(?=;|$)")
NONBLANK_ITEM_START = r"(?:^|;)\s*[^\s;]"


def ignored_item_count(info: Column) -> Column:
    """Non-blank items that widening drops: not two tokens, or an unlisted key."""
    return (F.regexp_count(info, F.lit(NONBLANK_ITEM_START))
            - F.regexp_count(info, F.lit(LISTED_TWO_TOKEN_ITEM))).cast("int")
