"""Removal of template lines that recur across documents.

Lines are sorted into a template tree of fixed depth, as log parsers do: by
the number of tokens, by the leading tokens, and then by the rest of the
line, where variable fields are generalised.  Tokens with a digit are always
variable.  For other fields there are two ways:

* In longer lines, one of ``FIELDS`` stretches behind the leading tokens may
  vary, so such a line hangs on one leaf per stretch, and lines that differ in
  one place only meet on the leaf that leaves this place open.
* Shorter lines of equal length and leading tokens are compared with each
  other.  A token is fixed when most of them have it at its position; all other
  positions are open.  A line follows a template when more than half of its
  tokens are fixed words, one of them behind the leading tokens and one of five
  or more letters, so ordinary sentences that only begin alike ("There was
  silence") or share small words ("at the end of June") have none.

A template found in ``min_docs`` or more documents is boilerplate: its lines
stay in the document with the smallest doc_id and are dropped elsewhere.
Leaves are hashes, so only they are shuffled and counted, and a template
that a third of all lines follow is reduced before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxaflow.operators.skew import lookup_join
from taxaflow.session import staged

MIN_DOCS = 3
LEADING = 2
FIELDS = 5
# In lines of fewer tokens, a stretch would be most of the line.
LONG_LINE = 10
VARIABLE = "<*>"
WORD = r"\p{L}"
LONG_WORD = r"\p{L}{5}"


def lines_of(text: Column) -> Column:
    """``line, leaves, short`` for each line of a text, in order: the leaves
    that follow from the line alone, and the tokens if it is a short line that
    may have open fields."""
    def parsed(line: Column) -> Column:
        return _once(_tokens(line), lambda tokens: F.struct(
            line.alias("line"), _leaves(tokens).alias("leaves"), F.when(_is_short(tokens), tokens).alias("short")))

    return F.transform(F.split(text, "\n", -1), parsed)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where the value is computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _tokens(line: Column) -> Column:
    words = F.filter(F.split(line, r"[\x20\x09-\x0D]+"), lambda word: word != "")
    tokens = F.transform(words, lambda word: F.when(word.rlike("[0-9]"), F.lit(VARIABLE)).otherwise(word))
    # Most lines have no digits and only plain spaces, and need no look at each word.
    return F.when(line.rlike(r"[0-9\x09-\x0D]"), tokens).otherwise(F.array_remove(F.split(line, " "), ""))


def _whole(tokens: Column) -> Column:
    """The leaf of short lines that agree in all tokens."""
    return F.xxhash64(F.size(tokens), F.lit(-1), tokens)


def _has_words(tokens: Column) -> Column:
    return F.exists(tokens, lambda token: token != VARIABLE)


def _is_short(tokens: Column) -> Column:
    return (F.size(tokens) > LEADING) & (F.size(tokens) < LONG_LINE) & _has_words(tokens)


def _stretches(tokens: Column) -> Column:
    """A hash of the leading tokens and one of each stretch behind them."""
    behind = F.size(tokens) - LEADING
    ends = [F.lit(0), *(LEADING + F.floor(behind * i / FIELDS).cast("int") for i in range(FIELDS + 1))]
    return F.array(*(F.xxhash64(F.slice(tokens, begin + 1, end - begin)) for begin, end in zip(ends, ends[1:])))


def _leaves(tokens: Column) -> Column:
    """The leaves of a line that follow from the line alone; blank lines and
    lines of variable tokens only have none."""
    def of_long(stretches: Column) -> Column:
        n, hashes = F.size(tokens), [stretches[i] for i in range(FIELDS + 1)]
        return F.array(F.xxhash64(n, F.lit(-1), *hashes), *(
            F.xxhash64(n, F.lit(field), *hashes[:field + 1], *hashes[field + 2:]) for field in range(FIELDS)))

    # Leaves are made of the hashes of stretches, so that a token is hashed only once.
    return (F.when(~_has_words(tokens), F.array().cast("array<bigint>"))
            .when(F.size(tokens) >= LONG_LINE, _once(_stretches(tokens), of_long)).otherwise(F.array(_whole(tokens))))


def _repeats(rows: DataFrame, found_in: DataFrame, template: str, min_docs: int) -> DataFrame:
    """The rows whose template occurs in ``min_docs`` or more documents, but
    not those of the first of these documents.  ``found_in(doc_id, template)``
    has one row per document and template."""
    recurring = (found_in.groupBy(template)
                 .agg(F.count("doc_id").alias("n"), F.min("doc_id").alias("first"))
                 .filter(F.col("n") >= min_docs).select(template, "first"))
    return lookup_join(rows, recurring, [template], ["doc_id"], "inner").filter(F.col("doc_id") != F.col("first"))


def short_line_templates(lines: DataFrame) -> DataFrame:
    """``leaf, template`` for each of the distinct short lines
    (``leaf, tokens``) that follows a template with open fields."""
    lines = lines.withColumn("node", F.xxhash64(F.size("tokens"), F.slice("tokens", 1, LEADING)))
    # Every line of a node has one token at each position.
    values = (lines.select("node", F.posexplode("tokens").alias("at", "token"))
              .groupBy("node", "at", "token").agg(F.count(F.lit(1)).alias("n")))
    fixed = (values.groupBy("node", "at").agg(F.max(F.struct("n", "token")).alias("top"), F.sum("n").alias("lines"))
             .filter(F.col("top.n") * 2 > F.col("lines")))
    # At most one entry for each position of a short line.
    frames = fixed.groupBy("node").agg(F.map_from_entries(F.collect_list(F.struct("at", "top.token"))).alias("frame"))
    shape = F.transform("tokens", lambda token, at: F.coalesce(F.col("frame")[at] == token, F.lit(False)) & token.rlike(WORD))
    words = F.filter("tokens", lambda token, at: F.col("shape")[at])
    return (lookup_join(lines, frames, ["node"], ["leaf"], "inner").withColumn("shape", shape)
            .filter((F.size(words) * 2 > F.size("tokens")) & F.exists(words, lambda word: word.rlike(LONG_WORD))
                    & F.exists(F.slice("shape", LEADING + 1, LONG_LINE), lambda is_fixed: is_fixed))
            .select("leaf", F.xxhash64("node", "shape").alias("template")))


def recurring_leaves(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """``doc_id, dropped``: for each document that repeats templates of an
    earlier one, the leaves whose lines it loses."""
    # Texts are taken apart once for both columns.
    lines = docs.select("doc_id", F.transform(lines_of(F.col("text")), lambda line: F.struct(
        line["leaves"].alias("leaves"), line["short"].alias("short"))).alias("lines"))
    parsed = staged(lines.select("doc_id", F.array_distinct(F.flatten("lines.leaves")).alias("leaves"),
                                 F.array_compact("lines.short").alias("short")), "leaves")
    leaves = parsed.select("doc_id", F.explode("leaves").alias("leaf"))

    short = parsed.select("doc_id", F.explode("short").alias("tokens")).select("doc_id", _whole(F.col("tokens")).alias("leaf"), "tokens")
    templates = staged(short_line_templates(short.select("leaf", "tokens").distinct()), "templates")
    followed = staged(lookup_join(short.select("doc_id", "leaf").distinct(), templates, ["leaf"], ["doc_id"], "inner"), "followed")
    found_in = followed.select("doc_id", "template").distinct()
    return (_repeats(leaves, leaves, "leaf", min_docs).select("doc_id", "leaf")
            .union(_repeats(followed, found_in, "template", min_docs).select("doc_id", "leaf"))
            .groupBy("doc_id").agg(F.collect_set("leaf").alias("dropped")))


def drop_recurring_lines(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """``docs`` with the recurring lines taken out of ``text``; every row and
    all other columns stay, and a document may end up with an empty text.
    Null texts stay null; rows without a doc_id are left alone.  ``n_chars``,
    where there is such a column, follows the text."""
    columns = docs.columns
    others = F.struct(*(c for c in columns if c != "text"))
    # Rows without a doc_id are spread by their text.
    rows = lookup_join(docs.select("doc_id", "text", others.alias("doc")), recurring_leaves(docs, min_docs),
                       ["doc_id"], ["text"], salts=1)
    kept = F.filter(lines_of(F.col("text")), lambda line: ~F.arrays_overlap(line["leaves"], F.col("dropped")))
    # Texts that lose nothing are not taken apart.
    changed = rows.select("doc", F.when(F.col("dropped").isNull(), F.col("text")).otherwise(
        F.array_join(F.transform(kept, lambda line: line["line"]), "\n")).alias("text"))
    new = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return changed.select(*(new[c].alias(c) if c in new else F.col("doc")[c].alias(c) for c in columns))


def documents_without_templates(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the template lines that recur across them."""
    return drop_recurring_lines(spark.read.parquet(f"{root}/documents.parquet")).select("doc_id", "text", "n_chars")
