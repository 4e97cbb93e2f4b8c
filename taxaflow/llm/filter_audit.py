"""How document filters interact: what each one removes, in every order.

A filter that runs late finds less to remove, as earlier ones have taken the
documents that fail both.  To see that for every order, each document is
reduced to the set of filters that it fails, a small bit mask, and documents
are counted by part of the corpus and mask.

A recursive query then extends the empty order by one unused filter at a
time.  It carries the bits of the filters applied so far, joins the counts of
the part, and adds the metrics of the new step to the order's trail.  The
corpus itself is read once, however many orders there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxaflow.operators.skew import lookup_join
from taxaflow.session import staged

WORD = r"[^\x20\x09-\x0D]+"
MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITALS_PERCENT = 5
SYMBOLS = "[#$%&*|]"
METRICS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def text_failures(text: Column) -> dict[str, Column]:
    """The filters that look at one text, by letter: true where it fails."""
    words = F.regexp_extract_all(text, F.lit(f"({WORD})"), 1)
    counts = F.transform(F.array(words), lambda w: F.struct(F.size(w).alias("all"), F.size(F.array_distinct(w)).alias("distinct")))[0]
    return {
        "A": counts["all"] < MIN_WORDS,
        "B": 100 * counts["distinct"] < MIN_DISTINCT_PERCENT * counts["all"],
        "C": 100 * F.char_length(F.regexp_replace(text, "[^A-Z]+", "")) > MAX_CAPITALS_PERCENT * F.char_length(text),
        "D": text.rlike(SYMBOLS),
    }


COPY = "E"
"""The filter that fails a text which a smaller doc_id has as well."""


def failure_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, mask, n, good, toxic``: documents by source and failed filters,
    and how many of them are labelled good or toxic.

    A null text counts as an empty one, a null source as ''.  Rows without a
    doc_id have no order, so they are neither copies nor originals, and no
    label.  A document with several labels has each that one of them gives.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    mask = F.lit(0)
    rows = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), text.alias("text"))
    rows = rows.select("doc_id", "part", F.unhex(F.sha2("text", 256)).alias("text_key"),
                       *[failed.cast("int").alias(letter) for letter, failed in text_failures(F.col("text")).items()])
    for bit, letter in enumerate("ABCD"):
        mask = mask + F.col(letter) * (1 << bit)
    rows = rows.select("doc_id", "part", "text_key", mask.alias("mask"))
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality").eqNullSafe(1)).alias("good"),
                                         F.max(F.col("toxic").eqNullSafe(1)).alias("toxic"))
    rows = lookup_join(rows, marks, ["doc_id"], ["text_key"]).fillna(False, ["good", "toxic"])

    # Copies of a text share its key.  They are counted before the smallest
    # doc_id of each text is looked for, so that a text with very many copies
    # reaches that step as a few rows.
    same = ["text_key", "part", "mask", "good", "toxic", F.col("doc_id").isNotNull().alias("numbered")]
    counted = (rows.groupBy("doc_id", *same).agg(F.count(F.lit(1)).alias("n"))
               .groupBy(*same[:-1], "numbered")
               .agg(F.sum("n").alias("n"), F.min(F.struct("doc_id", "n")).alias("smallest")))
    originals = counted.groupBy("text_key").agg(F.min("smallest.doc_id").alias("original"))
    stay = (F.when(~F.col("numbered"), F.col("n"))
            .when(F.col("smallest.doc_id") == F.col("original"), F.col("smallest.n")).otherwise(0))
    split = F.explode(F.array(
        F.struct(F.col("mask").alias("mask"), stay.alias("n")),
        F.struct((F.col("mask") + (1 << 4)).alias("mask"), (F.col("n") - stay).alias("n"))))
    return (counted.join(originals, "text_key").select("part", "good", "toxic", split.alias("cell"))
            .groupBy("part", F.col("cell.mask").alias("mask"))
            .agg(F.sum("cell.n").alias("n"), F.sum(F.when(F.col("good"), F.col("cell.n")).otherwise(0)).alias("good"),
                 F.sum(F.when(F.col("toxic"), F.col("cell.n")).otherwise(0)).alias("toxic"))
            .filter("n > 0"))


def _total(count: str, condition: str) -> str:
    """SQL that adds up ``count`` over the cells that meet ``condition``."""
    return f"aggregate(cells, 0L, (total, c) -> total + if({condition}, c.{count}, 0L))"


ORDERS_SQL = """
WITH RECURSIVE prefixes (part, filter_order, applied, step, trail) AS (
  SELECT part, '', 0, 0, CAST(array() AS {trail_type}) FROM {{cells}}
  UNION ALL
  SELECT prefixes.part, filter_order || unused.key, applied | unused.value, step + 1,
         trail || array(named_struct('step', step + 1, 'letter', unused.key, {metrics}))
  FROM prefixes JOIN {{cells}} counts ON counts.part = prefixes.part
  LATERAL VIEW explode(filter(map_entries(map('A', 1, 'B', 2, 'C', 4, 'D', 8, 'E', 16)), f -> applied & f.value = 0)) AS unused
)
SELECT part, filter_order, inline(trail) FROM prefixes WHERE step = 5 LIMIT ALL
""".format(
    trail_type=f"ARRAY<STRUCT<step: INT, letter: STRING, {', '.join(f'{m}: BIGINT' for m in METRICS)}>>",
    metrics=", ".join(f"'{name}', {_total(*what)}" for name, what in {
        "kept": ("n", "c.mask & (applied | unused.value) = 0"),
        "removed": ("n", "c.mask & applied = 0 AND c.mask & unused.value > 0"),
        "redundant": ("n", "c.mask & applied > 0 AND c.mask & unused.value > 0"),
        "unique_fails": ("n", "c.mask = unused.value"),
        "good_lost": ("good", "c.mask & applied = 0 AND c.mask & unused.value > 0"),
        "toxic_lost": ("toxic", "c.mask & applied = 0 AND c.mask & unused.value > 0"),
    }.items()))


def audit(cells: DataFrame) -> DataFrame:
    """The metrics of every step of every filter order, for each part of
    ``cells(part, mask, n, good, toxic)``; see :func:`document_filters`."""
    by_part = staged(cells.groupBy("part").agg(
        F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("cells")), "filter-cells")
    steps = cells.sparkSession.sql(ORDERS_SQL, cells=by_part)
    total = steps.groupBy("part", "letter").agg(F.sum("removed").alias("shapley"))
    return steps.join(total, ["part", "letter"]).select("part", "filter_order", "step", *METRICS, "shapley")


def document_filters(spark: SparkSession, root: str) -> DataFrame:
    """One row per source, order of the five filters and step.

    ``kept``, ``removed`` and ``redundant`` (failing, but removed earlier)
    count documents after the step; ``unique_fails`` fail this filter only;
    ``good_lost`` and ``toxic_lost`` are removed documents so labelled.
    ``shapley`` is what the step's filter removes, summed over all orders.
    An empty table gives no rows.
    """
    return audit(failure_cells(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet")))
