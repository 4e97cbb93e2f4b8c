"""Quality rules for documents, judged per document and per host.

A document fails by itself when it is very short or mostly repeats itself.
Its host (the ``source`` column) is then judged by all its documents: the
host's failure rate is shrunk towards the rate of all hosts with a beta
prior that is fitted to the hosts themselves, so that a host with a handful
of documents is not condemned by one bad page.  Documents of a host whose
shrunk rate is at least ``max_host_failure`` are rejected too.

Everything runs as Spark SQL expressions.  Documents are measured inside
their own row, so texts are never shuffled; only counts per host are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxaflow.session import staged, work_dir

WORD = r"[^\x20\x09-\x0D]+"
BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
RUN = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
MAX_HOST_FAILURE = 0.5
SALTS = 16
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def measure(docs: DataFrame) -> DataFrame:
    """A struct ``doc`` with the columns of ``docs``, and as long columns
    n_words, word_chars (code points in words), n_symbols, n_dup_lines (lines
    with a word that equal an earlier line) and n_repeat_words (words inside
    eight-word runs that occur twice or more in the text, the first
    occurrence included).  A null text counts as an empty one."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))
    rows = docs.select(
        F.struct("*").alias("doc"), lines.alias("lines"),
        F.transform(F.regexp_extract_all(text, F.lit(f"({WORD})"), 1), lambda word: F.xxhash64(word)).alias("runs"),
        F.char_length(F.translate(text, BLANKS, "")).cast("long").alias("word_chars"),
        F.char_length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"))
    done = ["doc", "n_words", "word_chars", "n_symbols", "n_dup_lines"]
    rows = rows.select("doc", F.size("runs").cast("long").alias("n_words"), "word_chars", "n_symbols",
                       (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                       "runs")
    # Hashes of one word become hashes of two, four and eight words.  Every
    # step is a column of its own, so that it is computed once per row.
    for width in (1, 2, 4):
        rows = rows.select(*done, _joined(width).alias("runs"))
    whole = F.greatest(F.col("n_words") - RUN + 1, F.lit(0)).cast("int")
    rows = rows.select(*done, F.slice("runs", F.lit(1), whole).alias("runs"))
    # Sorted by value, runs that occur more than once stand next to an equal
    # one.  Texts without any need no sorting.
    placed = F.transform("runs", lambda value, i: F.struct(value.alias("value"), i.alias("at")))
    rows = rows.select(*done, F.when(F.size(F.array_distinct("runs")) < F.size("runs"), F.sort_array(placed))
                       .otherwise(F.slice(placed, 1, 0)).alias("runs"))
    repeated = F.filter("runs", lambda run, i: (
        run["value"].eqNullSafe(F.get("runs", i - 1)["value"]) | run["value"].eqNullSafe(F.get("runs", i + 1)["value"])))
    return rows.select(*done, _covered_words(F.sort_array(repeated["at"])).cast("long").alias("n_repeat_words"))


def _joined(width: int) -> Column:
    """The hash of each run together with the run ``width`` words later."""
    return F.transform("runs", lambda value, i: F.xxhash64(value, F.get("runs", i + width)))


def _covered_words(starts: Column) -> Column:
    """How many words the runs beginning at ascending ``starts`` cover."""
    begin = F.struct(F.lit(0).alias("end"), F.lit(0).alias("total"))
    return F.aggregate(
        starts, begin,
        lambda state, at: F.struct(
            (at + RUN).alias("end"),
            (state["total"] + at + RUN - F.greatest(at, state["end"])).alias("total")),
        lambda state: state["total"])


def base_failed() -> Column:
    """True for a measured text that is very short or mostly repeats itself."""
    return ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))


def host_verdicts(failures: DataFrame, max_failure: float = MAX_HOST_FAILURE) -> DataFrame:
    """``source, host_rate, host_rejected`` from rows of ``source, failed``.

    The prior is a beta distribution whose mean and spread match the hosts'
    own rates (method of moments, hosts weighted alike).  Where the hosts do
    not differ by more than chance, or there is one host only, the prior
    counts as much as an average host.  A null source is a host like others.
    """
    hosts = staged(failures.groupBy("source").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("failed").cast("long")).alias("bad")), "hosts")
    rate = F.col("bad") / F.col("n")
    prior = hosts.agg(
        F.avg(rate).alias("mean"), F.var_pop(rate).alias("spread"),
        F.avg(1 / F.col("n")).alias("noise"), F.avg("n").alias("average"))
    chance = F.col("mean") * (1 - F.col("mean"))
    between = F.col("spread") - chance * F.col("noise")
    weight = F.when(between > 0, F.greatest(chance / between - 1, F.lit(1.0))).otherwise(F.col("average"))
    prior = prior.select("mean", F.least(weight, F.col("average")).alias("weight"))
    mean, weight = (prior.select(name).scalar() for name in ("mean", "weight"))
    shrunk = (F.col("bad") + weight * mean) / (F.col("n") + weight)
    return hosts.select("source", shrunk.alias("host_rate"), (shrunk >= max_failure).alias("host_rejected"))


def _with_host_verdict(rows: DataFrame, hosts: DataFrame) -> DataFrame:
    """``rows(source, doc, ...)`` with host_rate and host_rejected.

    Spark broadcasts the hosts while it measures them to be small.  Beyond
    that the rows of a large host are spread over ``SALTS`` join keys."""
    rows = rows.withColumn("salt", F.pmod(F.xxhash64("doc.doc_id"), F.lit(SALTS)).cast("int"))
    hosts = hosts.select(F.col("source").alias("host"), "host_rate", "host_rejected",
                         F.explode(F.array(*map(F.lit, range(SALTS)))).alias("host_salt"))
    return rows.join(hosts, F.col("source").eqNullSafe(F.col("host")) & (F.col("salt") == F.col("host_salt")), "left")


def judge(docs: DataFrame, max_host_failure: float = MAX_HOST_FAILURE) -> DataFrame:
    """``doc_id``, the measures, base_failed, host_rate and kept, one row per
    row of ``docs``.  The measures are written once to the shared checkpoint
    folder, as the hosts' rates and the result both need them."""
    work_dir(docs.sparkSession)
    measured = (measure(docs.select("doc_id", "source", "text"))
                .select(F.struct("doc.doc_id").alias("doc"), "doc.source", *MEASURES,
                        base_failed().alias("base_failed"))
                .checkpoint())
    hosts = host_verdicts(measured.select("source", F.col("base_failed").alias("failed")), max_host_failure)
    return _with_host_verdict(measured, hosts).select(
        "doc.doc_id", *MEASURES, "base_failed", "host_rate",
        (~F.col("base_failed") & ~F.col("host_rejected")).alias("kept"))


def keep_good(docs: DataFrame, max_host_failure: float = MAX_HOST_FAILURE) -> DataFrame:
    """The rows of ``docs`` that pass the rules, with their own columns.

    Texts are measured twice, once for the hosts and once to filter, which
    is cheaper than carrying them through a shuffle."""
    failures = measure(docs.select("source", "text")).select("doc.source", base_failed().alias("failed"))
    judged = measure(docs).select("doc", "doc.source", base_failed().alias("failed"))
    # Both verdicts are one value: a filter on the measures alone would be
    # pushed below them, where Spark computes them again for each mention.
    return (_with_host_verdict(judged, host_verdicts(failures, max_host_failure))
            .filter(~F.greatest("failed", "host_rejected")).select("doc.*"))


def document_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of every document of the ``documents`` table."""
    return judge(spark.read.parquet(f"{root}/documents.parquet"))
