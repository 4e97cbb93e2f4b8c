"""Finds training documents that hold passages of benchmark items.

Word n-grams of the items are the seeds.  A bit table of fixed size, made
from them, tells most other n-grams of a document apart at once; what is left
is grouped into passages, and a join on the seeds names the items each
passage may stem from.  Every seed counts, however often the corpus has it:
a frequent one may come from many copies of one leaking document.

Each pair of passage and item is then aligned (Smith-Waterman, on words), so
that copies with changed, added or missing words are found too.  The score
is the alignment's share of what the whole item would reach.  Pairs that have
too few words in common to reach the least score are not aligned.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxaflow.operators.skew import lookup_join
from taxaflow.session import staged

# A copy that keeps only two of the item's words in a row, and so has no seed,
# scores at most one word more than half of the item.
SEED_WORDS = 3
MIN_SCORE = 0.5
TABLE_BITS = 23
# Words taken along on both sides of the seeds, and between two of them; long
# items have a multiple of it.
MARGIN = 100
WORD = re.compile(r"\w+")
MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5], np.uint64)


def word_hashes(text: str | None) -> tuple[list[str], np.ndarray]:
    """Lower-case words and their hashes."""
    words = WORD.findall((text or "").lower())
    return words, np.array(list(map(xxhash.xxh3_64_intdigest, words)), np.uint64)


def seeds_of(hashes: np.ndarray) -> np.ndarray:
    """The hash of the n-gram that begins at each word; a text with fewer
    words than that has none."""
    n = len(hashes) - SEED_WORDS + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    mixed = sum(hashes[i:i + n] * MULTIPLIERS[i] for i in range(SEED_WORDS))
    return mixed ^ (mixed >> np.uint64(29))


def margin_of(n_words: int, min_score: float) -> int:
    """Words to take along on both sides of a seed of an item with so many
    words: ``MARGIN``, doubled until a copy that holds the seed and reaches
    ``min_score`` lies within them, wherever the seed is.  Added words lower
    the score, so such a copy has at most 2 - min_score times the item's."""
    margin = MARGIN
    while margin < (2 - min_score) * n_words:
        margin *= 2
    return margin


def item_seeds(items: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """``item_id, margin, seed`` for ``items(item_id, text)``, each once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item_id, text in zip(batch["item_id"], batch["text"]):
                hashes = word_hashes(text.as_py())[1]
                found = np.unique(seeds_of(hashes)).view(np.int64)
                yield pa.RecordBatch.from_arrays([
                    pa.array([item_id.as_py()] * len(found), pa.int64()),
                    pa.array([margin_of(len(hashes), min_score)] * len(found), pa.int64()),
                    pa.array(found)], ["item_id", "margin", "seed"])

    return items.select("item_id", "text").mapInArrow(run, "item_id long, margin long, seed long").distinct()


def seed_tables(seeds: DataFrame) -> dict[int, np.ndarray]:
    """For each margin, one bit for every value of a seed's last
    ``TABLE_BITS`` bits: a megabyte, however many items there are."""
    slots = seeds.select("margin", F.col("seed").bitwiseAND((1 << TABLE_BITS) - 1).cast("int").alias("slot")).distinct()
    tables = {}
    for margin, rows in slots.toPandas().groupby("margin"):
        bits = np.zeros(1 << TABLE_BITS, bool)
        bits[rows["slot"].to_numpy()] = True
        tables[int(margin)] = np.packbits(bits)
    return tables


def passages(docs: DataFrame, tables: dict[int, np.ndarray]) -> DataFrame:
    """``doc_id, margin, begin, words, seeds``: the stretches of
    ``docs(doc_id, text)`` around n-grams that may be seeds of items with that
    margin, as space-joined words."""
    schema = pa.schema([("doc_id", pa.int64()), ("margin", pa.int64()), ("begin", pa.int64()),
                        ("words", pa.string()), ("seeds", pa.list_(pa.int64()))])

    def around(hits: np.ndarray, margin: int) -> Iterator[tuple[int, int, np.ndarray]]:
        cuts = np.flatnonzero(np.diff(hits) > margin) + 1
        for group in np.split(hits, cuts) if len(hits) else ():
            # A long row of hits becomes passages that overlap.
            for first in range(int(group[0]), int(group[-1]) + 1, 4 * margin):
                some = group[(group >= first) & (group < first + 4 * margin)]
                if len(some):
                    yield max(0, int(some[0]) - margin), int(some[-1]) + SEED_WORDS + margin, some

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                words, hashes = word_hashes(text.as_py())
                seeds = seeds_of(hashes)
                slot = seeds & np.uint64((1 << TABLE_BITS) - 1)
                for margin, table in tables.items():
                    hits = np.flatnonzero(
                        table[slot >> np.uint64(3)] >> (7 - (slot & np.uint64(7))).astype(np.uint8) & 1)
                    rows += [(doc_id, margin, begin, " ".join(words[begin:end]), np.unique(seeds[some]).view(np.int64))
                             for begin, end, some in around(hits, margin)]
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, margin long, begin long, words string, seeds array<long>")


def alignment_scores(texts: list[np.ndarray], items: list[np.ndarray]) -> np.ndarray:
    """Smith-Waterman scores (match 1, mismatch and gap -1) of many pairs of
    word-number arrays at once, one anti-diagonal after the other."""
    rows, columns = max(map(len, items), default=0), max(map(len, texts), default=0)
    item = np.full((len(items), rows), -1, np.int64)
    text = np.full((len(texts), columns + 2 * rows), -2, np.int64)
    for i, (a, b) in enumerate(zip(items, texts)):
        item[i, :len(a)] = a
        text[i, rows:rows + len(b)] = b
    best = np.zeros(len(items), np.int32)
    before = last = np.zeros((len(items), rows + 1), np.int32)
    for diagonal in range(rows + columns):
        # Item word i meets text word diagonal - i.
        facing = text[:, diagonal + 1:diagonal + 1 + rows][:, ::-1]
        now = np.zeros_like(last)
        now[:, 1:] = np.maximum(before[:, :-1] + np.where(item == facing, 1, -1),
                                np.maximum(last[:, :-1], last[:, 1:]) - 1)
        np.maximum(now, 0, out=now)
        np.maximum(best, now.max(1), out=best)
        before, last = last, now
    return best


def _of_like_size(texts: list[np.ndarray], items: list[np.ndarray], cells: int = 1 << 24) -> Iterator[list[int]]:
    """The numbers of all pairs in groups to align at once.  Short pairs are
    padded to the longest of their group, so a group has at most ``cells``
    cells, or one pair."""
    group, rows, columns = [], 0, 0
    for i in sorted(range(len(items)), key=lambda i: len(items[i]) * len(texts[i])):
        rows, columns = max(rows, len(items[i])), max(columns, len(texts[i]))
        if group and (len(group) + 1) * rows * columns > cells:
            yield group
            group, rows, columns = [], len(items[i]), len(texts[i])
        group.append(i)
    if group:
        yield group


def _may_reach(min_score: float, passage: str, item: str) -> bool:
    """Whether enough of the item's words occur in the passage: an alignment
    scores at most one for each."""
    known, words = set(passage.split()), WORD.findall(item.lower())
    return sum(word in known for word in words) >= min_score * len(words)


def _aligned(batches: Iterator[pa.RecordBatch], min_score: float, at_once: int = 256) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        batch = batch.filter(pa.array([_may_reach(min_score, words.as_py(), item.as_py() or "")
                                       for words, item in zip(batch["words"], batch["item"])], pa.bool_()))
        for start in range(0, len(batch), at_once):
            part = batch.slice(start, at_once)
            texts = [np.array([xxhash.xxh3_64_intdigest(w) for w in t.split()], np.uint64).view(np.int64)
                     for t in part["words"].to_pylist()]
            items = [word_hashes(t)[1].view(np.int64) for t in part["item"].to_pylist()]
            scores = np.zeros(len(part))
            for group in _of_like_size(texts, items):
                scores[group] = alignment_scores([texts[i] for i in group], [items[i] for i in group])
            scores /= np.maximum([len(i) for i in items], 1)
            yield pa.RecordBatch.from_arrays([part["doc_id"], part["item_id"], pa.array(scores)],
                                             ["doc_id", "item_id", "score"])


def contaminated(docs: DataFrame, items: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """``doc_id, item_id, score``: the documents that hold an item, wholly or
    for the most part, each pair once with its best score.

    Items with fewer words than a seed, null ones too, are never found; so
    are rows without an id.  Items that repeat an item_id count as one item
    with several texts."""
    items = items.select("item_id", "text").filter(F.col("item_id").isNotNull()).distinct()
    seeds = staged(item_seeds(items, min_score), "seeds")
    found = staged(passages(docs, seed_tables(seeds)).filter(F.col("doc_id").isNotNull()), "passages")
    passage = ["doc_id", "margin", "begin"]
    hits = found.select(*passage, F.explode("seeds").alias("seed"))
    sources = seeds.groupBy("margin", "seed").agg(F.collect_set("item_id").alias("items"))
    pairs = (lookup_join(hits, sources, ["margin", "seed"], ["doc_id", "begin"], "inner")
             .select(*passage, F.explode("items").alias("item_id")).distinct()
             .join(found.select(*passage, "words"), passage))
    texts = items.groupBy("item_id").agg(F.collect_set("text").alias("texts"))
    return (lookup_join(pairs, texts, ["item_id"], ["doc_id"], "inner")
            .select("doc_id", "item_id", "words", F.explode("texts").alias("item"))
            .mapInArrow(lambda batches: _aligned(batches, min_score), "doc_id long, item_id long, score double")
            .filter(F.col("score") >= min_score)
            .groupBy("doc_id", "item_id").agg(F.max("score").alias("score")))


def drop_contaminated(docs: DataFrame, items: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """``docs`` without the documents that hold an item."""
    return docs.join(contaminated(docs, items, min_score).select("doc_id").distinct(), "doc_id", "left_anti").select(
        *docs.columns)


def document_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of ``documents`` and the ``benchmark`` items they hold."""
    return contaminated(spark.read.parquet(f"{root}/documents.parquet"),
                        spark.read.parquet(f"{root}/benchmark.parquet"))
