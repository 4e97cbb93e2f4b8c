"""Language-model scores of texts by logistic context mixing.

Every token is predicted bit by bit.  The frequent words (``FREQUENT`` words at
most, as each has more than that share of the tokens) are the leaves of a
binary tree, frequent ones near the root; one more leaf stands for all other
words.  At each node the zeros and ones that followed in the corpus are counted
alone, after a group of previous words and after the previous word's kind.
These predictions are combined in the logistic domain by weights that the
evidence for the closest context selects, and an adaptive table then corrects
the result by how such predictions came out.  Node counts are all that the
weights need from the corpus, so they learn from every token.

Rare and new words are then told apart by their counts and by their spelling,
which a second mixer predicts: the last one to five bytes of the word each name
a hashed slot with the bits that followed there.  Each distinct word is spelled,
learned and scored once, however often it occurs.

Last, each text is learned while it is read: a word may also be drawn from
the words before it.

Counts cover all learning documents and are kept by Spark.  The frequent words
are sent to all tasks; the others are joined.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxaflow.llm.training import held_out, sigmoid
from taxaflow.session import staged

ORDERS = 5
PAIRS = [(i, j) for i in range(ORDERS) for j in range(i, ORDERS)]
SLOTS = 1 << 19
PLACES = 4
SETS = PLACES * 256
FREQUENT = 1_000_000
BLOCK_BYTES = 32 << 20
SPELLED_BYTES = 1 << 19
LEARNED_BYTES = 1 << 16
TEXTS_AT_ONCE = 500
KINDS = 64
GROUPS = 8
LEVELS = 33
END = b""
RECALLED = (0.02, 0.1, 0.3, 0.6)
WARM_UP = 50


def words_of(text: str | None) -> list[bytes]:
    """The words of a text with A-Z in lower case, and its end."""
    return [*(text or "").encode().lower().split(), END]


def word_key(word: bytes) -> int:
    key = xxhash.xxh3_64_intdigest(word)
    return key - (1 << 64) if key >> 63 else key


def spelled(words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each of the eight bits of a byte: the bit's value in all bytes of
    all words (each with a space behind it), its slots, one row per order,
    and its set of weights."""
    text = np.frombuffer(b" ".join([*words, b""]), np.uint8).astype(np.uint64)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    inside = np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    context, contexts = np.zeros(len(text), np.uint64), []
    for order in range(1, ORDERS + 1):
        before = np.where(inside >= order, np.roll(text, order) + np.uint64(1), np.uint64(0))
        context = (context + before) * np.uint64(0x9E3779B97F4A7C15)
        contexts.append(context ^ (context >> np.uint64(31)))
    for bit in range(8):
        known = (np.uint64(1 << bit) | (text >> np.uint64(8 - bit))) if bit else np.ones(len(text), np.uint64)
        slots = np.array([((c + known) * np.uint64(0xC2B2AE3D27D4EB4F)) >> np.uint64(45) for c in contexts], np.int64)
        yield ((text >> np.uint64(7 - bit)) & np.uint64(1)).astype(np.int64), slots, (
            np.minimum(inside, PLACES - 1) * 256 + known.astype(np.int64))


class Mixer:
    """Predicts the spelling of words from counts[order, slot, bit].

    What it learns from words are sums, so they may be spread over any number
    of tasks.  These sums are added to ``total``."""

    def __init__(self, counts: np.ndarray):
        self.counts = counts

    @cached_property
    def odds(self) -> np.ndarray:
        """The log odds of a one in each slot."""
        return np.log((self.counts[..., 1] + 0.2) / (self.counts[..., 0] + 0.2))

    @cached_property
    def odds_without(self) -> np.ndarray:
        """The same, for each bit that may follow, with that bit left out of
        the counts: a word must not predict itself while it is learned."""
        zeros, ones = self.counts[..., 0] + 0.2, self.counts[..., 1] + 0.2
        return np.log(np.stack([ones / np.maximum(zeros - 1, 0.2), np.maximum(ones - 1, 0.2) / zeros], -1)).reshape(ORDERS, -1)

    def _predict(self, words: list[bytes], weights: np.ndarray, learning: bool) -> Iterator[tuple]:
        """For each bit of a byte: its values, the log odds by each order, the
        sets of weights, the mixed log odds and their level within the set."""
        for bit, slots, sets in spelled(words):
            odds, places = (self.odds_without, 2 * slots + bit) if learning else (self.odds, slots)
            inputs = [order.take(at) for order, at in zip(odds, places)]
            mixed = np.clip(sum(x * w.take(sets) for x, w in zip(inputs, weights)), -8, 8)
            yield bit, inputs, sets, mixed, sets % 256 * LEVELS + np.rint(2 * mixed).astype(np.int64) + LEVELS // 2

    def add_slopes(self, words: list[bytes], weights: np.ndarray, total: np.ndarray) -> None:
        """How the log probability of the words changes with each weight, and
        how that changes in turn with each pair of weights."""
        rows = total.reshape(-1, SETS)
        for bit, inputs, sets, mixed, _ in self._predict(words, weights, True):
            one = sigmoid(mixed)
            left, bend = bit - one, one * (1 - one)
            for row, x in zip(rows, inputs):
                row += np.bincount(sets, left * x, SETS)
            for row, (i, j) in zip(rows[ORDERS:], PAIRS):
                row += np.bincount(sets, bend * inputs[i] * inputs[j], SETS)

    def add_outcomes(self, words: list[bytes], weights: np.ndarray, total: np.ndarray) -> None:
        """How often zeros and ones came at each level of the predictions."""
        for bit, *_, level in self._predict(words, weights, True):
            total += np.bincount(2 * level + bit, minlength=len(total))

    def log10(self, words: list[bytes], weights: np.ndarray, refined: np.ndarray) -> np.ndarray:
        """The log10 probability of the spelling of each word; ``refined`` is
        the share of ones at each level."""
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        total = np.zeros(int(sizes.sum()))
        for bit, _, _, mixed, level in self._predict(words, weights, False):
            one = (sigmoid(mixed) + refined.take(level)) / 2
            total += np.log10(np.where(bit == 1, one, 1 - one))
        return np.add.reduceat(total, np.cumsum(sizes) - sizes)


def word_counts(docs: DataFrame) -> DataFrame:
    """``key, word, n`` for all words of ``docs(text, learn)``: n is how often
    the word occurs in the rows to learn from, 0 for words of others only."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counted: Counter[bytes] = Counter()
        size = 0

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(map(word_key, counted), pa.int64()), pa.array(list(counted), pa.binary()),
                 pa.array(list(counted.values()), pa.int64())], ["key", "word", "n"])

        for batch in batches:
            for text, learn in zip(batch["text"], batch["learn"].to_pylist()):
                words = words_of(text.as_py())
                counted.update(words if learn else dict.fromkeys(words, 0))
                size += sum(map(len, words))
                if size >= BLOCK_BYTES:
                    yield rows()
                    counted, size = Counter(), 0
        yield rows()

    return (docs.select("text", "learn").mapInArrow(run, "key long, word binary, n long")
            .groupBy("key").agg(F.min("word").alias("word"), F.sum("n").alias("n")))


def word_blocks(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[list[bytes]]:
    """The column ``word`` in lists of about ``most`` bytes."""
    block, size = [], 0
    for batch in batches:
        block += batch["word"].to_pylist()
        size += batch["word"].nbytes
        if size >= most:
            yield block
            block, size = [], 0
    if block:
        yield block


def summed(words: DataFrame, add: Callable[[list[bytes], np.ndarray], None], size: int,
           most: int = LEARNED_BYTES) -> np.ndarray:
    """What ``add`` adds up over all ``words(word)``.  Spark sums the tasks'
    arrays place by place, so the driver gets one array of this size."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for block in word_blocks(batches, most):
            add(block, total)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["place", "n"])

    found = words.mapInArrow(run, "place long, n double").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    sums = np.zeros(size)
    sums[found["place"].to_numpy()] = found["n"].to_numpy()
    return sums


def slot_counts(words: DataFrame) -> np.ndarray:
    """How often zeros and ones followed in each slot, over all distinct
    words: spelling serves new words, which frequent ones say little of."""
    def add(block: list[bytes], total: np.ndarray) -> None:
        orders = total.reshape(ORDERS, -1)
        for bit, slots, _ in spelled(block):
            for order in range(ORDERS):
                orders[order] += np.bincount(slots[order] * 2 + bit, minlength=SLOTS * 2)

    return summed(words, add, ORDERS * SLOTS * 2, SPELLED_BYTES).astype(np.float32).reshape(ORDERS, SLOTS, 2)


def learned_spelling(words: DataFrame, mixer: Broadcast[Mixer]) -> tuple[np.ndarray, np.ndarray]:
    """The mixer's weights, and how often zeros and ones came at each level of
    its predictions, both learned from every one of the distinct ``words``."""
    start = np.full((ORDERS, SETS), 1 / ORDERS)
    slopes = summed(words, lambda block, total: mixer.value.add_slopes(block, start, total),
                    (ORDERS + len(PAIRS)) * SETS).reshape(-1, SETS)
    bends = np.zeros((SETS, ORDERS, ORDERS))
    for (i, j), values in zip(PAIRS, slopes[ORDERS:]):
        bends[:, i, j] = bends[:, j, i] = values
    # A step of Newton's method: to where the slopes vanish if they go on as
    # they do.  A second one brought 0.2% more and would read all words again.
    weights = start + np.linalg.solve(bends + 10 * np.eye(ORDERS), slopes[:ORDERS].T[..., None])[..., 0].T
    return weights, summed(words, lambda block, total: mixer.value.add_outcomes(block, weights, total),
                           256 * LEVELS * 2).reshape(256, LEVELS, 2)


def rare_word_scores(counted: DataFrame, rare: Column, total: int, distinct: int) -> DataFrame:
    """``key, n, base, score`` per rare or new word of ``counted(key, word, n)``:
    the log10 probability by smoothed counts alone, and that of the word among
    all rare words, by its count and its spelling."""
    words = counted.filter(F.col("n") > 0).select("word")
    shared = counted.sparkSession.sparkContext.broadcast(Mixer(slot_counts(words)))
    weights, outcomes = learned_spelling(words, shared)
    centre = sigmoid((np.arange(LEVELS) - LEVELS // 2) / 2)
    refined = ((outcomes[..., 1] + 8 * centre) / (outcomes.sum(-1) + 8)).ravel()
    rest, once = counted.filter(rare).agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") == 1)).first()
    new = (once + 1) / (rest + 2)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch["n"].to_numpy()
            spelling = 10 ** shared.value.log10(batch["word"].to_pylist(), weights, refined) if len(batch) else n
            score = np.log10((1 - new) * n / max(rest, 1) + new * spelling + 1e-300)
            base = np.log10((n + 0.5) / (total + 0.5 * (distinct + 1)))
            yield pa.RecordBatch.from_arrays([batch["key"], batch["n"], pa.array(base), pa.array(score)],
                                             ["key", "n", "base", "score"])

    return counted.filter(rare).mapInArrow(run, "key long, n long, base double, score double")


def word_kinds(words: list[bytes]) -> np.ndarray:
    """The kind of each frequent word, most frequent first, as the word before
    another: the first ones are kinds of their own, the others go by their
    last two bytes.  All other words are of the last kind."""
    own = KINDS // 2
    return np.array([i if i < own else own + word_key(word[-2:]) % (KINDS - own - 1)
                     for i, word in enumerate(words)] + [KINDS - 1], np.int64)


class WordMixer:
    """Predicts words from the kind of the word before, bit by bit.

    ``counts[kind, word]`` says how often the word followed that kind.  A node
    of the tree is a range of words, cut where its occurrences halve."""

    def __init__(self, counts: np.ndarray):
        after = counts.astype(np.float64)
        groups = np.stack([after[group::GROUPS].sum(0) for group in range(GROUPS)])
        tables = (after.sum(0, keepdims=True), groups, after)
        self.sums = [np.concatenate((np.zeros((len(t), 1)), t.cumsum(1)), 1) for t in tables]
        self.rows = [np.zeros(KINDS, np.int64), np.arange(KINDS) % GROUPS, np.arange(KINDS)]
        self.weights = np.tile([0.3, 0.2, 0.5], (LEVELS, 1))
        centre = sigmoid((np.arange(LEVELS) - LEVELS // 2) / 2)
        self.seen = np.stack([8 * (1 - centre), 8 * centre], 1)

    def levels(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """First word, cut and end of all nodes, level by level."""
        every = self.sums[0][0] + np.arange(self.sums[0].shape[1]) * 0.5
        begin, end = np.array([0]), np.array([len(every) - 1])
        while len(begin := begin[inner := end - begin > 1]):
            end = end[inner]
            cut = np.clip(np.searchsorted(every, (every[begin] + every[end]) / 2), begin + 1, end - 1)
            yield begin, cut, end
            begin, end = np.column_stack((begin, cut)).ravel(), np.column_stack((cut, end)).ravel()

    def _predict(self, kinds: np.ndarray, begin: np.ndarray, cut: np.ndarray, end: np.ndarray,
                 without: int | None = None) -> tuple:
        """Predictions at nodes after ``kinds``; ``without`` is the value of a
        bit that is taken out of the counts it is predicted from."""
        inputs = []
        for sums, rows in zip(self.sums, self.rows):
            row = rows[kinds]
            middle = sums[row, cut]
            zeros, ones = middle - sums[row, begin], sums[row, end] - middle
            if without is not None:
                zeros, ones = (zeros, np.maximum(ones - 1, 0)) if without else (np.maximum(zeros - 1, 0), ones)
            inputs.append(np.log((ones + 0.4) / (zeros + 0.4)))
        gate = np.minimum(np.log2(1 + zeros + ones).astype(np.int64), LEVELS - 1)
        inputs = np.stack(inputs, -1)
        mixed = np.clip((inputs * self.weights[gate]).sum(-1), -8, 8)
        level = np.rint(2 * mixed).astype(np.int64) + LEVELS // 2
        return inputs, gate, sigmoid(mixed), level, self.seen[level, 1] / self.seen[level].sum(-1)

    def learn(self) -> None:
        """Goes down the tree once, with all tokens that passed each node."""
        slope, bend = np.zeros_like(self.weights), np.full_like(self.weights, 100.0)
        for begin, cut, end in self.levels():
            for kind in range(KINDS):
                middle = self.sums[2][kind, cut]
                kinds = np.full(len(cut), kind)
                for bit, times in enumerate((middle - self.sums[2][kind, begin], self.sums[2][kind, end] - middle)):
                    at = np.flatnonzero(times)
                    inputs, gate, mixed, level, _ = self._predict(kinds[at], begin[at], cut[at], end[at], bit)
                    slope[:] = 0
                    np.add.at(slope, gate, (times[at] * (bit - mixed))[:, None] * inputs)
                    np.add.at(bend, gate, (times[at] * mixed * (1 - mixed))[:, None] * inputs ** 2)
                    self.weights += 0.3 * slope / bend
                    np.add.at(self.seen, (level, bit), times[at])

    def log10(self) -> np.ndarray:
        """The log10 probability of each word after each kind."""
        size = self.sums[0].shape[1] - 1
        total = np.zeros((KINDS, size), np.float32)
        for begin, cut, end in self.levels():
            sizes = end - begin
            node = np.repeat(np.arange(len(cut)), sizes)
            places = np.arange(len(node)) + (begin - np.cumsum(sizes) + sizes)[node]
            bit = places >= cut[node]
            for kind in range(KINDS):
                *_, mixed, _, refined = self._predict(np.full(len(cut), kind), begin, cut, end)
                one = ((mixed + refined) / 2)[node]
                total[kind, places] += np.log10(np.where(bit, one, 1 - one))
        return total


def _adapted(words: np.ndarray, table: np.ndarray, kinds: np.ndarray, end: int) -> float:
    """The log10 probability of a text whose words may also be drawn from the
    words before them: at word t, with a chance that nears one of ``RECALLED``
    as the text goes on.  Texts repeat themselves more or less, so each of
    these shares counts by how well it predicts the text.

    Words are places in ``table`` or, for rare words, negative numbers.  The
    first of each rare word lacks its score among rare words, which is added
    later; from the second on, that is too small to count beside the text's."""
    n = len(words)
    order = np.argsort(words, kind="stable")
    starts = np.append(True, words[order][1:] != words[order][:-1])
    at = np.arange(n)
    earlier = np.empty(n, np.int64)
    earlier[order] = at - np.maximum.accumulate(np.where(starts, at, 0))
    places = np.where(words >= 0, words, table.shape[1] - 1)
    corpus = 10.0 ** table[kinds[np.append(end, places[:-1])], places] * ((words >= 0) | (earlier == 0))
    own, chance = earlier / np.maximum(at, 1), at / (at + WARM_UP)
    scores = np.array([np.log10(corpus + share * chance * (own - corpus)).sum() for share in RECALLED])
    return float(scores.max() + np.log10(np.mean(10 ** (scores - scores.max()))))


def numbered_texts(docs: DataFrame, keys: np.ndarray, kinds: np.ndarray, base: np.ndarray, end: int) -> DataFrame:
    """Two sorts of rows.  One per text of ``docs(row, doc_id, text, learn)``,
    with its words as ``numbers``: places in ``keys``, or negative for rare
    words, which ``rare`` lists.  And several per task, with a ``kind`` and how
    often each word ``followed`` it in the texts to learn from."""
    shared = docs.sparkSession.sparkContext.broadcast((keys, kinds, base))
    types = {"row": pa.int64(), "doc_id": pa.int64(), "n_bytes": pa.int64(), "n_tokens": pa.int64(),
             "n_known": pa.int64(), "base": pa.float64(), "numbers": pa.binary(),
             "rare": pa.list_(pa.struct([("key", pa.int64()), ("times", pa.int64())])),
             "kind": pa.int32(), "followed": pa.binary()}

    def table(columns: dict, rows: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [columns[name] if name == "rare" and name in columns else pa.array(columns.get(name, [None] * rows), kind)
             for name, kind in types.items()], list(types))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, kinds, base = shared.value
        number = {key: i for i, key in enumerate(keys.tolist())}
        known: dict[bytes, int] = {}
        followed = np.zeros(KINDS * len(kinds), np.int32)
        for batch in (batch.slice(at, TEXTS_AT_ONCE) for batch in batches for at in range(0, len(batch), TEXTS_AT_ONCE)):
            found, listed = [], []
            for row, doc_id, text, learn in zip(batch["row"].to_pylist(), batch["doc_id"].to_pylist(),
                                                batch["text"], batch["learn"].to_pylist()):
                text = text.as_py()
                words, rare, numbers = words_of(text), {}, []
                for word in words:
                    place = known.get(word)
                    if place is None:
                        key = word_key(word)
                        place = number.get(key)
                        if place is None:
                            place = -1 - rare.setdefault(key, len(rare))
                        else:
                            known[word] = place
                    numbers.append(place)
                at = np.array(numbers, np.int32)
                common = at >= 0
                if learn:
                    places = np.where(common, at, len(keys))
                    np.add.at(followed, kinds[np.append(end, places[:-1])] * len(kinds) + places, 1)
                found.append((row, doc_id, len((text or "").encode()), len(words), int(common.sum()),
                              base[at[common]].sum(), at.tobytes()))
                listed.append((np.fromiter(rare, np.int64, len(rare)),
                               np.bincount(-1 - at[~common], minlength=len(rare)).astype(np.int64)))
            rare_keys, times = map(np.concatenate, zip(*listed))
            pairs = pa.StructArray.from_arrays([pa.array(rare_keys), pa.array(times)], ["key", "times"])
            ends = np.cumsum([0, *(len(keys) for keys, _ in listed)])
            yield table({**dict(zip(types, zip(*found))),
                         "rare": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs)}, len(found))
        for kind, row in enumerate(followed.reshape(KINDS, -1)):
            if row.any():
                yield table({"kind": [kind], "followed": [row.tobytes()]}, 1)

    return docs.mapInArrow(run, "row long, doc_id long, n_bytes long, n_tokens long, n_known long, base double, "
                                "numbers binary, rare array<struct<key:long,times:long>>, kind int, followed binary")


def following_words(parts: DataFrame, size: int) -> np.ndarray:
    """The sums of ``followed`` as counts[kind, word]."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for kind, row in zip(batch["kind"].to_pylist(), batch["followed"]):
                sums[kind] = sums.get(kind, 0) + np.frombuffer(row.as_py(), np.int32).astype(np.int64)
        for kind, row in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([kind], pa.int32()), pa.array([row.tobytes()])],
                                             ["kind", "followed"])

    counts = np.zeros((KINDS, size), np.int64)
    summed = (parts.filter(F.col("kind").isNotNull()).select("kind", "followed").repartition(KINDS, "kind")
              .mapInArrow(run, "kind int, followed binary").toArrow())
    for kind, row in zip(summed["kind"].to_pylist(), summed["followed"]):
        counts[kind] = np.frombuffer(row.as_py(), np.int64)
    return counts


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, n_known, train_tokens, base_score, score``
    for every row of ``docs(doc_id, text)``.

    The model learns from the rows where ``learn`` is true.  Scores are log10
    probabilities of the whole text, its end included; a null or empty text
    is its end only.  Rows that share a doc_id are scored each by itself."""
    # Rows get a number of their own, so that a repeated doc_id is no trouble.
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text", learn.alias("learn"))
    counted = staged(word_counts(rows), "word-counts")
    total, distinct = counted.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    # Words seen once stand for new ones, also in a small corpus.
    common = (F.col("n") > 1) & (F.col("n") * FREQUENT >= total)
    rare = staged(rare_word_scores(counted, ~common, total, distinct), "rare-word-scores")
    frequent = counted.filter(common).toArrow().sort_by([("n", "descending"), ("key", "ascending")])
    words = frequent["word"].to_pylist()
    kinds, end = word_kinds(words), words.index(END) if END in words else len(words)
    base = np.log10((frequent["n"].to_numpy() + 0.5) / (total + 0.5 * (distinct + 1)))
    parts = staged(numbered_texts(rows, frequent["key"].to_numpy(), kinds, base, end), "numbered-texts")
    mixer = WordMixer(following_words(parts, len(kinds)))
    mixer.learn()
    shared = docs.sparkSession.sparkContext.broadcast((mixer.log10(), kinds))
    kept = ["row", "doc_id", "n_bytes", "n_tokens", "n_known", "base"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, kinds = shared.value
        for batch in batches:
            scores = [_adapted(np.frombuffer(text.as_py(), np.int32), table, kinds, end) for text in batch["numbers"]]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(scores, pa.float64())],
                                             [*kept, "score"])

    texts = parts.filter(F.col("row").isNotNull())
    scored = texts.select(*kept, "numbers").mapInArrow(
        run, "row long, doc_id long, n_bytes long, n_tokens long, n_known long, base double, score double")
    rest = (texts.select("row", F.inline("rare")).join(rare, "key")
            .groupBy("row").agg(F.sum(F.col("base") * F.col("times")).alias("rare_base"),
                                F.sum("score").alias("rare_score"),
                                F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("rare_known")))
    add = lambda a, b: F.col(a) + F.coalesce(b, F.lit(0))
    return scored.join(rest, "row", "left").select(
        "doc_id", "n_bytes", "n_tokens", add("n_known", "rare_known").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), add("base", "rare_base").alias("base_score"),
        add("score", "rare_score").alias("score"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of every document; a fifth of them is held out of learning."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    kept = held_out(1)
    bits = -F.col("score") / F.log10(F.lit(2.0)) / F.greatest("n_bytes", F.lit(1))
    return score_texts(docs, ~kept).select(
        "doc_id", kept.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score",
        bits.alias("bits_per_byte"))
