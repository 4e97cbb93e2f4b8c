"""Toxicity of texts by a bidirectional gated recurrent network.

A word enters as the sum of learned vectors for itself and for its first and
last characters, so that unseen forms of a known stem are recognised.  The
network reads windows of words from both sides, and attention weighs its
states into one score per window.  Every overlapping window of a text is
scored; the mean and the highest window score give the document's score.

The network is trained in numpy on windows of a bounded sample of labelled
documents, and scores in Spark tasks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxaflow.llm.training import Adam, fit_logistic, held_out, learning_rows, sigmoid

WINDOW = 48
STRIDE = 24
BUCKETS = 1 << 15
INPUT = 16
HIDDEN = 8
MOST_DOCUMENTS = 6000
WINDOWS_EACH = 4
EPOCHS = 4
THRESHOLD = 0.5
EDGES = ".,;:!?#*$%&|<>()[]{}\"'-_=+/\\~`^@"
BLOCK_WORDS = 500_000


def word_inputs(word: str) -> list[int]:
    """Table rows of a word: the word, its beginnings and its endings."""
    word = word.lower().strip(EDGES)
    parts = ("w" + word, *(f"{n}{word[:n]}" for n in (3, 4, 5, 6)), "-3" + word[-3:], "-4" + word[-4:])
    return [xxhash.xxh32_intdigest(part) % (BUCKETS - 1) + 1 for part in parts]


def windows_of(n: int) -> np.ndarray:
    """Where windows begin in a text of n words; the last one ends with it."""
    return np.unique(np.minimum(np.arange(0, max(n - WINDOW, 0) + STRIDE, STRIDE), max(n - WINDOW, 0)))


class Network:
    """Bidirectional GRU with attention pooling over windows of word numbers;
    number 0 is no word."""

    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)
        normal = lambda *shape: (rng.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)
        self.weights = {"table": rng.normal(0, 0.1, (BUCKETS, INPUT)).astype(np.float32),
                        "attend": normal(2 * HIDDEN), "out": normal(2 * HIDDEN), "bias": np.zeros(1, np.float32)}
        for side in "fb":
            self.weights |= {f"w{side}": normal(INPUT, 3 * HIDDEN), f"u{side}": normal(HIDDEN, 3 * HIDDEN),
                             f"c{side}": np.zeros(3 * HIDDEN, np.float32)}

    def embed(self, inputs: np.ndarray) -> np.ndarray:
        """Vectors of words given as rows of table places."""
        return self.weights["table"][inputs].sum(1)

    def _read(self, side: str, gates: np.ndarray, there: np.ndarray, keep: list | None) -> np.ndarray:
        """States after each word; ``gates`` are the words' shares, by place."""
        u, h = self.weights[f"u{side}"], np.zeros((gates.shape[1], HIDDEN), np.float32)
        states = np.empty((len(gates), *h.shape), np.float32)
        for t in range(len(gates)) if side == "f" else reversed(range(len(gates))):
            past = h @ u
            zr = sigmoid(gates[t, :, :2 * HIDDEN] + past[:, :2 * HIDDEN])
            z, r = zr[:, :HIDDEN], zr[:, HIDDEN:]
            new = np.tanh(gates[t, :, 2 * HIDDEN:] + r * past[:, 2 * HIDDEN:])
            after = np.where(there[t][:, None], new + z * (h - new), h)
            if keep is not None:
                keep.append((t, h, z, r, new, past[:, 2 * HIDDEN:]))
            states[t] = h = after
        return states

    def forward(self, vectors: np.ndarray, words: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """Logits of windows ``words[window, place]`` of numbers into ``vectors``."""
        at = words.T
        there = at > 0
        steps = {side: [] if keep is not None else None for side in "fb"}
        states = np.concatenate([
            self._read(side, (vectors @ self.weights[f"w{side}"] + self.weights[f"c{side}"])[at], there, steps[side])
            for side in "fb"], axis=2)
        weight = np.where(there, states @ self.weights["attend"], -30)
        weight = np.exp(weight - weight.max(0))
        weight /= weight.sum(0)
        pooled = (weight[:, :, None] * states).sum(0)
        if keep is not None:
            keep.update(steps=steps, states=states, weight=weight, pooled=pooled, there=there)
        return pooled @ self.weights["out"] + self.weights["bias"][0]

    def slopes(self, inputs: np.ndarray, words: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean log loss."""
        used, words = np.unique(words, return_inverse=True)
        if used[0] != 0:
            used, words = np.append(0, used), words + 1
        words = words.reshape(len(labels), -1)
        vectors, k, w = self.embed(inputs[used]), {}, self.weights
        error = ((sigmoid(self.forward(vectors, words, k)) - labels) / len(labels)).astype(np.float32)
        pooled = error[:, None] * w["out"]
        toward = (k["states"] * pooled).sum(2)
        attend = k["weight"] * (toward - (k["weight"] * toward).sum(0)) * k["there"]
        states = k["weight"][:, :, None] * pooled + attend[:, :, None] * w["attend"]
        found = {"out": k["pooled"].T @ error, "bias": error.sum(keepdims=True),
                 "attend": (attend[:, :, None] * k["states"]).sum((0, 1))}
        into = np.zeros_like(vectors)
        for i, side in enumerate("fb"):
            u, later = w[f"u{side}"], np.zeros((len(labels), HIDDEN), np.float32)
            gates = np.zeros((words.shape[1], len(labels), 3 * HIDDEN), np.float32)
            found[f"u{side}"] = np.zeros_like(u)
            for t, h, z, r, new, past in reversed(k["steps"][side]):
                slope = later + states[t, :, i * HIDDEN:(i + 1) * HIDDEN]
                here = slope * k["there"][t][:, None]
                d_new = here * (1 - z) * (1 - new * new)
                gates[t] = np.concatenate((here * (h - new) * z * (1 - z), d_new * past * r * (1 - r), d_new), 1)
                d_past = np.concatenate((gates[t, :, :2 * HIDDEN], d_new * r), 1)
                found[f"u{side}"] += h.T @ d_past
                later = slope - here + here * z + d_past @ u.T
            per_word = np.zeros((len(used), 3 * HIDDEN), np.float32)
            np.add.at(per_word, words.T.reshape(-1), gates.reshape(-1, 3 * HIDDEN))
            found[f"w{side}"], found[f"c{side}"] = vectors.T @ per_word, per_word.sum(0)
            into += per_word @ w[f"w{side}"].T
        found["table"] = np.zeros_like(w["table"])
        np.add.at(found["table"], inputs[used], into[:, None, :])
        return found


class Numbered(defaultdict):
    """Numbers for words from 1 on, in the order they are first asked for."""

    def __init__(self):
        super().__init__(count(1).__next__)

    def inputs(self) -> np.ndarray:
        rows = [word_inputs(word) for word in self]
        return np.array([[0] * 7, *rows], np.int32)


def _cut(numbers: np.ndarray, begins: np.ndarray) -> np.ndarray:
    padded = np.append(numbers, np.zeros(WINDOW, np.int32))
    return padded[begins[:, None] + np.arange(WINDOW)]


def document_features(scores: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Mean and highest window score of each document, and their product."""
    ends = np.append(begins[1:], len(scores))
    mean, top = np.add.reduceat(scores, begins) / (ends - begins), np.maximum.reduceat(scores, begins)
    return np.column_stack((mean, top, mean * top))


def train(docs: DataFrame, labels: DataFrame, most: int = MOST_DOCUMENTS) -> tuple[Network, np.ndarray] | None:
    """A network and its document weights, from windows of at most ``most``
    labelled documents; None when there are no labelled documents."""
    def some_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text in batch["text"]:
                words = (text.as_py() or "").split()
                begins = windows_of(len(words))
                chosen = begins[np.unique(np.linspace(0, len(begins) - 1, WINDOWS_EACH).astype(int))]
                texts.append([" ".join(words[b:b + WINDOW]) for b in chosen])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["label"], pa.array(texts, pa.list_(pa.string()))],
                                             ["doc_id", "label", "windows"])

    rows = (learning_rows(docs, labels, "toxic", most)
            .mapInArrow(some_windows, "doc_id long, label int, windows array<string>").toPandas()
            .sort_values("doc_id", kind="stable"))
    if not len(rows):
        return None
    number = Numbered()
    words = np.zeros((int(rows["windows"].map(len).sum()), WINDOW), np.int32)
    for i, text in enumerate(text for some in rows["windows"] for text in some):
        found = [number[w] for w in text.split()]
        words[i, :len(found)] = found
    each = rows["windows"].map(len).to_numpy()
    inputs, targets = number.inputs(), np.repeat(rows["label"].to_numpy(), each)
    network, rng = Network(), np.random.default_rng(2)
    adam = Adam(network.weights, 0.01)
    for _ in range(max(EPOCHS, -(-400 * 128 // len(words)))):
        order = rng.permutation(len(words))
        for part in np.array_split(order, -(-len(order) // 128)):
            adam.step(network.slopes(inputs, words[part], targets[part]))
    scores = sigmoid(network.forward(network.embed(inputs), words))
    return network, fit_logistic(document_features(scores, np.cumsum(each) - each), rows["label"].to_numpy())


def score(docs: DataFrame, model: tuple[Network, np.ndarray] | None) -> DataFrame:
    """``doc_id, score`` from 0 to 1 for every row of ``docs(doc_id, text)``;
    a null text counts as an empty one.  Without a model all score 0."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, weights = model
        for batch in batches:
            number, words, begins, total, scores = Numbered(), [], [0], 0, []

            def finish() -> np.ndarray:
                vectors, cut = network.embed(number.inputs()), np.concatenate(words)
                found = np.concatenate([sigmoid(network.forward(vectors, part))
                                        for part in np.array_split(cut, -(-len(cut) // 4096))])
                features = document_features(found, np.array(begins[:-1]))
                return sigmoid(features @ weights[:-1] + weights[-1])

            for text in batch["text"]:
                found = (text.as_py() or "").split()
                numbers = np.fromiter(map(number.__getitem__, found), np.int32, len(found))
                words.append(_cut(numbers, windows_of(len(found))))
                begins.append(begins[-1] + len(words[-1]))
                total += len(found)
                if total >= BLOCK_WORDS:
                    scores.append(finish())
                    number, words, begins, total = Numbered(), [], [0], 0
            if words:
                scores.append(finish())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.concatenate(scores) if scores else [], pa.float64())], ["doc_id", "score"])

    if model is None:
        return docs.select("doc_id", F.lit(0.0).alias("score"))
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    scored = score(docs, train(docs, spark.read.parquet(f"{root}/labels.parquet")))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
