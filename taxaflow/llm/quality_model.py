"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages of which only the whole has a label.  Each
passage is described by how its characters follow one another, by kind, and
by how well it compresses, and a learned layer encodes that.  Gated attention
then learns from the document labels which passages decide, and the weighted
mean of the encoded passages is scored.

The model is trained in numpy on a bounded sample of labelled documents, and
scores all passages of every text in Spark tasks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxaflow.llm.training import Adam, held_out, learning_rows, sigmoid

PASSAGE = 1024
KINDS = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r\x0b\x0c", b"\n",
         b".,;:", b"!?", b"|<>", b"#*$%&", b"\"'()-_/\\=+@[]{}~^`"]
FEATURES = (len(KINDS) + 1) ** 2 + 2
ENCODED = 24
GATE = 12
MOST_DOCUMENTS = 8000
EPOCHS = 15
THRESHOLD = 0.3
BLOCK_BYTES = 2 << 20


def _kind_of_byte() -> np.ndarray:
    """The kind of each byte; 0 is for all that no kind lists."""
    kinds = np.zeros(256, np.int32)
    for kind, members in enumerate(KINDS, 1):
        kinds[list(members)] = kind
    return kinds


KIND_OF_BYTE = _kind_of_byte()


def describe(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages of all texts, and where each text's begin.
    An empty text has one passage without characters."""
    coded = [text.encode() for text in texts]
    counts = np.array([max(1, -(-len(c) // PASSAGE)) for c in coded])
    begins = np.cumsum(counts) - counts
    sizes = np.array([len(c) for c in coded])
    kinds = KIND_OF_BYTE[np.frombuffer(b"".join(coded), np.uint8)]
    inside = np.arange(len(kinds), dtype=np.int32) - np.repeat((np.cumsum(sizes) - sizes).astype(np.int32), sizes)
    passage = np.repeat(begins.astype(np.int32), sizes) + inside // PASSAGE
    n, width = int(counts.sum()), len(KINDS) + 1
    same = passage[1:] == passage[:-1]
    cells = (passage[1:] * width + kinds[1:]) * width + kinds[:-1]
    pairs = np.bincount(cells[same], minlength=n * width * width).reshape(n, width * width)
    length = np.bincount(passage, minlength=n)
    packed = [len(zlib.compress(c[i:i + PASSAGE], 1)) for c in coded for i in range(0, max(len(c), 1), PASSAGE)]
    return np.column_stack((np.sqrt(pairs / np.maximum(length, 1)[:, None]), packed / (length + 20.0),
                            np.log1p(length))).astype(np.float32), begins


class Attention:
    """Scores bags of passages with gated attention."""

    def __init__(self, features: np.ndarray, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.middle, self.spread = features.mean(0), features.std(0) + 0.02
        self.weights = {name: rng.normal(0, shape[0] ** -0.5, shape) for name, shape in {
            "encode": (FEATURES, ENCODED), "content": (ENCODED, GATE), "gate": (ENCODED, GATE),
            "attend": (GATE,), "out": (ENCODED,)}.items()}
        self.weights |= {"shift": np.zeros(ENCODED), "bias": np.zeros(1)}

    def forward(self, features: np.ndarray, begins: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """The logit of each bag; bags are runs of passages from ``begins``."""
        w = self.weights
        x = (features - self.middle) / self.spread
        encoded = np.tanh(x @ w["encode"] + w["shift"])
        content, gate = np.tanh(encoded @ w["content"]), sigmoid(encoded @ w["gate"])
        bag = np.repeat(np.arange(len(begins)), np.diff(np.append(begins, len(x))))
        weight = (content * gate) @ w["attend"]
        weight = np.exp(weight - np.maximum.reduceat(weight, begins)[bag])
        weight /= np.add.reduceat(weight, begins)[bag]
        pooled = np.add.reduceat(weight[:, None] * encoded, begins)
        if keep is not None:
            keep.update(x=x, encoded=encoded, content=content, gate=gate, bag=bag, weight=weight, pooled=pooled)
        return pooled @ w["out"] + w["bias"][0]

    def slopes(self, features: np.ndarray, begins: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean log loss, with a little weight decay."""
        k, w = {}, self.weights
        error = (sigmoid(self.forward(features, begins, k)) - labels) / len(labels)
        pooled = (error[:, None] * w["out"])[k["bag"]]
        toward = (pooled * k["encoded"]).sum(1)
        attend = k["weight"] * (toward - np.add.reduceat(k["weight"] * toward, begins)[k["bag"]])
        both = attend[:, None] * w["attend"]
        content = both * k["gate"] * (1 - k["content"] ** 2)
        gate = both * k["content"] * k["gate"] * (1 - k["gate"])
        encoded = k["weight"][:, None] * pooled + content @ w["content"].T + gate @ w["gate"].T
        encoded *= 1 - k["encoded"] ** 2
        found = {"out": k["pooled"].T @ error, "bias": error.sum(keepdims=True),
                 "attend": (k["content"] * k["gate"]).T @ attend, "content": k["encoded"].T @ content,
                 "gate": k["encoded"].T @ gate, "encode": k["x"].T @ encoded, "shift": encoded.sum(0)}
        return {name: slope + 1e-4 * w[name] for name, slope in found.items()}


def train(docs: DataFrame, labels: DataFrame, most: int = MOST_DOCUMENTS) -> Attention | None:
    """A model learned from all passages of at most ``most`` labelled
    documents; None without labels."""
    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [describe([text.as_py() or ""])[0].reshape(-1) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["label"], pa.array(rows, pa.list_(pa.float32()))],
                                             ["doc_id", "label", "features"])

    rows = (learning_rows(docs, labels, "quality", most)
            .mapInArrow(described, "doc_id long, label int, features array<float>").toArrow().to_pandas()
            .sort_values("doc_id", kind="stable"))
    if not len(rows):
        return None
    bags = [np.asarray(bag, np.float32).reshape(-1, FEATURES) for bag in rows["features"]]
    targets = rows["label"].to_numpy()
    model, rng = Attention(np.concatenate(bags)), np.random.default_rng(2)
    adam = Adam(model.weights, 0.003)
    for _ in range(max(EPOCHS, -(-1200 * 64 // len(bags)))):
        order = rng.permutation(len(bags))
        for part in np.array_split(order, -(-len(order) // 64)):
            sizes = np.array([len(bags[i]) for i in part])
            adam.step(model.slopes(np.concatenate([bags[i] for i in part]), np.cumsum(sizes) - sizes, targets[part]))
    return model


def score(docs: DataFrame, model: Attention | None) -> DataFrame:
    """``doc_id, score`` from 0 to 1 for every row of ``docs(doc_id, text)``;
    a null text counts as an empty one.  Without a model all score 1."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, texts, size = [np.zeros(0)], [], 0
            for text in batch["text"]:
                texts.append(text.as_py() or "")
                size += len(texts[-1])
                if size >= BLOCK_BYTES:
                    scores.append(sigmoid(model.forward(*describe(texts))))
                    texts, size = [], 0
            if texts:
                scores.append(sigmoid(model.forward(*describe(texts))))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(np.concatenate(scores))], ["doc_id", "score"])

    if model is None:
        return docs.select("doc_id", F.lit(1.0).alias("score"))
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score and verdict of every document."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    scored = score(docs, train(docs, spark.read.parquet(f"{root}/labels.parquet")))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
