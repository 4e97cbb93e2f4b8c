"""Byte-level BPE encoding and decoding by replaying merges over a corpus.

Each task gathers the distinct words of a block of documents and encodes
them together.  An inverted index leads from a merge to all the places of
all words where it can apply; merges are applied in the order of their
ranks, each to all its places at once, and only the neighbours of a merged
place are looked up again.  A document is then put together from its words,
so a word costs the same whether it occurs once or a million times.

The vocabulary is a rank file (base64 token, rank per line).  It is read by
the driver and sent to the tasks, so executors need no copy of it.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
import re
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

# The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# No match of it reaches past one of these stretches: white space up to the
# last character before a word, or a word with the space before it.
SPACE = r"\t-\r \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
STRETCH = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]")
BLOCK_BYTES = 48 << 20
NONE = np.iinfo(np.int32).max


class Merges:
    """The vocabulary of a rank file: token bytes by id, and merges by pair."""

    def __init__(self, ranks: bytes):
        by_token = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.tokens = {rank: token for token, rank in by_token.items()}
        self.width = max(self.tokens) + 1
        self.of_byte = np.array([by_token[bytes([b])] for b in range(256)], np.int32)
        pairs = {}
        for token, rank in by_token.items():
            for cut in range(1, len(token)):
                left, right = by_token.get(token[:cut]), by_token.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left * self.width + right] = rank
        self.keys = np.array(sorted(pairs), np.int64)
        self.ranks = np.array([pairs[k] for k in self.keys.tolist()], np.int32)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each pair merges into, or NONE."""
        wanted = left.astype(np.int64) * self.width + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.ranks[at], NONE)

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and where each word's ids begin
        (with the end as last entry)."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        begins = np.concatenate(([0], np.cumsum(sizes)))
        # One place more than there are bytes: what lies before the first and
        # after the last byte of a word is that last place, which never merges.
        total = int(begins[-1])
        ids = np.append(self.of_byte[np.frombuffer(b"".join(words), np.uint8)], 0).astype(np.int32)
        after = np.arange(1, total + 2, dtype=np.int32)
        before = np.arange(-1, total, dtype=np.int32)
        after[begins[1:][sizes > 0] - 1] = total
        before[begins[:-1][sizes > 0]] = total
        merge = np.full(total + 1, NONE, np.int32)
        inner = np.flatnonzero(after[:total] < total)
        merge[inner] = self.rank(ids[inner], ids[inner + 1])
        places: dict[int, list[np.ndarray]] = {}
        waiting: list[int] = []

        def index(at: np.ndarray) -> None:
            ranks = merge[at]
            at, ranks = at[ranks != NONE], ranks[ranks != NONE]
            if not len(at):
                return
            order = np.argsort(ranks, kind="stable")
            at, ranks = at[order], ranks[order]
            cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
            for rank, some in zip(ranks[np.append(0, cuts)].tolist(), np.split(at, cuts), strict=True):
                if rank not in places:
                    places[rank] = []
                    heapq.heappush(waiting, rank)
                places[rank].append(some)

        index(inner)
        alive = np.ones(total + 1, bool)
        alive[total] = False
        while waiting:
            rank = heapq.heappop(waiting)
            found = places.pop(rank)
            left = np.sort(np.concatenate(found)) if len(found) > 1 else found[0]
            left = left[merge[left] == rank]
            if len(left) > 1:
                left = _leftmost(left[np.append(True, left[1:] != left[:-1])], after)
            right = after[left]
            follow = after[right]
            ids[left] = rank
            alive[right] = False
            merge[right] = NONE
            after[left] = follow
            before[follow] = left
            lead = before[left]
            merge[left] = np.where(follow < total, self.rank(ids[left], ids[follow]), NONE)
            merge[lead] = np.where(lead < total, self.rank(ids[lead], ids[left]), NONE)
            merge[total] = NONE
            index(np.concatenate((left, lead)))
        kept = np.concatenate(([0], np.cumsum(alive[:total])))
        return ids[:total][alive[:total]], kept[begins]

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def _leftmost(left: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Of ascending places whose pairs may overlap (as in "aaa"), those that
    merge when pairs are taken from the left."""
    touching = np.append(False, after[left[:-1]] == left[1:])
    if not touching.any():
        return left
    at = np.arange(len(left))
    return left[(at - np.maximum.accumulate(np.where(touching, 0, at))) % 2 == 0]


@lru_cache(maxsize=2)
def _merges(ranks: bytes) -> Merges:
    return Merges(ranks)


def _encoded(batches: Iterator[pa.RecordBatch], merges: Merges,
             block_bytes: int) -> Iterator[tuple[int, np.ndarray]]:
    """``doc_id, ids`` of every row, a block of documents at a time."""
    split = regex.compile(PATTERN).findall
    rows: list[tuple[int, np.ndarray]] = []
    number: defaultdict[str, int] = defaultdict(count().__next__)
    size = 0

    def finish() -> Iterator[tuple[int, np.ndarray]]:
        words = [split(stretch) for stretch in number]
        ids, begins = merges.encode_words([word.encode() for some in words for word in some])
        begins = begins[np.concatenate(([0], np.cumsum([len(some) for some in words], dtype=np.int64)))]
        for doc_id, stretches in rows:
            first, lengths = begins[stretches], begins[stretches + 1] - begins[stretches]
            ends = np.cumsum(lengths)
            yield doc_id, ids[np.repeat(first - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]

    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
            text = text.as_py() or ""
            stretches = STRETCH.findall(text)
            rows.append((doc_id, np.fromiter(map(number.__getitem__, stretches), np.int32, len(stretches))))
            size += len(text)
            if size >= block_bytes:
                yield from finish()
                rows, size = [], 0
                number.clear()
                number.default_factory = count().__next__
    if rows:
        yield from finish()


def _decodable(batches: Iterator[pa.RecordBatch], merges: Merges,
               block_bytes: int) -> Iterator[tuple[int, np.ndarray]]:
    """``_encoded``, with all ids decoded again; an error if they do not give
    the text back."""
    expected: deque[bytes] = deque()

    def noted() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            expected.extend(hashlib.sha256((text.as_py() or "").encode()).digest() for text in batch["text"])
            yield batch

    for doc_id, ids in _encoded(noted(), merges, block_bytes):
        if hashlib.sha256(merges.decode(ids.tolist())).digest() != expected.popleft():
            raise ValueError(f"the ids of document {doc_id} do not decode to its text")
        yield doc_id, ids


def _tables(rows: Iterator[tuple], schema: pa.Schema, at_once: int = 500) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of a bounded number of rows."""
    chunk: list[tuple] = []
    for row in rows:
        chunk.append(row)
        if len(chunk) == at_once:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*chunk), schema.types)], schema=schema)
            chunk = []
    if chunk:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*chunk), schema.types)], schema=schema)


def encode(docs: DataFrame, ranks: bytes, block_bytes: int = BLOCK_BYTES, check: bool = False) -> DataFrame:
    """``doc_id, ids`` for every row of ``docs(doc_id, text)``; a null or empty
    text has no ids.  A task holds the distinct words and word numbers of
    about ``block_bytes`` of text, or of one longer text, at a time.  With
    ``check``, ids that do not decode to their text are an error."""
    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.list_(pa.int32()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _tables((_decodable if check else _encoded)(batches, _merges(ranks), block_bytes), schema)

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """``doc_id, content`` (the bytes) for every row of ``encoded(doc_id, ids)``."""
    schema = pa.schema([("doc_id", pa.int64()), ("content", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges = _merges(ranks)
        rows = ((doc_id, merges.decode(ids.as_py() or ())) for batch in batches
                for doc_id, ids in zip(batch["doc_id"].to_pylist(), batch["ids"], strict=True))
        return _tables(rows, schema)

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, content binary")


def digests(docs: DataFrame, ranks: bytes, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Encodes and decodes every text; returns ``doc_id``, n_tokens, and the
    SHA-256 of the ids (little-endian, 32 bits each) and of the decoded
    bytes, without moving the ids themselves out of the task."""
    schema = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()),
                        ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges = _merges(ranks)
        rows = ((doc_id, len(ids), hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest(),
                 hashlib.sha256(merges.decode(ids.tolist())).hexdigest())
                for doc_id, ids in _encoded(batches, merges, block_bytes))
        return _tables(rows, schema)

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def read_ranks(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """A rank file of ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def document_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of every text of the ``documents`` table."""
    return digests(spark.read.parquet(f"{root}/documents.parquet"), read_ranks())
