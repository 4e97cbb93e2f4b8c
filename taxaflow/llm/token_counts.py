"""Token counts of whole texts by a compiled finite-state tokenizer.

A BPE vocabulary decides the tokens of a text from left to right: the last
token of every prefix is the one piece that ends there and may follow the
last token of the prefix before it.  Two tokens may stand side by side when
merging their joined characters gives the same two back.  What the rest of a
text needs to know of a prefix is therefore finite: for each place where a
piece could still be under way, how far it has come, which token ends before
it and how many tokens ago.  These are the states of a deterministic
transducer; each transition carries the change in the number of tokens.
States and transitions are compiled when a text first needs them.

No piece holds a space behind another character, so the transducer is back
in its start state wherever a word's space begins.  Texts are cut there: the
state map of such a chunk is the same for every entry, a number of tokens and
the start state, and a scan over the chunks adds the numbers up.  Equal chunks
of a block of texts run through the transducer once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"
CHUNK = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
OVER_LIMIT = 4096
BLOCK_CHARS = 32 << 20
# States and counted chunks that a task keeps; beyond, it starts anew.
MOST_STATES = 200_000
MOST_CHUNKS = 1_000_000
# One piece may begin here, after nothing it could merge with.
START = ((0, "", 0),)


class Transducer:
    """Counts BPE tokens; ``scores`` gives each piece's merge priority."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.trie: dict[int, dict[str, int]] = {0: {}}
        self.piece_at: dict[int, str] = {}
        self.follows: dict[tuple[str, str], bool] = {}
        self.counted = Counted(self.run)
        for piece in scores:
            if self.merge(piece) == [piece]:
                node = 0
                for char in piece:
                    node = self.trie[node].setdefault(char, len(self.trie))
                    self.trie.setdefault(node, {})
                self.piece_at[node] = piece
        self.forget()

    def forget(self) -> None:
        """Drops all compiled states but the start."""
        self.start: dict[str, tuple[dict, int]] = {}
        self.states = {START: self.start}
        self.meaning = {id(self.start): START}

    def merge(self, text: str) -> list[str]:
        """The BPE tokens of a short text, by its best merge each time."""
        parts = list(text)
        while len(parts) > 1:
            best = max(range(len(parts) - 1),
                       key=lambda i: (self.scores.get(parts[i] + parts[i + 1], -np.inf), -i))
            if parts[best] + parts[best + 1] not in self.scores:
                break
            parts[best:best + 2] = [parts[best] + parts[best + 1]]
        return parts

    def may_follow(self, left: str, right: str) -> bool:
        """``left`` is empty where nothing can merge across."""
        if (left, right) not in self.follows:
            self.follows[left, right] = not left or self.merge(left + right) == [left, right]
        return self.follows[left, right]

    def compile(self, state: dict, char: str) -> tuple[dict, int]:
        """Adds the transition for ``char``, and its target if that is new."""
        target, change = START, len(char.encode())
        if char in self.scores:
            under_way, last = [], ""
            for node, before, ago in self.meaning[id(state)]:
                node = self.trie[node].get(char, -1)
                if node < 0:
                    continue
                if not last and node in self.piece_at and self.may_follow(before, self.piece_at[node]):
                    last, change = self.piece_at[node], 1 - ago
                if self.trie[node]:
                    under_way.append((node, before, ago))
            target = (*((node, before, ago + change) for node, before, ago in under_way), (0, last, 0))
        if target not in self.states:
            self.states[target] = {}
            self.meaning[id(self.states[target])] = target
        state[char] = self.states[target], change
        return state[char]

    def run(self, chunk: str) -> int:
        """The tokens of a chunk that begins in the start state."""
        if len(self.states) > MOST_STATES:
            self.forget()
        state, tokens = self.start, 0
        for char in chunk:
            state, change = state.get(char) or self.compile(state, char)
            tokens += change
        return tokens

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text, with the space that the library puts before
        a text that isn't empty."""
        if len(self.counted) > MOST_CHUNKS:
            self.counted.clear()
        counts, ends = [], [0]
        for text in texts:
            chunks = CHUNK.findall(SPACE + text.replace(" ", SPACE)) if text else ()
            counts.append(np.fromiter(map(self.counted.__getitem__, chunks), np.int64, len(chunks)))
            ends.append(ends[-1] + len(chunks))
        scan = np.concatenate(([0], np.cumsum(np.concatenate(counts))))
        return np.diff(scan[ends])


class Counted(dict):
    """Counts of chunks, filled in when first asked for."""

    def __init__(self, run: Callable[[str], int]):
        self.run = run

    def __missing__(self, chunk: str) -> int:
        self[chunk] = tokens = self.run(chunk)
        return tokens


@lru_cache(maxsize=2)
def _transducer(pieces: tuple[tuple[str, float], ...]) -> Transducer:
    return Transducer(dict(pieces))


def count_tokens(docs: DataFrame, pieces: tuple[tuple[str, float], ...], block: int = BLOCK_CHARS) -> DataFrame:
    """``doc_id, n_bytes`` (of the text in UTF-8) and ``n_tokens`` for every
    row of ``docs(doc_id, text)``; a null or empty text has none.  ``pieces``
    are the vocabulary's pieces and scores; a task counts about ``block``
    characters, or one longer text, at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _transducer(pieces)
        for batch in batches:
            counts, size, texts = [], 0, []
            for text in batch["text"]:
                texts.append(text.as_py() or "")
                size += len(texts[-1])
                if size >= block:
                    counts.append(counter.count(texts))
                    size, texts = 0, []
            if texts:
                counts.append(counter.count(texts))
            tokens = pa.array(np.concatenate(counts) if counts else [], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_bytes"], tokens],
                                             ["doc_id", "n_bytes", "n_tokens"])

    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    return docs.select("doc_id", "text", size).mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")


def read_pieces(folder: str | None = None, name: str = "piece_bpe_32k.model") -> tuple[tuple[str, float], ...]:
    """Pieces and scores of a model in ``folder``, by default TOKENIZER_DIR."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=os.path.join(folder or os.environ["TOKENIZER_DIR"], name))
    return tuple((model.id_to_piece(i), model.get_score(i)) for i in range(model.vocab_size())
                 if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i)))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is too long for a
    context of ``OVER_LIMIT`` tokens."""
    counted = count_tokens(spark.read.parquet(f"{root}/documents.parquet"), read_pieces())
    return counted.withColumn("over_limit", F.col("n_tokens") > OVER_LIMIT)
