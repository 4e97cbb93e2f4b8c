"""Language identification by character language models.

Every language gets an interpolated Kneser-Ney model of its letters: how
probable is a character after the ones before it?  A text is given the
language whose model needs the fewest bits per character.

The models are stored together: for each n-gram length one sorted array of
n-gram hashes, and beside it the log probabilities in all languages.  Most
characters are so found with one binary search for the longest n-gram.  Where
a text has an n-gram that no language knows, the weights of its context lead
to the next shorter one.

N-grams are counted by Spark over the whole texts of a sample of documents per
language.  A part of the sample is kept back to calibrate the score: the
probability that the prediction is right, from how far the second language is
behind and how long the text is.  Predictions below a limit count as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxaflow.llm.training import fit_logistic, sigmoid

ORDER = 5
DOCUMENTS_EACH = 1500
CALIBRATE_PERCENT = 10
MIN_SCORE = 0.5
BLOCK = 1 << 17
UNDETERMINED = "und"
START = "\x02"
"""Stands before a text as often as a context is long; never predicted."""
FACTOR = np.uint64(0x9E3779B97F4A7C15)
SNIPPETS = (4, 8, 16, 32, 64, 128)


@cache
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.array([chr(point).isalpha() for point in range(0x110000)])


def characters(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-case code points of all texts, each behind its start marks, the
    number of the text that each belongs to, and how many letters texts have.
    Whatever lies between letters becomes one space."""
    parts = [START * (ORDER - 1) + text.replace(START, " ").lower() for text in texts]
    codes = np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), np.uint32)
    owner = np.repeat(np.arange(len(parts)), [len(part) for part in parts])
    letter, mark = _letters()[codes], codes == ord(START)
    keep = letter | mark
    keep[1:] |= letter[:-1]
    counts = np.bincount(owner[letter], minlength=len(texts))
    return np.where(letter | mark, codes, np.uint32(32))[keep], owner[keep], counts


def hashes(columns: list[np.ndarray]) -> np.ndarray:
    """One hash per row of the characters in ``columns``, the oldest first.
    Equal characters give equal hashes for any number of columns."""
    value = np.zeros(len(columns[0]) if columns else 1, np.uint64)
    for column in columns:
        value += column
        value += np.uint64(1)
        value *= FACTOR
    return value


def endings(codes: np.ndarray, places: np.ndarray, length: int) -> np.ndarray:
    """Hashes of the ``length`` characters that end at each of ``places``."""
    return hashes([codes[places - back] for back in range(length - 1, -1, -1)])


def count_ngrams(docs: DataFrame) -> DataFrame:
    """``lang, ngram, n`` over whole texts: every character with the ones
    before it, as four bytes each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch["lang"].to_pylist(), object)
            for lang in np.unique(langs):
                texts = [text.as_py() or "" for text in batch["text"].filter(pa.array(langs == lang))]
                for _, part in _blocks(texts):
                    codes = characters(part)[0]
                    places = np.flatnonzero(codes != ord(START))
                    _, first, counts = np.unique(endings(codes, places, ORDER), return_index=True, return_counts=True)
                    grams = [codes[end - ORDER + 1:end + 1].tobytes() for end in places[first]]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(grams)), pa.array(grams, pa.binary()), pa.array(counts)],
                        ["lang", "ngram", "n"])

    return (docs.select("lang", "text").mapInArrow(run, "lang string, ngram binary, n long")
            .groupBy("lang", "ngram").agg(F.sum("n").alias("n")))


class Models:
    """Character models of several languages in shared sorted arrays."""

    def __init__(self, languages: list[str], counted: dict[str, tuple[np.ndarray, np.ndarray]]):
        """``counted`` has for each language its n-grams, one row of code
        points each, and how often each occurs."""
        self.languages = languages
        alphabet = len(np.unique(np.concatenate([grams[:, -1] for grams, _ in counted.values()]))) + 1
        levels = [_levels(*counted[lang]) for lang in languages]
        #: By length: sorted hashes, and log probabilities by language.
        self.ngrams: list[tuple[np.ndarray, np.ndarray]] = []
        #: By length: sorted hashes of contexts, and log weights by language.
        self.contexts: list[tuple[np.ndarray, np.ndarray]] = []
        shorter = np.full((1, len(languages)), 1 / alphabet)
        self.unknown = np.log(shorter[0])
        for length in range(1, ORDER + 1):
            parts = [level[length - 1] for level in levels]
            keys, first = np.unique(np.concatenate([part["key"] for part in parts]), return_index=True)
            suffix = np.concatenate([part["suffix"] for part in parts])[first]
            context = np.concatenate([part["context"] for part in parts])[first]
            contexts = np.unique(context)
            weights = np.ones((len(contexts), len(languages)))
            found = np.zeros((len(keys), len(languages)))
            for column, part in enumerate(parts):
                weights[np.searchsorted(contexts, part["contexts"]), column] = part["weights"]
                found[np.searchsorted(keys, part["key"]), column] = part["share"]
            below = shorter[np.searchsorted(self.ngrams[-1][0], suffix)] if self.ngrams else shorter
            shorter = found + weights[np.searchsorted(contexts, context)] * below
            self.ngrams.append((keys, np.log(shorter).astype(np.float32)))
            self.contexts.append((contexts, np.log(weights).astype(np.float32)))
            self.unknown = self.unknown + np.log(weights[0]) if length == 1 else self.unknown

    def log_probabilities(self, codes: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Of the characters at ``places`` after those before them, one column
        per language."""
        out = np.zeros((len(places), len(self.languages)), np.float32)
        rows = np.arange(len(places))
        for length in range(ORDER, 0, -1):
            keys, values = self.ngrams[length - 1]
            wanted = endings(codes, places[rows], length)
            at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            known = keys[at] == wanted
            out[rows[known]] += values[at[known]]
            rows = rows[~known]
            if length > 1 and len(rows):
                contexts, weights = self.contexts[length - 1]
                before = endings(codes, places[rows] - 1, length - 1)
                at = np.minimum(np.searchsorted(contexts, before), len(contexts) - 1)
                known = contexts[at] == before
                out[rows[known]] += weights[at[known]]
        out[rows] += self.unknown.astype(np.float32)
        return out

    def entropies(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Mean negative log probability per character of each text in each
        language, and the number of letters of each text."""
        total, length, letters = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts)), np.zeros(len(texts), int)
        for first, part in _blocks(texts):
            codes, owner, counts = characters(part)
            places = np.flatnonzero(codes != ord(START))
            values, owner = self.log_probabilities(codes, places), owner[places]
            for column in range(len(self.languages)):
                total[first:first + len(part), column] -= np.bincount(owner, values[:, column], len(part))
            length[first:first + len(part)] += np.bincount(owner, minlength=len(part))
            letters[first:first + len(part)] += counts
        return total / np.maximum(length, 1)[:, None], letters


def _blocks(texts: list[str]) -> Iterator[tuple[int, list[str]]]:
    """Runs of texts of bounded size with the number of their first one.  A
    text that is longer by itself comes in pieces, each of which begins as a
    text does."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        if size + len(text) > BLOCK and i > start:
            yield start, texts[start:i]
            start, size = i, 0
        if len(text) > BLOCK:
            for at in range(0, len(text), BLOCK):
                yield i, [text[at:at + BLOCK]]
            start, size = i + 1, 0
        else:
            size += len(text)
    if start < len(texts):
        yield start, texts[start:]


def _levels(grams: np.ndarray, counts: np.ndarray) -> list[dict[str, np.ndarray]]:
    """For every n-gram length the discounted shares of one language.

    The longest n-grams count as often as they occur; shorter ones as often
    as there are different characters before them."""
    levels = []
    for length in range(ORDER, 0, -1):
        keys, first, n = np.unique(hashes([*grams.T[-length:]]), return_index=True, return_counts=True)
        n = counts[first] if length == ORDER else n
        grams = grams[first]
        context = np.broadcast_to(hashes([*grams.T[ORDER - length:-1]]), len(grams))
        contexts, place = np.unique(context, return_inverse=True)
        ones, twos = (n == 1).sum(), (n == 2).sum()
        discount = ones / (ones + 2 * twos) if ones and twos else 0.5
        total, kinds = np.bincount(place, n), np.bincount(place)
        levels.append({"key": keys, "suffix": np.broadcast_to(hashes([*grams.T[ORDER - length + 1:]]), len(grams)), "context": context, "contexts": contexts,
                       "share": (n - discount) / total[place], "weights": discount * kinds / total})
    return levels[::-1]


def measures(entropies: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """What the calibration goes by: how far the second language is behind,
    per character and over the text, and the length of the text."""
    best = np.sort(entropies, axis=1)
    behind = best[:, 1] - best[:, 0] if best.shape[1] > 1 else np.full(len(best), 1.0)
    return np.column_stack((behind, np.log1p(behind * letters), np.log1p(letters)))


class Identifier:
    """Models with the weights of the calibrated score."""

    def __init__(self, models: Models, texts: list[str], langs: list[str]):
        """Calibrates on the texts, and on short pieces from within them, as
        whole texts are hardly ever mistaken."""
        self.models = models
        pieces = [(text[at:at + size], lang) for text, lang in zip(texts, langs)
                  for size in SNIPPETS for at in (len(text) // 2,)] + list(zip(texts, langs))
        entropies, letters = models.entropies([piece for piece, _ in pieces])
        named = np.array(models.languages, object)[entropies.argmin(1)]
        right = named == np.array([lang for _, lang in pieces], object) if pieces else np.zeros(0, bool)
        used = letters > 0
        self.weights = fit_logistic(measures(entropies, letters)[used], right[used].astype(float))

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        entropies, letters = self.models.entropies(texts)
        features = np.column_stack((measures(entropies, letters), np.ones(len(texts))))
        score = np.where(letters > 0, sigmoid(features @ self.weights), 0.0)
        best = entropies.argmin(1)
        return [self.models.languages[b] if n else UNDETERMINED for b, n in zip(best, letters)], score


def _learns() -> Column:
    """A quarter of the documents is kept out, by a checksum of doc_id; a null
    doc_id is not."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 != 2, F.lit(True))


def train(docs: DataFrame, most: int = DOCUMENTS_EACH) -> Identifier | None:
    """An identifier from about ``most`` documents per language of
    ``docs(doc_id, text, lang)``, chosen by a hash; None without any.

    Texts without a language, and null ones, teach nothing."""
    known = docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {row["lang"]: row["count"] for row in known.groupBy("lang").count().collect()}
    if not sizes:
        return None
    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / (1 << 30)
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, most / n)])[F.col("lang")]
    chosen = known.filter(draw < share).select("lang", "text", F.pmod(F.xxhash64("text"), F.lit(100)).alias("draw"))
    table = count_ngrams(chosen.filter(F.col("draw") >= CALIBRATE_PERCENT)).toArrow()
    langs = np.array(table["lang"].to_pylist(), object)
    grams = np.frombuffer(b"".join(table["ngram"].to_pylist()), np.uint32).reshape(-1, ORDER)
    counts = table["n"].to_numpy()
    languages = sorted(set(langs))
    if not languages:
        return None
    models = Models(languages, {lang: (grams[langs == lang], counts[langs == lang]) for lang in languages})
    kept = chosen.filter(F.col("draw") < CALIBRATE_PERCENT).select("lang", "text").collect()
    return Identifier(models, [row["text"] for row in kept], [row["lang"] for row in kept])


def identify(docs: DataFrame, identifier: Identifier | None, min_score: float = MIN_SCORE) -> DataFrame:
    """``doc_id, lang_pred, score, rejected`` for every row of
    ``docs(doc_id, text)``.

    A null text, and one without any letter, is ``und`` with score 0.  So are
    all texts without an identifier.  Predictions that score below
    ``min_score`` are marked as rejected."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, scores = identifier.predict([text.as_py() or "" for text in batch["text"]])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(langs, pa.string()), pa.array(scores)],
                                             ["doc_id", "lang_pred", "score"])

    if identifier is None:
        found = docs.select("doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    else:
        found = docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")
    return found.withColumn("rejected", F.col("score") < min_score)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document of the ``documents`` table."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return identify(docs, train(docs.filter(_learns()))).select(
        "doc_id", (~_learns()).alias("held_out"), "lang_pred", "score", "rejected")
