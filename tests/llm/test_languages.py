"""Language models against plain Kneser-Ney, and held-out accuracy."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from taxaflow.llm import languages

SYLLABLES = {"xa": ["ba", "lo", "ti", "ra", "su"], "yb": ["eth", "ing", "ough", "str", "ed"], "zc": ["ção", "ñor", "éu", "ba", "qui"]}


def invented(lang: str, rng: random.Random, words: int) -> str:
    """Made-up prose of a made-up language."""
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)) + "."


def plain_model(texts: list[str], alphabet: int):
    """Interpolated Kneser-Ney by its formula, over dicts of strings."""
    counts = [Counter() for _ in range(languages.ORDER + 1)]
    for text in texts:
        marked = "\x02" * (languages.ORDER - 1) + text
        for end in range(languages.ORDER, len(marked) + 1):
            counts[-1][marked[end - languages.ORDER:end]] += 1
    for length in range(languages.ORDER - 1, 0, -1):
        counts[length].update(gram[1:] for gram in counts[length + 1])
    totals, kinds, discounts = defaultdict(int), defaultdict(int), [0.0]
    for length in range(1, languages.ORDER + 1):
        ones, twos = (sum(n == k for n in counts[length].values()) for k in (1, 2))
        discounts.append(ones / (ones + 2 * twos) if ones and twos else 0.5)
        for gram, n in counts[length].items():
            totals[length, gram[:-1]] += n
            kinds[length, gram[:-1]] += 1

    def probability(gram: str) -> float:
        if not gram:
            return 1 / alphabet
        key = (len(gram), gram[:-1])
        lower = probability(gram[1:])
        if not totals[key]:
            return lower
        discount = discounts[len(gram)]
        return (max(counts[len(gram)][gram] - discount, 0) + discount * kinds[key] * lower) / totals[key]
    return probability


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(2)
    return [(i, invented(lang, rng, rng.randint(5, 60)), lang) for i in range(240) for lang in [["xa", "yb", "zc"][i % 3]]]


def test_probabilities_match_the_plain_formula(spark, corpus):
    table = languages.count_ngrams(spark.createDataFrame(corpus, "doc_id long, text string, lang string")).collect()
    counted = {}
    for lang in SYLLABLES:
        mine = [row for row in table if row.lang == lang]
        counted[lang] = (np.array([np.frombuffer(row.ngram, np.uint32) for row in mine]), np.array([row.n for row in mine]))
    models = languages.Models([*SYLLABLES], counted)

    def clean(text: str) -> str:
        return "".join(c if c.isalpha() else " " for c in text.lower())

    alphabet = len({c for _, text, _ in corpus for c in clean(text)}) + 1
    tests = ["balo tira", "the ING", "xyz?", "ção 12 ba", "q", "", "b" * 40]
    entropies, letters = models.entropies(tests)
    assert letters.tolist() == [8, 6, 3, 5, 1, 0, 40]
    for column, lang in enumerate(SYLLABLES):
        probability = plain_model([clean(text) for _, text, of in corpus if of == lang], alphabet)
        for text, found in zip(["balo tira", "the ing", "xyz ", "ção ba", "q", None, "b" * 40], entropies[:, column]):
            if text:
                marked = "\x02" * (languages.ORDER - 1) + text
                bits = [-math.log(probability(marked[i:i + languages.ORDER])) for i in range(len(text))]
                assert found == pytest.approx(sum(bits) / len(bits), rel=1e-4)


def test_held_out_texts_get_their_language(spark, corpus):
    schema = "doc_id long, text string, lang string, score string"
    odd = [(1000, None, "xa", None), (1001, "", "yb", None), (1002, "12 # 3", None, None), (None, corpus[0][1], None, None),
           (1003, " ".join(text for _, text, lang in corpus if lang == "yb") * 30, None, None)]
    docs = spark.createDataFrame([(*row, None) for row in corpus] + odd, schema)
    identifier = languages.train(docs.filter("doc_id < 150 OR doc_id > 900"))
    found = {row.doc_id: row for row in languages.identify(docs, identifier).collect()}
    assert len(found) == len(corpus) + len(odd)
    assert np.mean([found[i].lang_pred == lang for i, _, lang in corpus[150:]]) > 0.97
    assert all(0 <= row.score <= 1 and row.rejected == (row.score < 0.5) for row in found.values())
    assert [found[i].lang_pred for i in (1000, 1001, 1002, None, 1003)] == ["und"] * 3 + ["xa", "yb"]


def test_without_texts_or_languages(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, None, "en")], "doc_id long, text string, lang string")
    assert languages.train(docs) is None
    assert [row.lang_pred for row in languages.identify(docs, None).collect()] == ["und"] * 2
    one = spark.createDataFrame([(i, f"only one language {i}", "en") for i in range(40)], docs.schema)
    assert {row.lang_pred for row in languages.identify(one, languages.train(one)).collect()} == {"en"}
    assert languages.identify(docs.limit(0), languages.train(one)).count() == 0
