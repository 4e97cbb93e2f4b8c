"""How the language model learns to spell rare words."""

import numpy as np

from taxaflow.llm.language_model import LEVELS, Mixer, learned_spelling, slot_counts


def test_every_distinct_word_is_learned(spark):
    # Made-up words, all of nine bytes with the space behind them.
    words = spark.range(0, 40_000, numPartitions=5).selectExpr("encode(format_string('w%07d', id), 'UTF-8') AS word")
    mixer = spark.sparkContext.broadcast(Mixer(slot_counts(words)))
    weights, outcomes = learned_spelling(words, mixer)
    assert outcomes.sum() == 40_000 * 9 * 8

    # The order and the spread of the words do not matter.
    again, others = learned_spelling(words.orderBy("word", ascending=False).coalesce(2), mixer)
    assert np.allclose(weights, again) and np.abs(outcomes - others).sum() < 100


def test_known_spelling_is_likelier(spark):
    # Made-up words again: consonants and vowels take turns.
    words = [(a + b + c + d).encode() for a in "bdfgk" for b in "aeiou" for c in "lmnrs" for d in "aeiou"]
    frame = spark.createDataFrame([(bytearray(word),) for word in words], "word binary")
    mixer = spark.sparkContext.broadcast(Mixer(slot_counts(frame)))
    weights, outcomes = learned_spelling(frame, mixer)
    refined = ((outcomes[..., 1] + 1) / (outcomes.sum(-1) + 2)).reshape(256 * LEVELS)
    usual, odd = mixer.value.log10([b"bela", b"lbae"], weights, refined)
    assert odd < usual - 2 and usual < 0
