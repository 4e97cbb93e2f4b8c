"""The mixer of frequent words against a plain walk down its tree."""

import math

import numpy as np

from taxaflow.llm.language_model import GROUPS, KINDS, LEVELS, WordMixer


def plain_log10(mixer: WordMixer, counts: np.ndarray, kind: int, word: int) -> float:
    """Finds the word bit by bit, with all counts added up anew."""
    tables = [counts.sum(0), counts[kind % GROUPS::GROUPS].sum(0), counts[kind]]
    total, begin, end = 0.0, 0, counts.shape[1]
    weight = [n + 0.5 for n in tables[0]]
    while end - begin > 1:
        half, cut = sum(weight[begin:end]) / 2, begin
        while sum(weight[begin:cut]) < half:
            cut += 1
        cut = min(max(cut, begin + 1), end - 1)
        zeros = [int(table[begin:cut].sum()) for table in tables]
        ones = [int(table[cut:end].sum()) for table in tables]
        weights = mixer.weights[min(int(math.log2(1 + zeros[2] + ones[2])), LEVELS - 1)]
        mixed = sum(w * math.log((one + 0.4) / (zero + 0.4)) for w, zero, one in zip(weights, zeros, ones))
        mixed = min(max(mixed, -8), 8)
        seen = mixer.seen[round(2 * mixed) + LEVELS // 2]
        one = (1 / (1 + math.exp(-mixed)) + seen[1] / sum(seen)) / 2
        total += math.log10(one if word >= cut else 1 - one)
        begin, end = (cut, end) if word >= cut else (begin, cut)
    return total


def test_scores_equal_a_plain_walk_and_sum_to_one():
    counts = np.random.default_rng(5).zipf(1.6, (KINDS, 23)) % 1000
    counts[3] = 0
    mixer = WordMixer(counts)
    mixer.learn()
    found = mixer.log10()
    assert np.allclose((10.0 ** found).sum(1), 1, atol=1e-4)
    for kind in (0, 3, 17, KINDS - 1):
        for word in range(counts.shape[1]):
            assert math.isclose(found[kind, word], plain_log10(mixer, counts, kind, word), abs_tol=1e-4)


def test_the_word_before_helps():
    counts = np.ones((KINDS, 40), int)
    counts[np.arange(KINDS), np.arange(KINDS) % 40] = 500
    mixer = WordMixer(counts)
    mixer.learn()
    found = mixer.log10()
    assert (found[np.arange(KINDS), np.arange(KINDS) % 40] > math.log10(0.5)).all()


def test_a_single_leaf_is_certain():
    assert (WordMixer(np.zeros((KINDS, 1), int)).log10() == 0).all()
