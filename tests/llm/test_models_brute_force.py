"""The text models' sums against plain enumeration, on small inputs made up for the tests."""

import itertools
import math

import numpy as np
import pytest

from stockcast.llm import language_id, toxicity


@pytest.mark.parametrize("seed", range(8))
def test_toxic_marginals_equal_all_labellings(seed):
    rng = np.random.default_rng(seed)
    evidence, weights = rng.normal(size=(3, 6)), rng.normal(size=3)
    single, pair = toxicity._marginals(evidence, weights)
    for row, own in enumerate(evidence):
        total, toxic, neighbours = 0.0, np.zeros(6), np.zeros(5)
        for labels in itertools.product((0, 1), repeat=6):
            y = np.array(labels)
            both = y[1:] * y[:-1]
            weight = math.exp(y @ (weights[0] * own + weights[1]) + weights[2] * both.sum())
            total, toxic, neighbours = total + weight, toxic + weight * y, neighbours + weight * both
        assert single[row] == pytest.approx(toxic / total) and pair[row] == pytest.approx(neighbours / total)


def test_word_likelihood_equals_all_segmentations():
    names = [b"a", b"b", b"ab", b"ba", b"aba", b"bbab", b"abababababab"]
    rng = np.random.default_rng(1)
    probabilities = rng.dirichlet(np.ones(len(names)), size=2).T

    def plain(word, language):
        if not word:
            return 1.0
        return sum(probabilities[i, language] * plain(word[len(p):], language) for i, p in enumerate(names) if word.startswith(p))

    words = [bytes(rng.choice([97, 98], size=n).astype(np.uint8)) for n in (*range(1, 15), 17)] + [b"ab" * 8]
    letters = np.array([list(w.ljust(36, b"a")) for w in words], dtype=np.uint8)
    got = language_id._log_likelihood(language_id.Pieces(names), probabilities, letters, np.array([len(w) for w in words]))
    assert got == pytest.approx(np.array([[math.log(plain(w, k)) for k in (0, 1)] for w in words]))
