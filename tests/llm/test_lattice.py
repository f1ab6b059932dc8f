"""Word probabilities over all segmentations against a plain recursion. The scores are made up."""

import math

import numpy as np
import pytest

from tokenledger.llm import lattice
from tokenledger.llm.lattice import Lattice

PIECES = ["a", "b", "ab", "ba", "aba", "é"]
SCORES = np.log(np.random.default_rng(2).dirichlet(np.ones(len(PIECES) + 2), size=3))


def plain(word, scores):
    """Sum over all segmentations, from the end of the word on."""
    known = dict(zip(PIECES, scores))
    after = [0.0]
    for i in range(len(word) - 1, -1, -1):
        ways = [
            (known[word[i:j]] if word[i:j] in known else scores[-2]) + after[j - i - 1]
            for j in range(i + 1, min(i + 3, len(word)) + 1)
            if word[i:j] in known or j == i + 1
        ]
        most = max(ways)
        after.insert(0, most + math.log(sum(math.exp(w - most) for w in ways)))
    return after[0] + scores[-1]


@pytest.mark.parametrize("together", [lattice.TOGETHER, 8])
def test_marginals_equal_a_plain_recursion(monkeypatch, together):
    monkeypatch.setattr(lattice, "TOGETHER", together)
    words = ["a", "abab", "xaéb", "ba" * 500, "q" * 1000, "aba"]
    got = Lattice(PIECES, SCORES).marginals(words)
    assert got == pytest.approx(np.array([[plain(w, s) for s in SCORES] for w in words]))
    assert got[4].max() < -690  # beyond what a plain number could hold


def test_expected_pieces_count_only_words_that_a_class_has():
    words, counts = ["ab", "aba", "x"], np.array([[3, 0, 0], [0, 2, 0], [1, 0, 5]])
    used = Lattice(PIECES, SCORES).expected(words, counts)
    assert used[2].tolist() == pytest.approx([0] * len(PIECES) + [5, 5])
    assert used[:, -1].tolist() == [4, 2, 5]  # each word has one end
    letters = np.array([*map(len, PIECES), 1])
    assert (used[:, :-1] @ letters).tolist() == pytest.approx([7, 6, 5])
