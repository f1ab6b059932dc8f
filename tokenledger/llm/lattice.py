"""Marginal probability of words over all their segmentations into vocabulary pieces."""

from __future__ import annotations

import string

import numpy as np

#: A character outside the vocabulary shares one score with this many others.
OTHER_CHARACTERS = 150_000
NEVER = -1e30
#: Words of one length are handled in groups of so many characters, or one longer word.
TOGETHER = 1 << 14
_BASE = np.uint64(0x9E3779B97F4A7C15)


def vocabulary_pieces(tokenizer_file: str) -> tuple[list[str], np.ndarray]:
    """Pieces of a tokenizer's vocabulary without white space, A to Z in lower case, and the
    scores its order implies: natural logs of Zipf's law over the ranks."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    ranks: dict[str, int] = {}
    for rank in sorted(tokenizer.get_vocab(with_added_tokens=False).values()):
        piece = tokenizer.decode([rank]).strip().translate(lower)
        if piece and "�" not in piece and len(piece.split()) == 1:
            ranks.setdefault(piece, rank)
    weights = 1.0 / (np.array(list(ranks.values()), dtype=float) + 50)
    return list(ranks), np.log(weights / weights.sum())


def _hashes(codes: np.ndarray) -> np.ndarray:
    """Hashes of all prefixes of each row."""
    out = np.zeros((len(codes), codes.shape[1] + 1), dtype=np.uint64)
    for i in range(codes.shape[1]):
        out[:, i + 1] = out[:, i] * _BASE + codes[:, i] + np.uint64(1)
    return out


def _codes(words: list[str]) -> np.ndarray:
    """Words of one length as rows of code points."""
    data = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype="<u4")
    return data.reshape(len(words), -1).astype(np.uint64)


class Lattice:
    """All segmentations of words into ``pieces``, weighted by the pieces' scores.

    ``scores`` has a row for each class of text and, after the pieces, a column for a character
    outside the vocabulary and one for the end of a word; all are natural logs.
    """

    def __init__(self, pieces: list[str], scores: np.ndarray):
        by_hash = {}
        for i, piece in enumerate(pieces):
            by_hash[int(_hashes(_codes([piece]))[0, -1])] = i
        self._sorted = np.array(sorted(by_hash), dtype=np.uint64)
        self._ids = np.array([by_hash[int(h)] for h in self._sorted], dtype=np.int64)
        self._other, self._end = len(pieces), len(pieces) + 1
        self.scores = np.concatenate([scores, np.full((len(scores), 1), NEVER)], axis=1)
        #: The lengths that pieces have; a character outside the vocabulary has length 1.
        self._lengths = np.array(sorted({1, *map(len, pieces)}))
        self._powers = np.cumprod(np.append(np.uint64(1), np.full(self._lengths[-1], _BASE)))

    def _up_to(self, size: int) -> np.ndarray:
        return self._lengths[: np.searchsorted(self._lengths, size, side="right")]

    def _arcs(self, words: list[str]) -> np.ndarray:
        """Piece of each word that starts at each place with each of the lengths; the last id if none."""
        hashes = _hashes(_codes(words))
        size = hashes.shape[1] - 1
        lengths = self._up_to(size)
        arcs = np.full((len(words), size, len(lengths)), self._end + 1, dtype=np.int32)
        for i, n in enumerate(lengths):
            found = hashes[:, n:] - hashes[:, :-n] * self._powers[n]
            at = np.minimum(np.searchsorted(self._sorted, found), len(self._sorted) - 1)
            known = self._sorted[at] == found
            missing = self._other if n == 1 else self._end + 1
            arcs[:, : size - n + 1, i] = np.where(known, self._ids[at], missing)
        return arcs

    def _forward(self, weights: np.ndarray) -> np.ndarray:
        """Log-sum of all paths from the start to each place, by class and word."""
        classes, count, size, _ = weights.shape
        out = np.full((classes, count, size + 1), NEVER)
        out[:, :, 0] = 0
        for j in range(1, size + 1):
            n = self._up_to(j)
            out[:, :, j] = _log_sum(out[:, :, j - n] + weights[:, :, j - n, np.arange(len(n))])
        return out

    def _backward(self, weights: np.ndarray) -> np.ndarray:
        """Log-sum of all paths from each place to the end."""
        classes, count, size, _ = weights.shape
        out = np.full((classes, count, size + 1), NEVER)
        out[:, :, size] = 0
        for i in range(size - 1, -1, -1):
            n = self._up_to(size - i)
            out[:, :, i] = _log_sum(out[:, :, i + n] + weights[:, :, i, : len(n)])
        return out

    def marginals(self, words: list[str]) -> np.ndarray:
        """Natural log of each word's probability in each class: one row for each word."""
        out = np.empty((len(words), len(self.scores)))
        for at, same in by_length(words):
            arcs = self._arcs(same)
            # Only short words are followed in all classes at once: memory grows with length.
            step = len(self.scores) if arcs[..., 0].size <= TOGETHER else 1
            for k in range(0, len(self.scores), step):
                scores = self.scores[k : k + step]
                total = self._forward(scores[:, arcs])[:, :, -1]
                out[at, k : k + step] = (total + scores[:, self._end, None]).T
        return out

    def expected(self, words: list[str], counts: np.ndarray) -> np.ndarray:
        """How often each class is expected to use each piece, over ``counts`` of each word."""
        out = np.zeros((len(self.scores), self._end + 2))
        for at, same in by_length(words):
            all_arcs = self._arcs(same)
            for k, scores in enumerate(self.scores):
                # Most words occur in one class; the others have nothing to add.
                times = counts[at, k]
                arcs, times = all_arcs[times > 0], times[times > 0]
                if not len(times):
                    continue
                weights = scores[None, arcs]
                before, after = self._forward(weights), self._backward(weights)
                size = arcs.shape[1]
                for i, n in enumerate(self._up_to(size)):
                    used = before[0, :, : size - n + 1] + weights[0, :, : size - n + 1, i]
                    used = np.exp(used + after[0, :, n:] - before[0, :, -1:]) * times[:, None]
                    ids = arcs[:, : size - n + 1, i].ravel()
                    out[k] += np.bincount(ids, used.ravel(), minlength=out.shape[1])
                out[k, self._end] += times.sum()
        return out[:, :-1]


def _log_sum(values: np.ndarray) -> np.ndarray:
    most = values.max(axis=-1)
    return most + np.log(np.exp(values - most[..., None]).sum(axis=-1))


def by_length(words: list[str], together: int = TOGETHER):
    """Positions and words in groups of one length, at most ``together`` characters each."""
    lengths = np.array([len(w) for w in words], dtype=np.int64)
    order = np.argsort(lengths, kind="stable")
    cuts = np.flatnonzero(np.diff(lengths[order])) + 1
    for group in np.split(order, cuts):
        if len(group):
            step = max(1, together // max(1, int(lengths[group[0]])))
            for i in range(0, len(group), step):
                at = group[i : i + step]
                yield at, [words[k] for k in at]
