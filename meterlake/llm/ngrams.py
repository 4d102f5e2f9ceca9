"""Hashed character n-gram and word features of many texts at once, in numpy.

Texts are handled as one array of code points, so each step is a vector
operation over a few hundred thousand characters rather than a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Characters handled together. A longer text is read in several pieces.
BLOCK = 1 << 18

_ODD = 0x9E3779B97F4A7C15
_INVERSE = pow(_ODD, -1, 1 << 64)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of the hash base and of its inverse, modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        size = 1 << (n - 1).bit_length()
        base = np.full(size, _ODD, np.uint64)
        back = np.full(size, _INVERSE, np.uint64)
        base[0] = back[0] = 1
        _powers = (np.cumprod(base), np.cumprod(back))
    return _powers[0][:n], _powers[1][:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit reaches every output bit."""
    h = (h ^ (h >> np.uint64(30))) * _MIX
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def codepoints(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def word_hashes(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first position of every word: a maximal run without ASCII white space."""
    solid = np.empty(len(points) + 2, bool)
    solid[0] = solid[-1] = False
    solid[1:-1] = (points != 32) & ((points < 9) | (points > 13))
    edges = np.flatnonzero(solid[1:] != solid[:-1])
    start, end = edges[::2], edges[1::2]
    power, inverse = _powers_to(len(points) + 1)
    total = np.zeros(len(points) + 1, np.uint64)
    np.cumsum((points.astype(np.uint64) + np.uint64(1)) * power[:-1], out=total[1:])
    return mixed((total[end] - total[start]) * inverse[start]), start


def pieces(texts: list[str | None]) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Texts (null: empty) in groups of about ``BLOCK`` characters, with the number of each piece's text."""
    owner: list[int] = []
    group: list[str] = []
    size = 0
    for i, text in enumerate(texts):
        text = text or ""
        for at in range(0, max(len(text), 1), BLOCK):
            part = text[at : at + BLOCK]
            owner.append(i)
            group.append(part)
            size += len(part)
            if size >= BLOCK:
                yield np.array(owner), group
                owner, group, size = [], [], 0
    if owner:
        yield np.array(owner), group


def features(group: list[str], bits: int, words: bool) -> list[tuple[np.ndarray, np.ndarray]]:
    """Feature numbers below ``2**bits`` and the position of their text in ``group``.

    Character trigrams (with a blank before and after the text) come first and,
    if asked for, words, where a word equal to the one before it counts as the
    same "repeated word" feature whatever the word is.
    """
    points = codepoints("".join(f" {t}  " for t in group))
    lengths = np.fromiter(map(len, group), np.int64, len(group)) + 3
    ends = np.cumsum(lengths)
    owner = np.repeat(np.arange(len(group)), lengths)
    h = points[:-2] * np.uint32(0x85EBCA6B) + points[1:-1] * np.uint32(0xC2B2AE35) + points[2:] * np.uint32(0x27D4EB2F)
    h = (h ^ (h >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    inside = np.ones(len(points), bool)
    inside[ends - 1] = inside[ends - 2] = False
    inside = inside[:-2]
    out = [((h >> np.uint32(32 - bits)).astype(np.int64)[inside], owner[:-2][inside])]
    if words:
        hashes, start = word_hashes(points)
        of = owner[start]
        ids = (hashes >> np.uint64(64 - bits)).astype(np.int64)
        again = np.flatnonzero((hashes[1:] == hashes[:-1]) & (of[1:] == of[:-1])) + 1
        ids[again] = 0
        out.append((ids, of))
    return out


def counted(text: str | None, bits: int, words: bool) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of one text and their share of all its features."""
    found = [ids for _, group in pieces([text]) for ids, _ in features(group, bits, words)]
    ids, n = np.unique(np.concatenate(found), return_counts=True)
    return ids.astype(np.int32), (n / n.sum()).astype(np.float32)


def mean_weights(texts: list[str | None], weights: np.ndarray, words: bool) -> np.ndarray:
    """Per text, the mean over its features of the rows of ``weights`` (2**bits x columns)."""
    bits = int(weights.shape[0]).bit_length() - 1
    total = np.zeros((len(texts), weights.shape[1]))
    n = np.zeros(len(texts))
    for owner, group in pieces(texts):
        for ids, of in features(group, bits, words):
            count = np.bincount(of, minlength=len(group))
            np.add.at(n, owner, count)
            for k in range(weights.shape[1]):
                np.add.at(total[:, k], owner, np.bincount(of, weights[:, k][ids], len(group)))
    return total / np.maximum(n, 1)[:, None]
