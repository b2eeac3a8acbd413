"""Context-tree weighting over bytes, decomposed into bits.

A node is a context of 0 to ``DEPTH`` preceding bytes together with the bits of the next byte seen so far.
It estimates the next bit by Krichevsky and Trofimov's rule from its counts, and mixes this with the
nodes of longer contexts below it, weighted by how well either described the training text. Trees are built
from counts of byte sequences: ``gram`` holds DEPTH + 1 bytes in one number, the last byte lowest.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

DEPTH = 5
#: Subtrees below this depth are built apart from each other; what lies above has at most 255 * 257 nodes.
SPLIT_DEPTH = 2
END = b"\xff"  # occurs in no UTF-8 text


class Level(NamedTuple):
    """Nodes of one context length: key (context and bit prefix), zeros and ones, weight of the own estimate."""

    depth: int
    key: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    own: np.ndarray
    log_weighted: np.ndarray


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series at x + 8, taken back to x > 0."""
    y = x + 8
    shift = np.log(x * (x + 1) * (x + 2) * (x + 3)) + np.log((x + 4) * (x + 5) * (x + 6) * (x + 7))
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - shift


def log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability of a sequence with these counts under the Krichevsky-Trofimov estimator."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - np.log(np.pi)


def buffer_grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The gram at every byte of the texts and their end marks, and where each text begins in it.

    Every text starts in the context of end marks alone.
    """
    size = np.array([len(t) + 1 for t in texts], np.int64)
    buffer = END * 8 + (END * DEPTH).join(texts) + END * DEPTH
    grams = np.ndarray((len(buffer) - 8,), ">u8", buffer, offset=1, strides=(1,)).astype(np.int64) & ((1 << 8 * DEPTH + 8) - 1)
    scored = np.repeat(np.tile([True, False], len(texts)), np.column_stack([size, np.full(len(texts), DEPTH - 1)]).ravel())
    return grams[scored], np.cumsum(size) - size


def _leaves(gram: np.ndarray, n: np.ndarray) -> tuple[Level, np.ndarray]:
    byte, context = gram & 255, gram >> 8 << 8
    nodes = np.concatenate([context | 1 << j | byte >> 8 - j for j in range(8)])
    bits = np.concatenate([byte >> 7 - j & 1 for j in range(8)])
    key, at = np.unique(nodes, return_inverse=True)
    ones = np.bincount(at, np.tile(n, 8) * bits, len(key))
    zeros = np.bincount(at, np.tile(n, 8), len(key)) - ones
    return Level(DEPTH, key, zeros, ones, np.ones(len(key)), log_estimate(zeros, ones)), at


def _shorter(below: Level) -> Level:
    """The nodes whose contexts lack the farthest byte of those below."""
    depth = below.depth - 1
    key, at = np.unique(below.key & ((1 << 8 * depth + 8) - 1), return_inverse=True)
    zeros, ones, children = (np.bincount(at, x, len(key)) for x in (below.zeros, below.ones, below.log_weighted))
    estimate = log_estimate(zeros, ones)
    both = np.logaddexp(estimate, children)
    return Level(depth, key, zeros, ones, np.exp(estimate - both), both - np.log(2))


def subtree(gram: np.ndarray, n: np.ndarray) -> tuple[list[Level], np.ndarray]:
    """Levels from DEPTH up to SPLIT_DEPTH, and the leaf of each gram and bit."""
    leaves, at = _leaves(gram, n)
    levels = [leaves]
    while levels[-1].depth > SPLIT_DEPTH:
        levels.append(_shorter(levels[-1]))
    return levels, at


class Mixed(NamedTuple):
    """Probability of a one given by a node and those above: ``sure`` plus ``left`` times what longer contexts say."""

    key: np.ndarray
    sure: np.ndarray
    left: np.ndarray

    def one(self) -> np.ndarray:
        return self.sure + self.left / 2  # an unseen node says one half

    def log_odds(self) -> np.ndarray:
        """Natural log odds of a one: as 32-bit numbers they still tell a nearly sure one from a sure one."""
        one = self.one()
        return np.log(one) - np.log1p(-one)


def mix_down(levels: list[Level], above: Mixed | None = None) -> list[Mixed]:
    """From the shortest contexts (the last level) to the longest."""
    out = []
    for level in reversed(levels):
        estimate = (level.ones + 0.5) / (level.zeros + level.ones + 1)
        sure, left = np.zeros(len(level.key)), np.ones(len(level.key))
        if above is not None:
            at = np.searchsorted(above.key, level.key & ((1 << 8 * level.depth) - 1))
            sure, left = above.sure[at], above.left[at]
        above = Mixed(level.key, sure + left * level.own * estimate, left * (1 - level.own))
        out.append(above)
    return out


def top_levels(split: Level) -> list[Mixed]:
    """The mixed nodes above SPLIT_DEPTH, from the weighted probabilities of all subtrees."""
    levels = [split]
    while levels[-1].depth:
        levels.append(_shorter(levels[-1]))
    return mix_down(levels[1:])


def tagged(depth: int, key: np.ndarray) -> np.ndarray:
    return depth << 56 | key


class Lookup:
    """An open-addressing table from numbers to values."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.bits = max(4, (2 * len(keys)).bit_length())
        self.keys, self.values = np.full(1 << self.bits, -1, np.int64), np.full(1 << self.bits, np.nan, np.float32)
        at, open_ = self._start(keys), np.arange(len(keys))
        while len(open_):
            slot = at[open_]
            free = self.keys[slot] == -1
            self.keys[slot[free]] = keys[open_[free]]
            placed = self.keys[slot] == keys[open_]
            self.values[slot[placed]] = values[open_[placed]]
            open_ = open_[~placed]
            at[open_] = at[open_] + 1 & (1 << self.bits) - 1

    def _start(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Values, NaN for unknown keys."""
        at = self._start(keys)
        found, out = self.keys[at], self.values[at]
        open_ = np.nonzero((found != keys) & (found != -1))[0]
        out[found == -1] = np.nan
        while len(open_):
            at[open_] = at[open_] + 1 & (1 << self.bits) - 1
            found = self.keys[at[open_]]
            out[open_] = np.where(found == keys[open_], self.values[at[open_]], np.nan)
            open_ = open_[(found != keys[open_]) & (found != -1)]
        return out


class Model:
    """Log10 probabilities of bytes: known grams from a table, others bit by bit from their longest known contexts."""

    def __init__(self, grams: np.ndarray, logs: np.ndarray, nodes: np.ndarray, odds: np.ndarray):
        order = np.argsort(nodes)
        self.grams, self.nodes, self.odds = Lookup(grams, logs), nodes[order], odds[order]

    def log10(self, grams: np.ndarray) -> np.ndarray:
        out = self.grams.get(grams).astype(np.float64)
        new = np.nonzero(np.isnan(out))[0]
        if len(new):
            unseen, at = np.unique(grams[new], return_inverse=True)
            out[new] = self._spelled(unseen)[at]
        return out

    def _spelled(self, gram: np.ndarray) -> np.ndarray:
        byte, total = gram & 255, np.zeros(len(gram))
        for j in range(8):
            node = gram >> 8 << 8 | 1 << j | byte >> 8 - j
            odds, open_ = np.zeros(len(gram)), np.ones(len(gram), bool)
            for depth in range(DEPTH, -1, -1):
                key = tagged(depth, node & ((1 << 8 * depth + 8) - 1))
                at = np.searchsorted(self.nodes, key).clip(0, max(0, len(self.nodes) - 1))
                hit = open_ & (self.nodes[at] == key) if len(self.nodes) else np.zeros(len(gram), bool)
                odds[hit] = self.odds[at[hit]]
                open_ &= ~hit
            total -= np.logaddexp(0, np.where(byte >> 7 - j & 1, -odds, odds)) / np.log(10)
        return total
