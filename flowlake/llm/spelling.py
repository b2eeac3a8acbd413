"""Spelling variants of words, grouped under the spelling that most texts use.

Two words are near if one inserted, deleted or replaced code point turns one into the other. If the longer one
has L code points, their common prefix and common suffix then reach L - 1 together, so one of the two has L / 2
or more. Words are therefore filed under their first and under their last L / 2 code points, and only words
filed together are compared: as dense tiles of two padded code-point matrices, which give the length of the
common prefix and suffix of every pair at once. A pair found under both halves counts under the first only.

Tiles return a count and the best partner for each word, never pairs. Small files share a tile; one with more
than ``BLOCK_WORDS`` words is cut into blocks, and each pair of blocks is a task's work of its own.

Defined results for odd input: NULL words and words of NULL texts are left out; a word of any length is compared
whole; repeated rows are occurrences; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlake.session import materialize

LETTERS = "[A-Za-zÀ-ÿ]+"
MIN_LETTERS = 5
MIN_COUNT = 3
FORM_RATIO = 2
BLOCK_WORDS = 20_000
TILE_WORDS = 512
TILE_CELLS = 1 << 22

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_FILE = ["size", "side", "part", "i", "j"]
_PARTNER = "struct<less: bigint, word: string>"


def document_words(docs: DataFrame) -> DataFrame:
    """``doc_id, word`` for every run of letters, A-Z in lower case."""
    runs = F.regexp_extract_all(F.translate("text", _UPPER, _LOWER), F.lit(LETTERS), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word"))


def _codes(words: list[str], width: int, right: bool) -> np.ndarray:
    """One row of code points for each word, padded to ``width`` at the end, or at the start."""
    padded = "".join(w.rjust(width, "\0") if right else w.ljust(width, "\0") for w in words)
    codes = np.frombuffer(padded.encode("utf-32-le"), "<u4").reshape(len(words), width)
    return codes.astype(np.min_scalar_type(codes.max(initial=0)))


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many leading columns each row of ``a`` shares with each row of ``b``."""
    same = np.ones((len(a), len(b)), bool)
    length = np.zeros(same.shape, np.min_scalar_type(2 * a.shape[1]))
    for column in range(a.shape[1]):
        same &= a[:, None, column] == b[None, :, column]
        length += same
    return length


def _near(a: list[str], b: list[str], size: int, side: str) -> np.ndarray:
    """Which words of ``a`` and ``b``, the longer of both with ``size`` code points, are one edit apart."""
    prefix = _common(_codes(a, size, False), _codes(b, size, False))
    suffix = _common(_codes(a, size, True)[:, ::-1], _codes(b, size, True)[:, ::-1])
    near = (prefix + suffix >= size - 1) & (prefix < size)
    near &= prefix >= size // 2 if side == "first" else (prefix < size // 2) & (suffix >= size // 2)
    short = [np.array([len(w) < size for w in words]) for words in (a, b)]
    return near & ~(short[0][:, None] & short[1][None, :])


def _partners(words: list[str], counts: list[int], blocks: list[int] | None, size: int, side: str) -> list[tuple]:
    """``word, n_near, best partner`` of the words with a near one; with ``blocks``, of another block only."""
    order = sorted(range(len(words)), key=lambda w: (-counts[w], words[w]))  # the first partner found is the best
    words, counts = [words[w] for w in order], [counts[w] for w in order]
    block = None if blocks is None else np.array(blocks)[order]
    step = max(1, min(TILE_WORDS, TILE_CELLS // size))
    n_near, best = np.zeros(len(words), np.int64), np.full(len(words), len(words))
    for r in range(0, len(words), step):
        for c in range(r, len(words), step):
            near = _near(words[r : r + step], words[c : c + step], size, side)
            if block is not None:
                near &= block[r : r + step, None] != block[None, c : c + step]
            for start, found, other in ((r, near, c), (c, near.T, r))[: 1 + (r != c)]:
                at = start + np.flatnonzero(found.any(axis=1))
                n_near[at] += found[at - start].sum(axis=1)
                best[at] = np.minimum(best[at], other + found[at - start].argmax(axis=1))
    return [(words[w], int(n_near[w]), {"less": -counts[best[w]], "word": words[best[w]]}) for w in np.flatnonzero(n_near)]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by file -> the partners found in each; neighbouring small files are compared as one."""
    partner = pa.struct([("less", pa.int64()), ("word", pa.string())])

    def result(*tile) -> pa.RecordBatch:
        columns = list(zip(*_partners(*tile), strict=True)) or [[], [], []]
        kinds = (pa.string(), pa.int64(), partner)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["word", "n_near", "best"])

    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
    kind, words, counts = None, [], []
    for (size, side, _, i, j), file in groupby(rows, key=lambda row: row[:5]):
        new, n, blocks = (list(column) for column in list(zip(*file, strict=True))[5:])
        if i != j:
            yield result(new, n, blocks, size, side)
            continue
        if words and (kind != (size, side) or len(words) + len(new) > TILE_WORDS):
            yield result(words, counts, None, *kind)
            words, counts = [], []
        kind, words, counts = (size, side), words + new, counts + n
    if words:
        yield result(words, counts, None, *kind)


def near_words(words: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``word, n_near, best`` from distinct ``word, n``: how many near words, and the most frequent of them."""
    x = words.withColumn("size", F.explode(F.array(F.length("word"), F.length("word") + 1)))
    half, length = F.expr("size div 2").cast("int"), F.length("word")
    first = F.struct(F.lit("first").alias("side"), F.substring("word", F.lit(1), half).alias("part"))
    last = F.struct(F.lit("last").alias("side"), F.substring("word", length - half + 1, half).alias("part"))
    x = x.select("word", "n", "size", F.explode(F.array(first, last)).alias("at")).select("size", "at.*", "word", "n")
    files = x.groupBy("size", "side", "part").agg(F.expr(f"(count(*) - 1) div {block_words} + 1").cast("int").alias("blocks"), F.count("*").alias("held"))
    x = x.join(files.where("held > 1").drop("held"), ["size", "side", "part"])
    x = x.withColumn("block", F.pmod(F.xxhash64("word"), "blocks").cast("int"))
    x = x.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    x = x.withColumns({"i": F.least("block", "other"), "j": F.greatest("block", "other")})
    x = x.select(*_FILE, "word", "n", "block").repartition(*_FILE).sortWithinPartitions(*_FILE)
    found = x.mapInArrow(_compare, f"word string, n_near bigint, best {_PARTNER}")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))


def _last_forms(forms: DataFrame) -> DataFrame:
    """``word, root`` from ``word, form``: the end of each word's chain of forms.

    Each step doubles how far a word looks. Counts double along a chain, so six steps reach the end of any.
    """
    roots = materialize(forms.select("word", F.col("form").alias("root")), "spelling_roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(ahead, "root", "left_semi").isEmpty():
            return roots
        roots = materialize(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling_roots")


def spelling_groups(
    words: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, ratio: int = FORM_RATIO, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of all frequent words, from a row ``word`` for each occurrence.

    ``form`` is the most frequent near word if it occurs ``ratio`` times as often or more (ties: the first in
    code-point order), else NULL; ``root`` is where the chain of forms ends, the word itself if it has none.
    """
    counts = words.where(F.length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)
    counts = materialize(counts, "word_counts")
    found = counts.join(near_words(counts, block_words), "word", "left")
    strong = -F.col("best.less") >= ratio * F.col("n")
    found = found.select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"),
        F.when(strong, F.col("best.word")).alias("form"), F.when(strong, -F.col("best.less")).alias("form_n"),
    )
    found = materialize(found, "spelling_forms")
    roots = _last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
