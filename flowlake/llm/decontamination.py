"""Benchmark decontamination: passages of documents within an edit budget of a benchmark item.

Texts are compared as lower-cased bytes (A-Z) with single spaces. An item of m characters may differ in
``error_rate * m`` edits. By the q-gram lemma such a passage shares at least m - q + 1 - q * edits q-grams
with the item, all on diagonals that differ by no more than the edits. Shared q-grams are therefore counted
in overlapping bands of diagonals; bands that reach the bound are verified by banded alignment.

The benchmark is a stated query set: it is read in blocks of bounded size, and each block is compared with
all documents, whole, in one pass.

Defined results for odd input: NULL and blank texts match nothing, nor do items shorter than a q-gram;
equal items are all reported; repeated documents are reported once for each item; empty tables give an
empty result. Items with a NULL id are reported as NULL.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlake.llm.common import documents, numbered_rows
from flowlake.session import materialize_alone
from flowlake.sources.tables import read_table

Q = 12
ERROR_RATE = 0.05
BLOCK_BYTES = 8 << 20
TEXT_BYTES = 1 << 20
TABLE_BITS = 22


def normalised(text: bytes | None) -> bytes:
    return b" ".join((text or b"").lower().split())


def gram_hashes(buffer: bytes) -> np.ndarray:
    """A hash of the Q bytes from each position on."""
    n = len(buffer) - Q + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    front = np.ndarray((n,), "<u8", buffer, strides=(1,))
    back = np.ndarray((n,), "<u4", buffer, offset=8, strides=(1,))
    h = front * np.uint64(0x9E3779B97F4A7C15)
    h ^= h >> np.uint64(29)
    h += back
    h *= np.uint64(0xBF58476D1CE4E5B9)
    return h


class Items:
    """The q-gram index of one block of benchmark items."""

    def __init__(self, texts: list[bytes]):
        self.texts = texts
        self.size = np.array([len(t) for t in texts], np.int64)
        self.edits = (self.size * ERROR_RATE).astype(np.int64)
        self.least = self.size - Q + 1 - Q * self.edits
        grams = [gram_hashes(t) for t in texts]
        order = np.argsort(h := np.concatenate(grams), kind="stable")
        self.gram = h[order]
        self.item = np.repeat(np.arange(len(texts)), [len(g) for g in grams])[order]
        self.at = np.concatenate([np.arange(len(g)) for g in grams])[order]
        self.known = np.zeros(1 << TABLE_BITS, bool)
        self.known[self.gram >> np.uint64(64 - TABLE_BITS)] = True

    def candidates(self, buffer: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Items and the first diagonals of the bands in which they share enough q-grams with the buffer."""
        h = gram_hashes(buffer)
        where = np.nonzero(self.known[h >> np.uint64(64 - TABLE_BITS)])[0]
        low, high = (np.searchsorted(self.gram, h[where], side) for side in ("left", "right"))
        n = high - low
        hit = np.repeat(low - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum())
        item, diagonal = self.item[hit], np.repeat(where, n) - self.at[hit] + int(self.size.max(initial=0))
        step = self.edits[item] + 1
        band = diagonal // step
        keys = np.concatenate([item << 40 | band + 1, item << 40 | band])  # a band spans two steps and overlaps the next
        keys, count = np.unique(keys, return_counts=True)
        item, band = keys >> 40, (keys & (1 << 40) - 1) - 1
        enough = count >= self.least[item]
        item, band = item[enough], band[enough]
        return item, band * (self.edits[item] + 1) - int(self.size.max(initial=0))


def alignment_edits(items: Items, item: np.ndarray, first: np.ndarray, buffer: bytes) -> np.ndarray:
    """Fewest edits between each item and a passage that starts in its band of diagonals."""
    if not len(item):
        return np.zeros(0, np.int64)
    edits = int(items.edits[item].max())
    width, size = 4 * edits + 3, items.size[item]
    pad = int(items.size.max()) + width + edits + 1
    text = np.frombuffer(b"\0" * pad + buffer + b"\0" * pad, np.uint8)
    pattern = np.full((len(item), int(size.max())), 1, np.uint8)
    for row, i in enumerate(item):
        pattern[row, : items.size[i]] = np.frombuffer(items.texts[i], np.uint8)
    column = np.arange(width)
    at = (first - edits + pad)[:, None] + column
    cost, best = np.zeros((len(item), width), np.int64), np.zeros(len(item), np.int64)
    for i in range(pattern.shape[1]):
        step = cost + (text[at + i] != pattern[:, i, None])
        step[:, :-1] = np.minimum(step[:, :-1], cost[:, 1:] + 1)
        cost = np.minimum.accumulate(step - column, axis=1) + column
        ended = size == i + 1
        best[ended] = cost[ended].min(axis=1)
    return best


def matches(items: Items, texts: list[bytes]) -> Iterator[tuple[int, int, int]]:
    """(text, item, edits) for every item within its budget of a passage; texts are normalised."""
    gap = b"\0" * (2 * Q)
    buffer = gap.join(texts) + gap
    start = np.cumsum([0] + [len(t) + len(gap) for t in texts[:-1]])
    item, first = items.candidates(buffer)
    found: dict[tuple[int, int], int] = {}
    for k in range(0, len(item), 1024):
        i, f = item[k : k + 1024], first[k : k + 1024]
        edits = alignment_edits(items, i, f, buffer)
        middle = f + items.edits[i] + items.size[i] // 2
        for text, x, e in zip(np.searchsorted(start, middle, "right") - 1, i, edits, strict=True):
            if e <= items.edits[x]:
                key = (int(text), int(x))
                found[key] = min(int(e), found.get(key, int(e)))
    return ((text, x, e) for (text, x), e in found.items())


def _parts(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring texts of about TEXT_BYTES together; a text is never cut."""
    start = size = 0
    for k, t in enumerate(texts):
        size += len(t)
        if size >= TEXT_BYTES or k == len(texts) - 1:
            yield start, k + 1
            start, size = k + 1, 0


def benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, edits`` for every benchmark item that a document holds within the edit budget."""
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    bench = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("binary").alias("text"))
    blocks = (bench.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    found = None
    for block in range(blocks):
        items = bench.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        items = [(x.item_id, t) for x in items if len(t := normalised(x.text)) >= Q]
        if items:
            shared = spark.sparkContext.broadcast(([i for i, _ in items], Items([t for _, t in items])))

            def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
                ids, index = shared.value
                for batch in batches:
                    texts = [normalised(x.as_py()) for x in batch.column(1)]
                    for a, b in _parts(texts):
                        hits = list(matches(index, texts[a:b]))
                        columns = [batch.column(0).take(pa.array([a + h[0] for h in hits], pa.int64()))]
                        columns += [pa.array([ids[h[1]] for h in hits], pa.int64()), pa.array([h[2] for h in hits], pa.int64())]
                        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "edits"])

            part = rows.mapInArrow(run, "doc_id long, item_id long, edits long")
            found = part if found is None else found.union(part)
    if found is None:
        return rows.where("false").select("doc_id", F.lit(0).cast("long").alias("item_id"), F.lit(0).cast("long").alias("edits"))
    return found.groupBy("doc_id", "item_id").agg(F.min("edits").alias("edits"))


def keep_clean_documents(docs: DataFrame, benchmark: DataFrame, stored: bool = False) -> DataFrame:
    """The documents that hold no benchmark item. ``stored`` is that of ``numbered_rows``."""
    rows = numbered_rows(docs, stored)

    def leaks() -> DataFrame:
        found = benchmark_passages(rows.select(F.col("row").alias("doc_id"), "doc.text"), benchmark)
        return found.select(F.col("doc_id").alias("row")).distinct()

    return rows.join(materialize_alone(docs.sparkSession, leaks, "leaks"), "row", "left_anti").select("doc.*")


def leaked_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return benchmark_passages(documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
