"""Token sequences in training order, as binary shards for sequential reads.

1. Texts become token ids, each text ended by a marker, packed without gaps into sequences of fixed length
   (``token_sequences``). Each task pads its last sequence only.
2. A keyed Feistel network permutes the sequence numbers 0 to n - 1; results of n or more are permuted
   again (cycle-walking) until they fall below n. Every sequence so gets a global slot, and the whole order
   follows from the key (``training_slot``).
3. Slots are cut into ranges, one shard each. A shard file holds its sequences in order at a fixed stride:
   the tokens as little-endian 16-bit numbers and two closing zero bytes. Slot s is record
   s % rows_per_shard of shard s // rows_per_shard, so that a reader resumes anywhere without an index
   (``read_slots``).

Files are written by Spark's own writer, so tasks of lost executors are repeated without leaving parts.

Defined results for odd input: NULL and empty texts give their end marker alone; a text longer than a
sequence spans several; repeated rows are written as often as they occur; an empty table gives no shard.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.fs as pafs
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlake.llm.common import documents
from flowlake.session import materialize, materialize_alone, scratch_path

SEQUENCE_TOKENS = 2048
ROWS_PER_SHARD = 4096
SHUFFLES = 4
KEY = 20_260_301
ROUNDS = 4
VOCABULARY = "byte_bpe_50k.tiktoken"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_SPANS = "array<struct<doc_id: bigint, doc_start: bigint, start: int, n_tokens: int>>"


def load_vocabulary(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def token_sequences(docs: DataFrame, vocabulary: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """``task, row, tokens, spans``: packed sequences, and which part of which document each holds.

    The vocabulary has fewer than 65,536 entries; the first free number marks the end of a text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_vocabulary(vocabulary)
        end, task, row = encoding.n_vocab, TaskContext.get().partitionId(), 0
        pending, spans, filled = [], [], 0

        def sequence() -> tuple:
            tokens = np.zeros(length, "<u2")
            tokens[:filled] = np.concatenate(pending)
            return task, row, tokens.tobytes(), spans

        for batch in batches:
            done: list[tuple] = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                tokens = np.array([*encoding.encode_ordinary(text.as_py() or ""), end], "<u2")
                at = 0
                while at < len(tokens):
                    part = tokens[at : at + length - filled]
                    pending.append(part)
                    spans.append({"doc_id": doc_id, "doc_start": at, "start": filled, "n_tokens": len(part)})
                    at, filled = at + len(part), filled + len(part)
                    if filled == length:
                        done.append(sequence())
                        pending, spans, filled, row = [], [], 0, row + 1
            yield _batch(done)
        if filled:
            yield _batch([sequence()])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, f"task int, row int, tokens binary, spans {_SPANS}"
    )


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    span = pa.struct([("doc_id", pa.int64()), ("doc_start", pa.int64()), ("start", pa.int32()), ("n_tokens", pa.int32())])
    kinds = {"task": pa.int32(), "row": pa.int32(), "tokens": pa.binary(), "spans": pa.list_(span)}
    columns = zip(*rows, strict=True) if rows else [[]] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds.values(), strict=True)], list(kinds))


def training_slot(number: np.ndarray, total: int, key: int = KEY) -> np.ndarray:
    """Place of each number below ``total`` in a keyed permutation of all of them."""
    half = np.uint64(max(1, (max(total - 1, 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    out, open_ = number.astype(np.uint64), np.ones(len(number), bool)
    while open_.any():
        left, right = out[open_] >> half, out[open_] & mask
        for r in range(ROUNDS):
            mixed = (right + np.uint64(key + r)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
            left, right = right, left ^ (mixed >> np.uint64(32) & mask)
        out[open_] = left << half | right
        open_ = out >= total
    return out.astype(np.int64)


def write_training_order(
    docs: DataFrame, vocabulary: str, path: str, length: int = SEQUENCE_TOKENS, rows_per_shard: int = ROWS_PER_SHARD, key: int = KEY
) -> DataFrame:
    """Write the shards of ``docs`` to the new folder ``path``; returns where each document went.

    One row for each part of a document: ``doc_id, doc_start, n_tokens`` (part of its tokens), ``slot``,
    ``start`` (within the sequence), ``shard`` and ``shard_row``.
    """

    def write() -> DataFrame:
        sequences = materialize(token_sequences(docs, vocabulary, length), "token_sequences", compression="zstd")
        return _write_shards(sequences, path, rows_per_shard, key)

    return materialize_alone(docs.sparkSession, write, "token_places")


def _write_shards(sequences: DataFrame, path: str, rows_per_shard: int, key: int) -> DataFrame:
    """Write the shards of ``token_sequences``; returns where each document went.

    A quarter of the shards is shuffled at a time, so that shuffle files never hold all tokens once more.
    """
    tasks = sequences.groupBy("task").count()
    before = F.sum("count").over(Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    tasks = tasks.select("task", F.coalesce(before, F.lit(0)).alias("before"))  # one row for each file that was read
    total = sequences.count()

    @F.pandas_udf("long")
    def slot(number: pd.Series) -> pd.Series:
        return pd.Series(training_slot(number.to_numpy(), total, key))

    placed = sequences.join(F.broadcast(tasks), "task").withColumn("slot", slot(F.col("before") + F.col("row")))
    placed = placed.withColumn("shard", F.expr(f"cast(slot div {rows_per_shard} as int)"))
    shards = placed.select("shard", "slot", F.col("tokens").cast("string").alias("value"))
    n_shards = max(1, -(-total // rows_per_shard))
    step = -(-n_shards // SHUFFLES)
    for first in range(0, n_shards, step):
        part = shards.where(F.col("shard").between(first, first + step - 1)).repartitionById(step, F.col("shard") - first)
        out = part.sortWithinPartitions("shard", "slot").drop("slot").write.mode("append" if first else "errorifexists")
        out.partitionBy("shard").option("lineSep", "\0\0").text(f"{path}/shards")
    parts = placed.select("slot", "shard", F.expr(f"slot % {rows_per_shard}").alias("shard_row"), F.inline("spans"))
    return parts.select("doc_id", "doc_start", "n_tokens", "slot", "start", "shard", "shard_row")


def read_slots(path: str, first: int, count: int, length: int = SEQUENCE_TOKENS, rows_per_shard: int = ROWS_PER_SHARD) -> Iterator[np.ndarray]:
    """The sequences of ``count`` slots from ``first`` on, read in order from the shards under ``path``."""
    files, root = pafs.FileSystem.from_uri(path)
    stride, slot = 2 * length + 2, first
    while slot < first + count:
        shard, row = divmod(slot, rows_per_shard)
        found = files.get_file_info(pafs.FileSelector(f"{root}/shards/shard={shard}", allow_not_found=True))
        parts = sorted(f.path for f in found if f.is_file and not f.base_name.startswith((".", "_")))
        if not parts:
            return
        with files.open_input_file(parts[0]) as data:
            data.seek(row * stride)
            while slot < min(first + count, (shard + 1) * rows_per_shard):
                record = data.read(stride)
                if len(record) < stride:
                    return
                yield np.frombuffer(record, "<u2", length)
                slot += 1


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def in_training_order(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Write ``docs`` as shards in a new folder of the shared checkpoint folder; where each document went."""
    path = scratch_path(docs.sparkSession, "training_order")
    return write_training_order(docs, vocabulary or vocabulary_path(), path)


def training_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents in training order; where each document went."""
    return in_training_order(documents(spark, tables_dir))
