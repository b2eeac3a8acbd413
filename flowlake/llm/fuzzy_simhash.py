"""Near-duplicate documents: SimHash fingerprints joined on nearby Golay codewords.

A fingerprint has one bit for each of the 64 bits of the shingles' hashes, set if more than half of them
have it. Two documents are linked if their fingerprints differ in at most four bits, and a group is all
that links join.

Search: the 64 bits are cut into segments of 22, 21 and 21. If four bits differ at most, then either two
segments differ in at most one bit each, or one is equal. For the first case every pair of segments gives
keys of two codeword indices: one segment's own codeword with all nearby ones of the other, and the other
way round, about eleven keys. For the second case each segment is a key. Candidates are verified by
their differing bits.

Defined results for odd input: a NULL or blank text has fingerprint zero and is linked like any other;
a text of fewer words than a shingle has its whole word sequence as the only shingle; equal texts and
repeated rows share a fingerprint, which is searched once; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from flowlake.llm.common import documents, numbered_rows
from flowlake.llm.golay import nearby_codewords
from flowlake.llm.linking import near_groups
from flowlake.session import materialize, materialize_alone

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
SEGMENTS = ((0, 22), (22, 21), (43, 21))

_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_BYTE_PLACE = np.arange(8) * 256


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the text's shingles of words, A-Z lower-cased, as an unsigned 64-bit number."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        return xxh64_intdigest(joined, HASH_SEED)
    length = np.fromiter(map(len, words), np.int64, len(words))
    end = np.cumsum(length + 1) - 1
    start = (end - length)[: len(words) - shingle_words + 1].tolist()
    hashes = [xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in zip(start, end[shingle_words - 1 :].tolist(), strict=True)]
    octets = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8) + _BYTE_PLACE
    ones = np.bincount(octets.ravel(), minlength=2048).reshape(8, 256) @ _BYTE_BITS
    return int(np.packbits((2 * ones > len(hashes)).ravel(), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``doc_id`` and ``sign``, the fingerprint as a signed 64-bit number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signs = np.array([fingerprint(x.as_py(), shingle_words) for x in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(signs.view(np.int64))], ["doc_id", "sign"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id long, sign long")


def differing_bits(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def _keys(signs: np.ndarray) -> np.ndarray:
    """Keys of each fingerprint, one row each; keys that repeat within a row stay repeated."""
    parts = [(signs.view(np.uint64) >> np.uint64(at)).astype(np.int64) & ((1 << n) - 1) for at, n in SEGMENTS]
    near = [nearby_codewords(p) for p in parts]
    keys = [(kind << 32 | p)[:, None] for kind, p in enumerate(parts)]
    for kind, (i, j) in enumerate(((0, 1), (0, 2), (1, 2)), start=len(parts)):
        keys += [kind << 32 | near[i][:, :1] << 12 | near[j], kind << 32 | near[i][:, 1:] << 12 | near[j][:, :1]]
    return np.concatenate(keys, axis=1)


def golay_keys(signs: DataFrame) -> DataFrame:
    """``key, node, sign`` for every distinct fingerprint in ``sign``, which is its own node."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sign = batch.column(0).to_numpy(zero_copy_only=False)
            keys = np.sort(_keys(sign), axis=1)
            new = np.ones(keys.shape, bool)
            new[:, 1:] = keys[:, 1:] != keys[:, :-1]
            node = pa.array(np.repeat(sign, new.sum(axis=1)))
            yield pa.RecordBatch.from_arrays([pa.array(keys[new]), node, node], ["key", "node", "sign"])

    return signs.select("sign").mapInArrow(run, "key long, node long, sign long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fingerprint`` (16 hex digits) and ``component_id``, the smallest doc_id that links reach."""
    rows = materialize(fingerprints(docs, shingle_words), "fingerprints")
    signs = materialize(rows.groupBy("sign").agg(F.min("doc_id").alias("least")), "distinct_fingerprints")
    groups = near_groups(golay_keys(signs), lambda a, b: differing_bits(a, b) <= MAX_BITS)
    named = signs.join(groups.withColumnRenamed("node", "sign"), "sign", "left")
    named = named.select("sign", "least", F.coalesce("component", "sign").alias("component"))
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    named = materialize(named.join(least, "component").select("sign", "component_id"), "fingerprint_groups")
    return rows.join(named, "sign").select("doc_id", F.lpad(F.lower(F.hex("sign")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, stored: bool = False) -> DataFrame:
    """The documents without near-duplicates: of each group one row stays, the first by doc_id, NULL ids last.

    ``stored`` is that of ``numbered_rows``.
    """
    rows = numbered_rows(docs, stored)

    def copies() -> DataFrame:
        groups = near_duplicates(rows.select(F.col("row").alias("doc_id"), "doc.text"))
        groups = groups.select(F.col("doc_id").alias("row"), F.col("component_id").alias("group"))
        places = rows.select("row", F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), "doc.doc_id", "row").alias("place"))
        groups = materialize(groups.join(places, "row"), "near_groups")
        first = groups.groupBy("group").agg(F.min("place").alias("first"))
        return groups.join(first, "group").where("row != first.row").select("row")

    return rows.join(materialize_alone(docs.sparkSession, copies, "near_copies"), "row", "left_anti").select("doc.*")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(documents(spark, tables_dir))
