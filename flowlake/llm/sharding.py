"""Shards of nearly equal size by sampled splitters.

Records are ordered by a key, here a hash of the text, so that equal texts adjoin. A sample that favours
large records gives quantiles of the key, which cut the records into ranges of similar size. Ranges that turn
out too large are sampled again and cut by key and record, so that one key with most of the records spreads
over many ranges. Running sums inside the ranges then tell where each record lies among all bytes, and thus
its shard. Equal texts stay in one shard unless their group is a noticeable part of one.

Only ids, hashes and sizes are moved, never texts.

Defined results for odd input: a NULL text has no bytes and a NULL checksum; repeated rows are records of
their own; fewer records than shards leave shards empty; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlake.llm.common import documents
from flowlake.session import materialize

SHARDS = 24
RECORD_BYTES = 8
RANGES_PER_SHARD = 4
RANGE_RECORDS = 500_000
SAMPLES_PER_RANGE = 64
WHOLE_GROUP_SHARE = 0.01

Splitters = list[tuple[int, int]]


def _range_of(records: DataFrame, splitters: Splitters) -> DataFrame:
    """Add ``range``: how many splitters (key, tie) are at or below the record."""
    keys, ties = (np.array([s[k] for s in splitters], np.int64) for k in (0, 1))

    @F.pandas_udf("int")
    def below(key: pd.Series, tie: pd.Series) -> pd.Series:
        k, t = key.to_numpy(), tie.to_numpy()
        out, end = np.searchsorted(keys, k, "left"), np.searchsorted(keys, k, "right")
        for start in np.unique(out[end > out]):
            same = (out == start) & (end > start)
            out[same] = start + np.searchsorted(ties[start : end[same][0]], t[same], "right")
        return pd.Series(out.astype(np.int32))

    return records.withColumn("range", below("key", "tie"))


def sampled_splitters(records: DataFrame, n_ranges: int, total: int, samples: int = SAMPLES_PER_RANGE) -> Splitters:
    """Boundaries (key, tie) of about ``n_ranges`` ranges, none much larger than its share of ``total`` bytes.

    The first boundaries lie between keys; ranges too large for that are cut inside keys too.
    """
    target, splitters, rate, inside = total / n_ranges, [], n_ranges * samples / max(total, 1), False
    open_ = None
    for _ in range(8):
        ranged = _range_of(records, splitters)
        picked = ranged if open_ is None else ranged.where(F.col("range").isin(open_))
        chance = F.pmod(F.xxhash64("tie", F.lit(len(splitters))), F.lit(1 << 30)) / F.lit(1 << 30)
        sample = picked.where(chance < F.col("size") * rate).select("range", "key", "tie").collect()
        found: dict[int, Splitters] = {}
        for r in sample:
            found.setdefault(r["range"], []).append((r["key"], r["tie"] if inside else -(1 << 63)))
        new = {s for part in found.values() for s in sorted(part)[samples - 1 :: samples]}
        splitters = sorted({*splitters, *new})
        sizes = _range_of(records, splitters).groupBy("range").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n"))
        open_ = [r["range"] for r in sizes.where((F.col("size") > 2 * target) & (F.col("n") > 1)).collect()]
        if not open_:
            break
        rate, inside = rate * (2 if inside else 1), True
    return splitters


def shard_by_bytes(records: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Add ``shard`` and ``slot`` to records of ``key`` and ``tie`` (64-bit numbers) and ``size``."""
    records = materialize(records, "shard_records")
    total = records.agg(F.coalesce(F.sum("size"), F.lit(0)).alias("size"), F.count(F.lit(1)).alias("n")).first()
    n_ranges = max(shards * RANGES_PER_SHARD, total["n"] // RANGE_RECORDS)
    x = _range_of(records, sampled_splitters(records, n_ranges, total["size"]))
    order = Window.partitionBy("range").orderBy("key", "tie")
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    x = x.withColumns({"_end": F.sum("size").over(upto), "_row": F.row_number().over(order) - 1})
    group = Window.partitionBy("range", "key")
    x = x.withColumns({"_first": F.min(F.col("_end") - F.col("size")).over(group), "_last": F.max("_end").over(group)})
    x = materialize(x, "shard_ranges")
    before = lambda c: F.coalesce(F.sum(c).over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranges = x.groupBy("range").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n"))  # a row for each splitter
    ranges = ranges.select("range", before("bytes").alias("_bytes"), before("n").alias("_rows"))
    whole = F.col("_last") - F.col("_first") <= WHOLE_GROUP_SHARE * total["size"] / shards
    middle = F.when(whole, F.col("_first") + F.col("_last")).otherwise(2 * F.col("_end") - F.col("size")) / 2
    at = (F.col("_bytes") + middle) * shards / max(total["size"], 1)
    x = x.join(F.broadcast(ranges), "range").withColumn("shard", F.least(F.floor(at), F.lit(shards - 1)).cast("int"))
    starts = x.groupBy("shard").agg(F.min(F.col("_rows") + F.col("_row")).alias("_start"))
    x = x.join(F.broadcast(starts), "shard").withColumn("slot", F.col("_rows") + F.col("_row") - F.col("_start"))
    return x.select(*records.columns, "shard", "slot")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and place of every document."""
    text = F.col("text").cast("binary")
    records = documents(spark, tables_dir).select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + RECORD_BYTES).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64("text").alias("key"),
        F.xxhash64("doc_id").alias("tie"),
    )
    placed = shard_by_bytes(records).withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
