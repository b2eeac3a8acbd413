"""Mixing sources to target weights by proportionate-fair (Pfair) scheduling.

Sources take turns in blocks of documents. With weight w, block i of a source is released at floor(i / w)
and due at ceil((i + 1) / w); of the released blocks the one due first comes next. No source is then ever a
whole block ahead of or behind its weight, at any point of the mix.

The blocks of the whole mix are planned from the exact weights, so nothing adds up over a long mix and a tiny
source gets no more than its due. The plan is made and written in parts of bounded size, and every document
finds its place by its number within its source. Numbers come from counts of hashed buckets, so a source that
holds most of the documents is never gathered in one task.

The mix ends once every source has been seen whole. Sources that run out earlier start again, so all
documents occur and the weights hold from the first block to the last.

Defined results for odd input: NULL is a source of its own; repeated rows are documents of their own; NULL
and empty texts are documents like any other; an empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import reduce
from heapq import heappop, heappush, heapreplace
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlake.llm.common import documents, numbered_rows
from flowlake.session import materialize, materialize_alone

BLOCK_DOCS = 16
SMOOTHING = 0.7
BUCKET_DOCS = 20_000
MAX_SOURCES = 10_000
PLAN_BLOCKS = 4_000_000


def mix_plan(weights: list[float], blocks: list[int]) -> Iterator[int]:
    """The source of each block of the mix in order, until source s has had ``blocks[s]`` blocks for every s."""
    exact = [Fraction(str(float(w))) for w in weights]  # 0.3 is three tenths
    if any(w <= 0 for w in exact):
        raise ValueError("weights must be above zero: a source without turns would be dropped")
    apart = [(sum(exact) / w).as_integer_ratio() for w in exact]
    future = [(0, s, 0) for s in range(len(weights))]
    ready: list[tuple[int, int]] = []
    left, missing, slot = list(blocks), len(blocks), 0
    while missing:
        while future[0][0] <= slot:
            _, s, i = future[0]
            slots, turns = apart[s]
            heapreplace(future, ((i + 1) * slots // turns, s, i + 1))
            heappush(ready, (-(-(i + 1) * slots // turns), s))
        _, s = heappop(ready)
        yield s
        slot += 1
        left[s] -= 1
        missing -= left[s] == 0


def _planned(spark: SparkSession, weights: list[float], blocks: list[int]) -> tuple[DataFrame, list[int]]:
    """``source_no, _block, block``: where each block of a source goes; and how many blocks each source gets."""
    plan, done, parts, start = mix_plan(weights, blocks), np.zeros(len(blocks), np.int64), [], 0
    while not parts or len(source):
        source = np.fromiter(islice(plan, PLAN_BLOCKS), np.int32)
        order = np.argsort(source, kind="stable")
        count = np.bincount(source, minlength=len(blocks))
        number = np.empty(len(source), np.int64)
        number[order] = np.arange(len(source)) + np.repeat(done - np.cumsum(count) + count, count)
        columns = {"source_no": source, "_block": number, "block": np.arange(start, start + len(source))}
        if len(source) or not parts:
            parts.append(materialize(spark.createDataFrame(pa.table(columns)), "mix_plan"))
        done, start = done + count, start + len(source)
    return reduce(DataFrame.union, parts), done.tolist()


def _numbered(docs: DataFrame, sources: DataFrame, n_docs: int) -> DataFrame:
    """Add the columns of ``sources`` and ``number``, a seeded random order of each source's documents from 0 on."""
    x = docs.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    x = x.withColumn("_hash", F.xxhash64("doc_id", F.lit("mix")))
    x = x.withColumn("_bucket", F.pmod("_hash", F.lit(n_docs // BUCKET_DOCS + 1)))
    sizes = x.groupBy("source_no", "_bucket").count()
    before = Window.partitionBy("source_no").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("source_no", "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    sizes = materialize(sizes, "mix_buckets")
    inside = F.row_number().over(Window.partitionBy("source_no", "_bucket").orderBy("_hash", "doc_id")) - 1
    x = x.withColumn("_inside", inside).join(sizes, ["source_no", "_bucket"])
    return x.withColumn("number", F.col("_before") + F.col("_inside")).drop("_hash", "_bucket", "_inside", "_before")


def mix_sources(docs: DataFrame, weights: dict[str | None, float] | None = None, block_docs: int = BLOCK_DOCS) -> DataFrame:
    """``position, doc_id, source, block, epoch`` of every document in the mix; positions have no gaps.

    A column ``doc`` is carried along. The documents are read three times, so pass a written table.

    Without ``weights`` a source weighs its number of documents to the power of 0.7, so that small
    sources gain on large ones. A source missing from ``weights`` is an error, as it would be dropped.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "source", *(["doc"] if "doc" in docs.columns else []))
    counts = docs.groupBy("source").count().limit(MAX_SOURCES + 1).collect()
    if len(counts) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources: mix groups of sources instead")
    counts = sorted(counts, key=lambda r: (r["source"] is not None, r["source"]))
    share = [weights[r["source"]] if weights else r["count"] ** SMOOTHING for r in counts]
    plan, blocks = _planned(spark, share, [-(-r["count"] // block_docs) for r in counts])
    rows = [(r["source"], s, r["count"], blocks[s] * block_docs) for s, r in enumerate(counts)]
    sources = spark.createDataFrame(rows, "_source string, source_no int, docs long, places long")
    numbered = _numbered(docs, sources, sum(r["count"] for r in counts))
    x = numbered.withColumn("epoch", F.explode(F.expr("sequence(0L, (places - 1 - number) div docs)")))
    x = x.withColumn("_at", F.col("number") + F.col("epoch") * F.col("docs")).withColumn("_block", F.expr(f"_at div {block_docs}"))
    x = x.join(plan, ["source_no", "_block"])
    return x.select((F.col("block") * block_docs + F.col("_at") % block_docs).alias("position"), "block", "epoch", *docs.columns)


def in_mixed_order(docs: DataFrame, weights: dict[str | None, float] | None = None, stored: bool = False) -> DataFrame:
    """The documents as often as the mix has them, columns unchanged; written files follow each other in its order.

    The mix is made of row numbers, and texts move only once it is known. ``stored`` is that of ``numbered_rows``.
    """
    rows = numbered_rows(docs, stored)

    def places() -> DataFrame:
        packed = rows.select("doc.doc_id", "doc.source", F.col("row").alias("doc"))
        return mix_sources(packed, weights).select("position", F.col("doc").alias("row"))

    mixed = rows.join(materialize_alone(docs.sparkSession, places, "mix_places"), "row")
    return mixed.repartitionByRange("position").sortWithinPartitions("position").select("doc.*")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document in the mix of sources."""
    return mix_sources(documents(spark, tables_dir))
