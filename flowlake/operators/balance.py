"""Class rebalancing: oversampling attack rows, and bounded samples of the result.

Attack rows (``binary_label`` 1) are treated as the minority class. Normal rows always pass
through exactly once; each attack row is replaced by ``k`` copies.

* ``method="poisson"``: ``k`` ~ Poisson(fraction), drawn from the row's md5 bucket by the inverse of the
  distribution, so that reruns and repartitioning give equal rows here too. For tables without a flow key
  Spark's own sampling draws, which depends on how the input is partitioned.
* ``method="hash"``: ``k`` = floor(fraction), plus one when the row's md5 bucket of
  ``'<seed>:' || flow_key`` falls below the fractional part. Reruns and repartitioning give
  equal rows, and the copies are produced by a generator inside the same stage (no shuffle).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlake.functions import hash_bucket

_BUCKETS = 2**32


def hash_copies(
    key: str | Column = "flow_key",
    fraction: float = 1.5,
    seed: int = 42,
    label: str = "binary_label",
    bucket: str | None = None,
) -> Column:
    """Copies of each row under the hash rule (1 for normal rows).

    ``bucket`` names a column already holding the row's md5 bucket for ``seed``, so the long flow key need not be kept.
    """
    whole = int(math.floor(fraction))
    threshold = int(round((fraction - whole) * _BUCKETS))
    b = F.col(bucket) if bucket is not None else hash_bucket(seed, key)
    extra = (b < F.lit(threshold)).cast("int")
    return F.when(F.col(label) == 1, F.lit(whole) + extra).otherwise(F.lit(1))


def poisson_copies(
    key: str | Column = "flow_key", mean: float = 1.5, seed: int = 42, label: str = "binary_label", bucket: str | None = None
) -> Column:
    """Copies of each row, for attack rows drawn from a Poisson distribution (1 for normal rows).

    A row has more than ``k`` copies if its bucket lies beyond the distribution's share of 0 to ``k`` copies.
    """
    if not 0 <= mean <= 700:
        raise ValueError("the mean number of copies must lie between 0 and 700")
    limits, k, chance = [], 0, math.exp(-mean)
    share = chance
    while round(share * _BUCKETS) < _BUCKETS:
        limits.append(round(share * _BUCKETS))
        k, chance = k + 1, chance * mean / (k + 1)
        share += chance
    b = F.col(bucket) if bucket is not None else hash_bucket(seed, key)
    copies = F.size(F.filter(F.array(*[F.lit(limit) for limit in limits]), lambda limit: b >= limit))
    return F.when(F.col(label) == 1, copies).otherwise(F.lit(1))


def repeat_rows(df: DataFrame, copies: Column) -> DataFrame:
    """Emit each row ``copies`` times (0 drops it). ``array_repeat`` is used because
    ``sequence(1, 0)`` is not empty."""
    cols = df.columns
    return (
        df.withColumn("_copies", copies)
        .where(F.col("_copies") > 0)
        .withColumn("_copy", F.explode(F.array_repeat(F.lit(True), F.col("_copies"))))
        .select(*cols)
    )


def oversample(
    df: DataFrame,
    fraction: float = 1.5,
    method: str = "poisson",
    seed: int = 42,
    key: str = "flow_key",
    label: str = "binary_label",
    bucket: str | None = None,
) -> DataFrame:
    """Rebalance ``df``: normal rows once, attack rows resampled at ``fraction``."""
    if method == "hash":
        return repeat_rows(df, hash_copies(key, fraction, seed, label, bucket))
    if method == "poisson" and (bucket or key in df.columns):
        return repeat_rows(df, poisson_copies(key, fraction, seed, label, bucket))
    if method == "poisson":
        normal = df.where(F.col(label) != 1)
        attack = df.where(F.col(label) == 1).sample(withReplacement=True, fraction=fraction, seed=seed)
        return normal.unionByName(attack)
    raise ValueError(f"unknown oversampling method {method!r}")


def rebalance(df: DataFrame, fraction: float = 1.5, **sampling) -> DataFrame:
    """Normal rows once, attack rows replaced by their oversampled copies (see ``oversample``)."""
    return oversample(df, fraction=fraction, **sampling)


def split_by_class(df: DataFrame, label: str = "binary_label") -> tuple[DataFrame, DataFrame]:
    """(normal rows, attack rows)."""
    return df.where(F.col(label) == 0), df.where(F.col(label) == 1)


def bounded_sample(df: DataFrame, cols, n: int = 10_000, order_by=None) -> DataFrame:
    """Any ``n`` rows of ``cols`` (all rows if fewer), for inspection or plotting.

    Rows are taken as they are, never more often than they occur. ``order_by`` makes the
    choice repeatable at the price of a top-k sort.
    """
    out = df.select(*cols)
    if order_by is not None:
        out = out.orderBy(*order_by)
    # take() reads partitions until it has n rows; limit() would first gather n rows of every partition.
    return df.sparkSession.createDataFrame(out.take(n), out.schema)
