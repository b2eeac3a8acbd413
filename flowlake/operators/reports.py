"""Summary reports over the unified table and the training table.

Each report is one grouped aggregate (partial aggregation map-side, a small final shuffle); wide
results are built from one aggregated row with ``inline`` instead of one pass per feature.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlake.functions.text import whole_sum
from flowlake.specs import FEATURE_COLS

CLASS_NAMES = {0: "Normal", 1: "Attack"}


def class_name(c) -> F.Column:
    return F.when(c == 0, F.lit("Normal")).when(c == 1, F.lit("Attack"))


def stage_counts(stages: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Row count of each named stage: ``stage, n_rows``."""
    out = None
    for name, df in stages:
        part = df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("stage"), F.col("n_rows").cast("bigint")
        )
        out = part if out is None else out.unionByName(part)
    return out


def class_distribution(df: DataFrame, weight: str | None = None) -> DataFrame:
    """Rows per ``binary_label`` with the class name: ``binary_label, label, n_rows``."""
    n = F.count(F.lit(1)) if weight is None else F.sum(weight)
    return (
        df.groupBy("binary_label")
        .agg(n.cast("bigint").alias("n_rows"))
        .select("binary_label", class_name(F.col("binary_label")).alias("label"), "n_rows")
    )


def dataset_composition(df: DataFrame) -> DataFrame:
    """Rows per source dataset and their share, in percent to one decimal place."""
    counts = df.groupBy("source_dataset").agg(F.count(F.lit(1)).alias("n_rows"))
    # The window runs over the aggregated rows (one per source), not over the flows.
    total = F.sum("n_rows").over(Window.partitionBy())
    return counts.select(
        "source_dataset",
        F.col("n_rows").cast("bigint"),
        F.round(F.lit(100.0) * F.col("n_rows") / total, 1).alias("pct"),
    )


def attack_summary(df: DataFrame) -> DataFrame:
    """Flows, bytes and mean byte rate per source dataset, attack family and class."""
    return df.groupBy("source_dataset", "attack_family", "binary_label").agg(
        F.count(F.lit(1)).alias("n_flows"),
        whole_sum(F.col("total_bytes")).alias("total_bytes"),
        F.avg("flow_bytes_per_sec").alias("avg_bytes_per_sec"),
    )


def family_balance(df: DataFrame, copies: F.Column) -> DataFrame:
    """Rows per (source, family, class) before and after oversampling with ``copies`` per row.

    The after-count is a weighted count, so no row is actually repeated.
    """
    agg = df.groupBy("source_dataset", "attack_family", "binary_label").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_before"),
        F.sum(copies).cast("bigint").alias("n_after"),
    )
    total = F.sum("n_after").over(Window.partitionBy())
    return agg.withColumn("pct_after", F.lit(100.0) * F.col("n_after") / total)


def _weight(weight) -> F.Column:
    if weight is None:
        return F.lit(1.0)
    return (F.col(weight) if isinstance(weight, str) else weight).cast("double")


def moment_exprs(cols: Sequence[str] = FEATURE_COLS, weight: str | F.Column | None = None) -> list[F.Column]:
    """First-pass aggregates of the correlation: weighted count and sums, each column's min and
    max. They can run as a separate aggregate or as ``observe`` metrics of a write."""
    w = _weight(weight)
    return [
        F.sum(w).alias("m_n"),
        *[F.sum(w * F.col(c)).alias(f"m_s{i}") for i, c in enumerate(cols)],
        *[F.min(c).alias(f"m_lo{i}") for i, c in enumerate(cols)],
        *[F.max(c).alias(f"m_hi{i}") for i, c in enumerate(cols)],
    ]


def correlation_from_moments(
    df: DataFrame, first, cols: Sequence[str] = FEATURE_COLS, weight: str | F.Column | None = None
) -> DataFrame:
    """Second pass of the correlation, given the first-pass results ``first`` (a row or dict of
    :func:`moment_exprs`): centred co-moments of every unordered pair in one aggregate."""
    cols = list(cols)
    w = _weight(weight)
    n = first["m_n"] or 0.0
    means = [(first[f"m_s{i}"] / n) if n else 0.0 for i in range(len(cols))]
    constant = [first[f"m_lo{i}"] is None or first[f"m_lo{i}"] == first[f"m_hi{i}"] for i in range(len(cols))]
    centred = [F.col(c) - F.lit(means[i]) for i, c in enumerate(cols)]
    sums = []
    for i in range(len(cols)):
        for j in range(i, len(cols)):
            sums.append(F.sum(w * centred[i] * centred[j]).alias(f"m{i}_{j}"))
    moments = df.agg(*sums)
    entries = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if constant[i] or constant[j]:
                corr = F.lit(None)
            elif i == j:
                corr = F.lit(1.0)
            else:
                lo, hi = min(i, j), max(i, j)
                corr = F.col(f"m{lo}_{hi}") / F.sqrt(F.col(f"m{lo}_{lo}") * F.col(f"m{hi}_{hi}"))
            entries.append(
                F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"), corr.cast("double").alias("corr"))
            )
    return moments.select(F.inline(F.array(*entries)))


def feature_correlation(
    df: DataFrame, cols: Sequence[str] = FEATURE_COLS, weight: str | F.Column | None = None
) -> DataFrame:
    """Pearson correlation of every ordered pair of ``cols``: ``feature_a, feature_b, corr``.

    Two passes of plain sums (the stable two-pass form of the co-moments): the first gives the
    weighted means and each column's min and max, the second the centred co-moments of every
    unordered pair. ``weight`` counts a row that many times (a repeated row of an oversampled
    table) without materialising the copies. A constant column (min equal to max) gives NULL;
    the diagonal is exactly 1 otherwise.
    """
    first = df.agg(*moment_exprs(cols, weight)).first()
    return correlation_from_moments(df, first, cols, weight)


def feature_quantiles(
    df: DataFrame,
    cols: Sequence[str] = FEATURE_COLS,
    qs: Sequence[float] = (0.25, 0.5, 0.75, 0.99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate quantiles (Greenwald-Khanna sketches merged across partitions).

    With the default accuracy the rank error is at most N/10,000.
    """
    aggs = [F.percentile_approx(c, list(qs), accuracy).alias(c) for c in cols]
    row = df.agg(*aggs)
    entries = []
    for c in cols:
        for i, q in enumerate(qs):
            entries.append(
                F.struct(
                    F.lit(c).alias("feature"),
                    F.lit(float(q)).alias("q"),
                    F.col(c)[i].cast("double").alias("value"),
                )
            )
    return row.select(F.inline(F.array(*entries)))


def family_feature_stats(df: DataFrame, cols: Sequence[str] = FEATURE_COLS) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of each feature per source and family."""
    keys = ["source_dataset", "attack_family"]
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in cols:
        aggs += [
            F.avg(c).alias(f"mean__{c}"),
            F.stddev_samp(c).alias(f"sd__{c}"),
            F.min(c).alias(f"min__{c}"),
            F.max(c).alias(f"max__{c}"),
        ]
    wide = df.groupBy(*keys).agg(*aggs)
    entries = [
        F.struct(
            F.lit(c).alias("feature"),
            F.col(f"mean__{c}").alias("mean"),
            F.col(f"sd__{c}").alias("stddev"),
            F.col(f"min__{c}").alias("min"),
            F.col(f"max__{c}").alias("max"),
        )
        for c in cols
    ]
    return wide.select(*keys, F.col("n_rows").cast("bigint"), F.inline(F.array(*entries))).select(
        *keys, "feature", "n_rows", "mean", "stddev", "min", "max"
    )
