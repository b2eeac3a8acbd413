"""Traffic features and the ML feature vector."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlake.functions.text import finite
from flowlake.specs import FEATURE_COLS, UNIFIED_COLS


def add_features(df: DataFrame) -> DataFrame:
    """Add total bytes, packet and byte rates, and the down/up packet ratio.

    Rates are 0 unless the duration is positive; the ratio is 0 unless forward packets are
    positive. Inputs are finite (see ``functions.num``), so the guards see no NaN.
    """
    d = F.col("flow_duration")
    fwd_b, bwd_b = F.col("fwd_bytes"), F.col("bwd_bytes")
    fwd_p, bwd_p = F.col("fwd_pkts"), F.col("bwd_pkts")
    total = finite(fwd_b + bwd_b)
    return df.withColumns(
        {
            "total_bytes": total,
            "flow_pkts_per_sec": F.when(d > 0, finite((fwd_p + bwd_p) / d)).otherwise(F.lit(0.0)),
            "flow_bytes_per_sec": F.when(d > 0, finite(total / d)).otherwise(F.lit(0.0)),
            "down_up_ratio": F.when(fwd_p > 0, finite(bwd_p / fwd_p)).otherwise(F.lit(0.0)),
        }
    )


def unify(frames: Sequence[DataFrame], keep: Sequence[str] = ()) -> DataFrame:
    """UNION ALL of cleaned datasets, each first projected to the canonical columns."""
    cols = list(UNIFIED_COLS) + list(keep)
    out = None
    for f in frames:
        part = f.select(*cols)
        out = part if out is None else out.unionByName(part)
    if out is None:
        raise ValueError("unify needs at least one frame")
    return out


def features_array(df: DataFrame, cols: Sequence[str] = FEATURE_COLS) -> DataFrame:
    """Nine features packed into ``features array<double>``, in vector order."""
    rest = [c for c in df.columns if c not in cols]
    return df.select(F.array(*[F.col(c) for c in cols]).alias("features"), *rest)


def assemble_features(df: DataFrame, cols: Sequence[str] = FEATURE_COLS) -> DataFrame:
    """Nine features packed, unscaled and in order, into an ML ``features`` vector."""
    from pyspark.ml.feature import VectorAssembler

    rest = [c for c in df.columns if c not in cols]
    assembler = VectorAssembler(inputCols=list(cols), outputCol="features", handleInvalid="error")
    return assembler.transform(df).select("features", *rest)
