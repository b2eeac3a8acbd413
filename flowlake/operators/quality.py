"""Data-quality reports over raw lake rows (before cleaning, copies included)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlake.functions import attack_family, binary_label
from flowlake.functions.text import DECIMAL_PATTERN
from flowlake.operators.dedup import payload_columns, row_digest
from flowlake.specs import DatasetSpec


def null_profile(df: DataFrame, threshold: float = 50.0) -> DataFrame:
    """Per (dataset, source file): rows, columns, the worst column's NULL percentage and a flag.

    Empty strings are values, not NULLs. The flag is raised when the percentage is strictly
    above ``threshold``. One grouped aggregate counts the NULLs of every column at once.
    """
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"_nulls{i}") for i, c in enumerate(cols)]
    worst = F.greatest(*[F.col(f"_nulls{i}") for i in range(len(cols))]) if len(cols) > 1 else F.col("_nulls0")
    pct = F.lit(100.0) * worst / F.col("n_rows")
    return (
        df.groupBy(F.col("_dataset").alias("dataset"), F.col("_source_file").alias("source_file"))
        .agg(*aggs)
        .select(
            "dataset",
            "source_file",
            F.col("n_rows").cast("bigint"),
            F.lit(len(cols)).cast("int").alias("n_cols"),
            pct.alias("max_null_pct"),
            (pct > F.lit(threshold)).alias("high_null"),
        )
    )


def duplicate_report(df: DataFrame) -> DataFrame:
    """Per dataset: rows, distinct rows, distinct payloads, redelivered copies, re-sent payloads.

    Two aggregates: distinct rows with their multiplicity, then distinct payloads over those.
    Both combine map-side, so a heavily repeated row does not concentrate in one task. Rows and
    payloads are compared through their digests, so each row crosses the shuffles as 64 bytes.
    """
    payload = payload_columns(df)
    digests = df.select("_dataset", row_digest(payload).alias("_p"), row_digest(df.columns).alias("_r"))
    rows = digests.groupBy("_dataset", "_p", "_r").agg(F.count(F.lit(1)).alias("_copies"))
    payloads = rows.groupBy("_dataset", "_p").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("_copies").alias("_copies")
    )
    return (
        payloads.groupBy(F.col("_dataset").alias("dataset"))
        .agg(
            F.sum("_copies").cast("bigint").alias("n_rows"),
            F.sum("_rows").cast("bigint").alias("n_distinct_rows"),
            F.count(F.lit(1)).cast("bigint").alias("n_distinct_payloads"),
        )
        .withColumns(
            {
                "n_redelivered": F.col("n_rows") - F.col("n_distinct_rows"),
                "n_resent": F.col("n_distinct_rows") - F.col("n_distinct_payloads"),
            }
        )
    )


def value_class(c: str | Column) -> Column:
    """Class of a raw measure after trimming spaces: null, blank, nan, infinite, number, other."""
    raw = F.col(c) if isinstance(c, str) else c
    t = F.trim(raw)
    lt = F.lower(t)
    return (
        F.when(raw.isNull(), F.lit("null"))
        .when(t == F.lit(""), F.lit("blank"))
        .when(lt == F.lit("nan"), F.lit("nan"))
        .when(lt.rlike(r"^[+-]?inf(inity)?$"), F.lit("infinite"))
        .when(t.rlike(DECIMAL_PATTERN), F.lit("number"))
        .otherwise(F.lit("other"))
    )


_CLASSES = ("null", "blank", "nan", "infinite", "number", "other")


def measure_quality(df: DataFrame, dataset: str, cols: Sequence[str]) -> DataFrame:
    """Per raw measure column: counts of each value class and of negative numbers.

    Each value is classified once in a projection; the aggregate then only counts labels.
    """
    classed = df.select(
        *[value_class(c).alias(f"k{i}") for i, c in enumerate(cols)],
        *[F.trim(F.col(c)).try_cast("double").alias(f"v{i}") for i, c in enumerate(cols)],
    )
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i in range(len(cols)):
        k = F.col(f"k{i}")
        for name in _CLASSES:
            aggs.append(F.count_if(k == F.lit(name)).alias(f"c{i}_{name}"))
        aggs.append(F.count_if((k == F.lit("number")) & (F.col(f"v{i}") < 0)).alias(f"c{i}_negative"))
    wide = classed.agg(*aggs)
    entries = []
    for i, c in enumerate(cols):
        fields = [F.lit(dataset).alias("dataset"), F.lit(c).alias("column_name"),
                  F.col("n_rows").cast("bigint").alias("n_rows")]
        for k in ("null", "blank", "nan", "infinite", "number", "negative", "other"):
            fields.append(F.col(f"c{i}_{k}").cast("bigint").alias(f"n_{k}"))
        entries.append(F.struct(*fields))
    return wide.select(F.inline(F.array(*entries)))


def label_audit(df: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Every raw label spelling with its row count and the labels cleaning gives it.

    Rows are grouped by the raw values first; the label rules then run once per group.
    """
    cat = F.col(spec.category_col) if spec.category_col else F.lit(None).cast("string")
    g = df.groupBy(F.col(spec.label_col).alias("raw_label"), cat.alias("raw_category")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows")
    )
    return g.select(
        F.lit(spec.name).alias("dataset"),
        "raw_label",
        "raw_category",
        "n_rows",
        binary_label(spec.label_rule, "raw_label").alias("binary_label"),
        attack_family(spec.label_rule, "raw_label", "raw_category").alias("attack_family"),
    )
