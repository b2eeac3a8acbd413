"""Cleaning: raw string rows of one dataset -> the canonical flow schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlake.functions import attack_family, binary_label, hash_bucket, num, payload_text
from flowlake.operators.dedup import distinct_payloads, distinct_payloads_narrow, payload_columns
from flowlake.specs import MEASURE_COLS, DatasetSpec


def to_seconds(value: Column, unit_s: float) -> Column:
    """Scale a duration to seconds. Sub-second units divide by their integral inverse
    (microseconds divide by 1e6) so the result is the correctly rounded quotient."""
    if unit_s == 1.0:
        return value
    if unit_s < 1.0:
        inverse = 1.0 / unit_s
        if abs(inverse - round(inverse)) < 1e-6:
            return value / F.lit(float(round(inverse)))
    return value * F.lit(unit_s)


def measure_columns(spec: DatasetSpec) -> list[Column]:
    """The five canonical measures of a raw row of ``spec``, as finite doubles."""
    out = []
    for m in MEASURE_COLS:
        v = num(spec.measure_source(m))
        if m == "flow_duration":
            v = to_seconds(v, spec.duration_unit_s)
        out.append(v.alias(m))
    return out


def label_columns(spec: DatasetSpec) -> list[Column]:
    return [
        binary_label(spec.label_rule, spec.label_col).alias("binary_label"),
        attack_family(spec.label_rule, spec.label_col, spec.category_col).alias("attack_family"),
        F.lit(spec.source_dataset).alias("source_dataset"),
    ]


def canonical_rows(rows: DataFrame, spec: DatasetSpec, key_cols: list[str] | None = None) -> DataFrame:
    """Map raw rows (already deduplicated as wanted) to measures and labels.

    With ``key_cols`` the result also carries ``flow_key``: the source tag and those raw payload
    values, which seeded sampling and splits hash so they do not depend on partitioning.
    """
    cols = measure_columns(spec) + label_columns(spec)
    if key_cols is not None:
        cols.append(payload_text(spec.source_dataset, key_cols).alias("flow_key"))
    return rows.select(*cols)


def raw_columns_used(spec: DatasetSpec) -> list[str]:
    """The raw columns cleaning reads: the five measures, the label and the category."""
    cols = [spec.measure_source(m) for m in MEASURE_COLS] + [spec.label_col]
    if spec.category_col:
        cols.append(spec.category_col)
    return list(dict.fromkeys(cols))


def clean(raw: DataFrame, spec: DatasetSpec, keep_key: bool = False, seeds=()) -> DataFrame:
    """Clean one raw dataset: one row per distinct payload, measures as numbers, labels set.

    Copies that differ only in lineage count once. Measures that are blank, NULL, not numbers,
    NaN or infinite become 0. Output columns: the five measures, ``binary_label``,
    ``attack_family`` and ``source_dataset``; with ``seeds`` also ``bucket_<seed>``, the md5
    bucket of the row's flow key (the source tag and raw payload) for each seed; with
    ``keep_key`` the flow key text itself.

    Only the columns cleaning reads, the buckets and a digest of the payload cross the shuffle.
    """
    if keep_key:
        rows = distinct_payloads(raw)
        return canonical_rows(rows, spec, payload_columns(raw))
    key = payload_text(spec.source_dataset, payload_columns(raw))
    derived = {f"bucket_{s}": hash_bucket(s, key) for s in seeds}
    rows = distinct_payloads_narrow(raw, raw_columns_used(spec), derived)
    return rows.select(*measure_columns(spec), *label_columns(spec), *derived.keys())


# ---- individual cleaning steps (``clean`` composes the same rules in one projection) ----------

def deduplicate(df: DataFrame, scope: str = "payload") -> DataFrame:
    """Drop repeated rows: equal payloads (lineage ignored) or, with ``scope="all"``, equal rows."""
    return distinct_payloads(df, scope)


def cast_numeric(df: DataFrame, cols) -> DataFrame:
    """Read the raw measure columns ``cols`` as finite doubles: unreadable text, NULL, NaN and
    infinities become 0 (cast, non-finite to NULL and zero fill in one expression)."""
    return df.withColumns({c: num(c) for c in cols})


def trim_label(df: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Trim the spaces around the raw label."""
    return df.withColumn(spec.label_col, F.trim(F.col(spec.label_col)))


def map_columns(df: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Add the five canonical measures (durations in seconds) next to the raw columns."""
    return df.select("*", *measure_columns(spec))


def tag_source(df: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Add the constant ``source_dataset`` tag of the dataset."""
    return df.withColumn("source_dataset", F.lit(spec.source_dataset))
