"""Traffic reports over distinct flows: talkers, host pairs, capture hours, source counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlake.functions import attack_family, binary_label, num
from flowlake.functions.text import whole_sum
from flowlake.operators.dedup import distinct_payloads_narrow, row_digest
from flowlake.specs import DatasetSpec

# Epoch seconds of 0001-01-01 and 9999-12-31 23:59:59, the range a timestamp can hold.
_MIN_EPOCH_S, _MAX_EPOCH_S = -62135596800, 253402300799

# d/m/yyyy h:mm with optional :ss; day, month and hour may lack a leading zero.
DAY_MONTH_YEAR_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})(?::(\d{2}))?$"


def start_of_hour(time: Column) -> Column:
    return F.timestamp_seconds(F.floor(F.unix_seconds(time) / 3600) * 3600)


def time_of_epoch_seconds(c: str | Column) -> Column:
    """Integer epoch seconds (text) -> timestamp; NULL when unreadable."""
    t = F.trim(F.col(c) if isinstance(c, str) else c)
    s = F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("bigint"))
    return F.timestamp_seconds(F.when((s >= _MIN_EPOCH_S) & (s <= _MAX_EPOCH_S), s))


def hour_of_epoch_seconds(c: str | Column) -> Column:
    """Integer epoch seconds (text) -> start of its UTC hour; NULL when unreadable."""
    return start_of_hour(time_of_epoch_seconds(c))


def time_of_day_month_year(c: str | Column) -> Column:
    """'d/m/yyyy h:mm[:ss]' read as UTC -> timestamp; NULL when unreadable.

    The parts are taken apart with a pattern and rebuilt with ``try_make_timestamp`` in UTC,
    so the result does not depend on the session time zone.
    """
    t = F.trim(F.col(c) if isinstance(c, str) else c)
    ok = t.rlike(DAY_MONTH_YEAR_PATTERN)

    def part(i: int) -> Column:
        return F.regexp_extract(t, DAY_MONTH_YEAR_PATTERN, i).try_cast("int")

    sec = F.when(F.regexp_extract(t, DAY_MONTH_YEAR_PATTERN, 6) == "", F.lit(0)).otherwise(part(6))
    ts = F.try_make_timestamp(part(3), part(2), part(1), part(4), part(5), sec, F.lit("UTC"))
    return F.when(ok, ts)


def hour_of_day_month_year(c: str | Column) -> Column:
    """'d/m/yyyy h:mm[:ss]' read as UTC -> start of its hour; NULL when unreadable."""
    return start_of_hour(time_of_day_month_year(c))


def capture_time(spec: DatasetSpec) -> Column:
    if spec.capture_time_format == "epoch_seconds":
        return time_of_epoch_seconds(spec.capture_time_col)
    if spec.capture_time_format == "day_month_year":
        return time_of_day_month_year(spec.capture_time_col)
    raise ValueError(f"unknown capture time format {spec.capture_time_format!r}")


def capture_hour(spec: DatasetSpec) -> Column:
    return start_of_hour(capture_time(spec))


def distinct_flows(raw: DataFrame, spec: DatasetSpec) -> DataFrame:
    """One row per distinct payload: dataset, addresses, capture hour, class, family, bytes.

    Only the columns these reports read and a payload digest cross the dedup shuffle.
    """
    used = [spec.src_addr_col, spec.dst_addr_col, spec.capture_time_col, spec.label_col,
            spec.measures["fwd_bytes"], spec.measures["bwd_bytes"]]
    if spec.category_col:
        used.append(spec.category_col)
    rows = distinct_payloads_narrow(raw, list(dict.fromkeys(used)))
    return rows.select(
        F.lit(spec.name).alias("dataset"),
        F.col(spec.src_addr_col).alias("source_ip"),
        F.col(spec.dst_addr_col).alias("destination_ip"),
        capture_time(spec).alias("capture_time"),
        capture_hour(spec).alias("hour_start"),
        binary_label(spec.label_rule, spec.label_col).alias("binary_label"),
        attack_family(spec.label_rule, spec.label_col, spec.category_col).alias("attack_family"),
        (num(spec.measures["fwd_bytes"]) + num(spec.measures["bwd_bytes"])).alias("bytes"),
    )


def _flow_totals() -> list[Column]:
    return [
        F.count(F.lit(1)).cast("bigint").alias("n_flows"),
        F.sum("binary_label").cast("bigint").alias("n_attack_flows"),
        whole_sum(F.col("bytes")).alias("total_bytes"),
    ]


def top_talkers(flows: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` source addresses with the most flows per dataset (ties: smaller address first).

    Totals are one grouped aggregate; the ranking keeps only the top ``k`` per dataset. Spark
    plans ``row_number() <= k`` with a partial group limit before the shuffle, so each map task
    forwards at most ``k`` rows per dataset no matter how many addresses there are.
    """
    per_addr = flows.where(F.col("source_ip").isNotNull()).groupBy("dataset", "source_ip").agg(*_flow_totals())
    w = Window.partitionBy("dataset").orderBy(F.col("n_flows").desc(), F.col("source_ip").asc())
    return (
        per_addr.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("dataset", F.col("rank").cast("int"), "source_ip", "n_flows", "n_attack_flows", "total_bytes")
    )


def host_pairs(flows: DataFrame) -> DataFrame:
    """Flows, attack flows and bytes per (dataset, source address, destination address)."""
    return (
        flows.where(F.col("source_ip").isNotNull() & F.col("destination_ip").isNotNull())
        .groupBy("dataset", "source_ip", "destination_ip")
        .agg(*_flow_totals())
    )


def capture_hours(flows: DataFrame) -> DataFrame:
    """Flows, attack flows and bytes per dataset and UTC capture hour (NULL hour its own group)."""
    return flows.groupBy("dataset", "hour_start").agg(*_flow_totals())


def approx_sources(flows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct source addresses per dataset and attack family (HyperLogLog++)."""
    return flows.groupBy("dataset", "attack_family").agg(
        F.approx_count_distinct("source_ip", rsd).cast("bigint").alias("n_sources")
    )


def file_class_mix(raw: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Per source file: distinct flows (a payload counts once per file) and attack share.

    Rows equal in every column but ``_ingest_ts`` count once; they are told apart by a digest,
    so only the file, the label and 32 bytes per row cross the shuffle.
    """
    rest = [c for c in raw.columns if c != "_ingest_ts"]
    rows = raw.select("_dataset", "_source_file", spec.label_col, row_digest(rest).alias("_row")).distinct()
    return (
        rows.groupBy(F.col("_dataset").alias("dataset"), F.col("_source_file").alias("source_file"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_flows"),
            F.sum(binary_label(spec.label_rule, spec.label_col)).cast("bigint").alias("n_attack"),
        )
        .withColumn("attack_pct", F.lit(100.0) * F.col("n_attack") / F.col("n_flows"))
    )
