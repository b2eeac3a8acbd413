"""Reports for watching the lake: consumer lag, missing capture hours, and drift of the class balance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlake.operators.traffic import capture_hour, distinct_flows
from flowlake.plans.common import FlowTables
from flowlake.specs import CIC, UNSW

HOUR_S, DAY_S = 3600, 86_400


def consumer_lag(messages: DataFrame, progress: DataFrame) -> DataFrame:
    """Newest landed and newest sent offset of each topic partition, and how many messages wait between.

    ``progress`` has a row for each batch, topic and partition; batches without a commit time have not landed.
    """
    landed = progress.where(F.col("commit_time").isNotNull()).groupBy("topic", "partition")
    landed = landed.agg(F.max("last_offset").alias("landed_offset"))
    waiting = F.count_if(F.col("landed_offset").isNull() | (F.col("offset") > F.col("landed_offset")))
    sent = messages.select("topic", "partition", "offset").join(landed, ["topic", "partition"], "left")
    return sent.groupBy("topic", "partition").agg(
        F.max("landed_offset").alias("landed_offset"), F.max("offset").alias("newest_offset"), waiting.alias("n_waiting")
    )


def capture_gaps(hours: DataFrame) -> DataFrame:
    """Runs of hours without flows inside each file's capture time, from its ``hour_start`` values.

    A file without gaps has one row with no times and 0 hours.
    """
    file = ["dataset", "source_file"]
    seen = hours.select(*file, F.unix_seconds("hour_start").alias("hour")).distinct()  # a few hours for each file
    after = F.lead("hour").over(Window.partitionBy(*file).orderBy(F.col("hour").asc_nulls_first()))
    gaps = seen.withColumn("next", after).where(F.col("next") - F.col("hour") > HOUR_S)
    gaps = gaps.select(
        *file,
        F.timestamp_seconds(F.col("hour") + HOUR_S).alias("gap_start"),
        F.timestamp_seconds("next").alias("gap_end"),
        F.expr(f"(next - hour) div {HOUR_S} - 1").alias("missing_hours"),
    )
    files = seen.select(*file).distinct().join(gaps, file, "left")
    return files.withColumn("missing_hours", F.coalesce("missing_hours", F.lit(0).cast("bigint")))


def label_drift(flows: DataFrame) -> DataFrame:
    """Share of attacks for each dataset and UTC day of capture, beside that of the latest day before."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("hour_start") / DAY_S).cast("int"))
    days = flows.groupBy("dataset", day.alias("capture_day")).agg(
        F.count(F.lit(1)).alias("n_flows"), F.sum("binary_label").cast("bigint").alias("n_attack_flows")
    )
    days = days.withColumn("attack_pct", F.lit(100.0) * F.col("n_attack_flows") / F.col("n_flows"))
    known = Window.partitionBy("dataset", F.col("capture_day").isNull()).orderBy("capture_day")
    return days.withColumn("previous_attack_pct", F.lag("attack_pct").over(known))


def consumer_lag_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the streaming consumer is behind each topic partition."""
    t = FlowTables(spark, tables_dir)
    return consumer_lag(t.table("flow_messages"), t.table("stream_checkpoint"))


def capture_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing capture hours of each source file."""
    t = FlowTables(spark, tables_dir)
    hours = [
        t.raw(s).select(F.col("_dataset").alias("dataset"), F.col("_source_file").alias("source_file"), capture_hour(s).alias("hour_start"))
        for s in (UNSW, CIC)
    ]
    return capture_gaps(hours[0].union(hours[1]))


def label_drift_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attack share of each dataset and capture day beside the day before."""
    t = FlowTables(spark, tables_dir)
    return label_drift(distinct_flows(t.raw(UNSW), UNSW).union(distinct_flows(t.raw(CIC), CIC)))
