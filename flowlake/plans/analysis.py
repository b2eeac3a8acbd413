"""Analyses for reviewing the data itself: attack incidents, contradicting labels, and how far sources differ."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlake.operators.traffic import distinct_flows
from flowlake.plans.common import UNIFIED_CTE, FlowTables, unified_materialized
from flowlake.session import materialize, scratch_path
from flowlake.specs import CIC, FEATURE_COLS, UNSW

QUIET_S = 600


def incidents(flows: DataFrame, quiet_s: int = QUIET_S) -> DataFrame:
    """Attack flows of each source address, joined unless more than ``quiet_s`` seconds lie between.

    Flows in one time slot of ``quiet_s`` seconds always belong together, so they are aggregated first and
    only slots are put in order: a busy address costs one row for each slot, not for each flow.
    """
    source = ["dataset", "source_ip"]
    time = F.unix_seconds("capture_time")
    attacks = flows.where("binary_label = 1 and source_ip is not null and capture_time is not null")
    attacks = attacks.groupBy(*source, F.floor(time / quiet_s).alias("slot"), "destination_ip", "attack_family").agg(
        F.min(time).alias("first"), F.max(time).alias("last"), F.count(F.lit(1)).alias("n")
    )
    attacks = materialize(attacks, "attack_slots")
    slots = attacks.groupBy(*source, "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    order = Window.partitionBy(*source).orderBy("slot")
    new = F.coalesce(F.col("first") - F.lag("last").over(order) > quiet_s, F.lit(True))
    slots = slots.withColumn("new", new).select(*source, "slot", F.count_if("new").over(order).alias("incident"))
    found = attacks.join(slots, [*source, "slot"]).groupBy(*source, "incident")
    return found.agg(
        F.timestamp_seconds(F.min("first")).alias("start_time"),
        F.timestamp_seconds(F.max("last")).alias("end_time"),
        F.sum("n").alias("n_flows"),
        F.count_distinct("destination_ip").alias("n_targets"),
        F.sort_array(F.collect_set("attack_family")).alias("families"),
    ).drop("incident")


def conflicting_labels(flows: DataFrame, path: str) -> DataFrame:
    """For each source, its flows, those alike in all features to another, and those of them with both labels.

    The flows with both labels are written to the new folder ``path``. ``flows`` is read three times.
    """
    counts = flows.groupBy(*FEATURE_COLS, "source_dataset").agg(F.count(F.lit(1)).alias("n"), F.sum("binary_label").alias("attacks"))
    alike = counts.groupBy(*FEATURE_COLS).agg(  # one entry for each source
        F.sum("n").alias("total"), F.sum("attacks").alias("attacks"), F.collect_list(F.struct("source_dataset", "n")).alias("sources")
    )
    mixed = F.col("attacks").between(1, F.col("total") - 1)
    flows.join(alike.where(mixed).select(*FEATURE_COLS), list(FEATURE_COLS), "left_semi").write.parquet(path)
    sums = alike.select("total", mixed.alias("mixed"), F.inline("sources")).groupBy("source_dataset")
    some = lambda which: F.sum(F.when(which, F.col("n")).otherwise(0))
    return sums.agg(F.sum("n").alias("n_flows"), some(F.col("total") > 1).alias("n_repeated"), some(F.col("mixed")).alias("n_conflicting"))


def feature_distances(flows: DataFrame, a: str, b: str) -> DataFrame:
    """``feature, distance``: the largest gap between the distributions of sources ``a`` and ``b`` (Kolmogorov-Smirnov).

    Values are counted, then put in order in ranges; sums of whole ranges tell where each range starts. No
    feature is ever sorted in one task. NULL if a source has no flows.
    """
    values = F.explode(F.array(*(F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in FEATURE_COLS)))
    count = lambda s: F.count_if(F.col("source_dataset") == s)
    x = flows.select("source_dataset", values.alias("v")).select("source_dataset", "v.*")
    x = x.groupBy("feature", "value").agg(count(a).alias("a"), count(b).alias("b"))
    x = materialize(x.repartitionByRange("feature", "value").withColumn("part", F.spark_partition_id()), "feature_values")
    parts = x.groupBy("feature", "part").agg(F.sum("a").alias("part_a"), F.sum("b").alias("part_b"))
    every, before = Window.partitionBy("feature"), Window.partitionBy("feature").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    for s in ("a", "b"):
        start = F.coalesce(F.sum(f"part_{s}").over(before), F.lit(0))
        parts = parts.withColumns({f"all_{s}": F.sum(f"part_{s}").over(every), f"start_{s}": start})
    upto = Window.partitionBy("feature", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    share = lambda s: F.try_divide(F.col(f"start_{s}") + F.col(f"upto_{s}"), F.col(f"all_{s}"))
    x = x.withColumns({f"upto_{s}": F.sum(s).over(upto) for s in ("a", "b")}).join(parts, ["feature", "part"])
    found = x.groupBy("feature").agg(F.max(F.abs(share("a") - share("b"))).alias("distance"))
    names = flows.sparkSession.createDataFrame([(c,) for c in FEATURE_COLS], "feature string")
    return names.join(found, "feature", "left")


def attack_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attack flows of each source address as incidents separated by quiet periods, for analysts to review."""
    t = FlowTables(spark, tables_dir)
    return incidents(distinct_flows(t.raw(UNSW), UNSW).union(distinct_flows(t.raw(CIC), CIC)))


def label_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many flows no classifier can tell apart: equal in all features, labelled normal here and attack there."""
    return conflicting_labels(unified_materialized(FlowTables(spark, tables_dir)), scratch_path(spark, "conflicting_flows"))


def source_feature_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How differently the two sources are distributed in each feature."""
    return feature_distances(unified_materialized(FlowTables(spark, tables_dir)), UNSW.source_dataset, CIC.source_dataset)


_FEATURES = ", ".join(FEATURE_COLS)

LABEL_CONFLICTS_SQL = (
    UNIFIED_CTE
    + f"""SELECT source_dataset, count(*), count(*) FILTER (n > 1), count(*) FILTER (low < high) FROM (
  SELECT source_dataset, count(*) OVER alike AS n, min(binary_label) OVER alike AS low, max(binary_label) OVER alike AS high
  FROM unified WINDOW alike AS (PARTITION BY {_FEATURES}))
GROUP BY source_dataset"""
)

SOURCE_FEATURE_SHIFT_SQL = (
    UNIFIED_CTE
    + f"""SELECT feature, max(abs(a / all_a - b / all_b)) AS distance FROM (
  SELECT feature, count(*) FILTER (source_dataset = 'UNSW') OVER upto AS a, count(*) FILTER (source_dataset = 'CICIDS') OVER upto AS b,
    count(*) FILTER (source_dataset = 'UNSW') OVER every AS all_a, count(*) FILTER (source_dataset = 'CICIDS') OVER every AS all_b
  FROM (UNPIVOT unified ON {_FEATURES} INTO NAME feature VALUE value)
  WINDOW upto AS (PARTITION BY feature ORDER BY value), every AS (PARTITION BY feature))
GROUP BY feature"""
)
