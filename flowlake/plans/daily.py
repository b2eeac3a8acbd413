"""The cleaned flow table, extended day by day as raw rows land.

A run takes the raw rows of one sending day, drops payloads that the table has from earlier days, and adds the
rest cleaned and with features. Each row of the table keeps a digest of its payload, so a run reads the day's
raw rows and old digests, but no raw row of another day. A day is committed once: repeating its run changes
nothing, and parts of failed runs are never read.
"""

from __future__ import annotations

import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlake.operators.cleaning import label_columns, measure_columns, raw_columns_used
from flowlake.operators.dedup import payload_columns
from flowlake.operators.features import add_features
from flowlake.plans.common import FlowTables
from flowlake.session import materialize, scratch_path
from flowlake.sources.commits import commit_attempt, committed_attempts, is_committed, new_attempt
from flowlake.specs import CIC, FEATURE_COLS, UNIFIED_COLS, UNSW, DatasetSpec

DAY_MS = 86_400_000
FLOWS = ", ".join([*(f"{c} double" for c in FEATURE_COLS), "binary_label int", "attack_family string", "source_dataset string", "added_on date"])


def payload_digest(raw: DataFrame) -> F.Column:
    """SHA-256 of the payload's values with their names; it stays the same when the lake gets new columns that a row
    lacks."""
    members = F.to_json(F.struct(*[F.col(f"`{c}`") for c in sorted(payload_columns(raw))]), {"ignoreNullFields": "true"})
    return F.unhex(F.sha2(members, 256))


def sent_on(raw: DataFrame, day: datetime.date) -> DataFrame:
    """Raw rows sent on a UTC day; the range of times reaches the Parquet scan."""
    start = (day - datetime.date(1970, 1, 1)).days * DAY_MS
    return raw.where((F.col("_ingest_ts") >= start) & (F.col("_ingest_ts") < start + DAY_MS))


def _day_flows(raw: DataFrame, spec: DatasetSpec) -> DataFrame:
    rows = raw.select(*raw_columns_used(spec), payload_digest(raw).alias("_payload")).distinct()
    return add_features(rows.select(*measure_columns(spec), *label_columns(spec), "_payload")).select(*UNIFIED_COLS, "_payload")


def add_day(root: str, day: datetime.date, raws: list[tuple[DataFrame, DatasetSpec]]) -> bool:
    """Add the flows first sent on ``day`` to the table at ``root``; False, without any work, if the day is in it.

    Days must come in order. ``raws``: the raw lake tables with their specs; only the day's rows are read.
    """
    spark = raws[0][0].sparkSession
    if is_committed(spark, root, day.isoformat()):
        return False
    new = reduce(DataFrame.union, [_day_flows(sent_on(raw, day), spec) for raw, spec in raws])
    before = committed_attempts(spark, root)
    if before:
        # The day is written first, so that its size is known: old digests then stream past a small day unshuffled.
        new, key = materialize(new, "day_flows"), ["source_dataset", "_payload"]
        known = spark.read.parquet(*before).select(key).join(new.select(key), key, "left_semi")
        new = new.join(known, key, "left_anti")
    attempt = new_attempt(root, day.isoformat())
    new.withColumn("added_on", F.lit(day)).write.parquet(attempt)
    return commit_attempt(spark, root, day.isoformat(), attempt)


def read_flows(spark: SparkSession, root: str) -> DataFrame:
    """All flows added so far, with the day that added them."""
    days = committed_attempts(spark, root)
    flows = spark.read.parquet(*days) if days else spark.createDataFrame([], FLOWS)
    return flows.select(*UNIFIED_COLS, "added_on")


def daily_flow_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flow table after a run for every sending day, earliest first."""
    t, root = FlowTables(spark, tables_dir), scratch_path(spark, "daily_flows")
    raws = [(t.raw(spec), spec) for spec in (UNSW, CIC)]
    number = F.floor(F.col("_ingest_ts") / DAY_MS)
    days = reduce(DataFrame.union, [raw.select(number.alias("day")) for raw, _ in raws]).distinct().dropna().collect()
    for day in sorted(r["day"] for r in days):
        add_day(root, datetime.date(1970, 1, 1) + datetime.timedelta(days=day), raws)
    return read_flows(spark, root)
