"""Flows added day by day equal those of one whole run."""

import datetime

from pyspark.sql import functions as F

from flowlake.plans import daily, reports
from flowlake.plans.prepare import unified_flows
from flowlake.specs import UNIFIED_COLS, UNSW
from tests.helpers import rows_of


def test_all_days_give_the_unified_flows(spark, sf001):
    flows = daily.daily_flow_update(spark, sf001)
    assert rows_of(flows.select(*UNIFIED_COLS).collect()) == rows_of(unified_flows(spark, sf001).collect())
    assert dict(flows.dtypes)["added_on"] == "date"


def test_a_payload_is_added_by_its_first_day_only(spark, workdir):
    columns = ", ".join(f"{c} string" for c in UNSW.columns) + ", _dataset string, _source_file string, _ingest_ts bigint"
    row = lambda sport, day: [str(sport) if c == "sport" else None for c in UNSW.columns] + ["unsw", f"f{day}", day * daily.DAY_MS + 5]
    raw = spark.createDataFrame([row(1, 0), row(1, 0), row(2, 0), row(1, 1), row(3, 1), row(3, 2), row(4, 2)], columns)
    day = lambda n: datetime.date(1970, 1, 1 + n)
    root = f"{workdir}/flows"
    assert [daily.add_day(root, day(n), [(raw, UNSW)]) for n in (0, 1)] == [True, True]
    wider = raw.withColumn("note", F.lit(None).cast("string"))  # the lake has a new column by now
    assert daily.add_day(root, day(2), [(wider, UNSW)])
    assert not daily.add_day(root, day(1), [(wider, UNSW)])
    assert sorted(r.added_on for r in daily.read_flows(spark, root).collect()) == [day(0), day(0), day(1), day(2)]


def test_only_the_day_is_read(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/unsw_flows.parquet")
    plan = daily.sent_on(raw, datetime.date(2026, 3, 10))._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(_ingest_ts" in plan and "LessThan(_ingest_ts" in plan


def test_balanced_counts_are_repeatable(spark, sf001):
    first, second = (reports.class_distribution_balanced(spark, sf001).collect() for _ in range(2))
    assert sorted(first) == sorted(second)
