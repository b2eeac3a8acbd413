"""Monitoring reports on hand-written rows, all made up."""

from datetime import date

from pyspark.sql import functions as F

from flowlake.plans import monitoring


def test_consumer_lag(spark):
    messages = spark.createDataFrame([("a", 0, k) for k in (0, 1, 5, 9)] + [("b", 1, 3)], "topic string, partition int, offset bigint")
    rows = [("a", 0, 1, "2026-03-10"), ("a", 0, 9, None), ("c", 0, 4, "2026-03-10")]
    progress = spark.createDataFrame(rows, "topic string, partition int, last_offset bigint, commit_time string")
    assert sorted(map(tuple, monitoring.consumer_lag(messages, progress).collect())) == [("a", 0, 1, 9, 2), ("b", 1, None, 3, 1)]


def hours(spark, rows, more=""):
    df = spark.createDataFrame(rows, f"dataset string, source_file string, hour bigint{more}")
    return df.withColumn("hour_start", F.timestamp_seconds(F.col("hour") * 3600))


def test_capture_gaps(spark):
    rows = [("u", "f", h) for h in (None, 10, 11, 11, 14, 20)] + [("u", "g", 5), ("u", "h", None)]
    found = monitoring.capture_gaps(hours(spark, rows)).withColumns({c: F.unix_seconds(c) / 3600 for c in ("gap_start", "gap_end")})
    expected = {("f", 12, 14, 2), ("f", 15, 20, 5), ("g", None, None, 0), ("h", None, None, 0)}
    assert {tuple(r)[1:] for r in found.collect()} == expected


def test_label_drift(spark):
    rows = [("u", "f", 0, 1), ("u", "f", 23, 0), ("u", "f", 72, 1), ("u", "f", None, 0)]
    found = {r.capture_day: (r.n_flows, r.attack_pct, r.previous_attack_pct) for r in monitoring.label_drift(hours(spark, rows, ", binary_label int")).collect()}
    assert found == {date(1970, 1, 1): (2, 50.0, None), date(1970, 1, 4): (1, 100.0, 50.0), None: (1, 0.0, None)}
