"""Incidents, detection and the lake by source file; all rows written here are made up for the test."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from flowlake.operators.traffic import distinct_flows
from flowlake.plans import analysis, lake
from flowlake.plans.models import alerts_by_family
from flowlake.sources.tables import read_table
from flowlake.specs import CIC, UNSW


def test_incidents_end_after_a_quiet_period(spark):
    rows = [
        ("u", "a", "x", 1000, 1, "DoS"), ("u", "a", "y", 1600, 1, "DoS"), ("u", "a", None, 2200, 1, None),  # 600 s apart each
        ("u", "a", "x", 2801, 1, "Worms"), ("u", "a", "x", 2801, 1, "DoS"),  # 601 s later
        ("u", "a", "x", 2500, 0, "Normal"), ("u", None, "x", 2500, 1, "DoS"), ("u", "a", "x", None, 1, "DoS"),
        ("c", "a", "x", 1000, 1, None),
    ]
    flows = spark.createDataFrame(rows, "dataset string, source_ip string, destination_ip string, t long, binary_label int, attack_family string")
    found = analysis.incidents(flows.withColumn("capture_time", F.timestamp_seconds("t"))).withColumns(
        {c: F.unix_seconds(c) for c in ("start_time", "end_time")}
    )
    assert sorted(map(tuple, found.collect())) == [
        ("c", "a", 1000, 1000, 1, 1, []), ("u", "a", 1000, 2200, 3, 2, ["DoS"]), ("u", "a", 2801, 2801, 2, 1, ["DoS", "Worms"]),
    ]


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_incidents_equal_a_walk_over_sorted_flows(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    flows = distinct_flows(read_table(spark, tables_dir, "unsw_flows"), UNSW).union(distinct_flows(read_table(spark, tables_dir, "cic_flows"), CIC))
    by_source = defaultdict(list)
    for r in flows.withColumn("t", F.unix_seconds("capture_time")).collect():
        if r.binary_label == 1 and r.source_ip is not None and r.t is not None:
            by_source[r.dataset, r.source_ip].append(r.t)
    expected = []
    for key, times in by_source.items():
        times.sort()
        cuts = [0, *(k for k in range(1, len(times)) if times[k] - times[k - 1] > 600), len(times)]
        expected += [(*key, times[a], times[b - 1], b - a) for a, b in zip(cuts, cuts[1:])]
    found = analysis.attack_incidents(spark, tables_dir)
    found = found.select("dataset", "source_ip", F.unix_seconds("start_time"), F.unix_seconds("end_time"), "n_flows")
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_alerts_by_family_keeps_flows_without_a_family(spark):
    rows = [("U", None, 1, 1), ("U", None, 1, 0), ("U", "Normal", 0, 0)]
    found = alerts_by_family(spark.createDataFrame(rows, "source_dataset string, attack_family string, binary_label int, predicted int"))
    assert set(map(tuple, found.collect())) == {("U", None, 1, 2, 1, 50.0), ("U", "Normal", 0, 1, 0, 0.0)}


def test_lake_by_file_keeps_every_row(spark, odd):
    expected = Counter()
    for table in ("unsw_flows", "cic_flows"):
        for r in read_table(spark, odd, table).collect():
            row = r.asDict()
            lineage = [row.pop(c) for c in ("_dataset", "_source_file", "_ingest_ts")]
            expected[(*lineage, frozenset(row.items()))] += 1
    found = lake.organize_lake_by_file(spark, odd).collect()
    assert Counter((r.dataset, r.source_file, r.ingest_ts, frozenset(r.fields.items())) for r in found) == expected
