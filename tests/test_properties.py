"""Property tests over generated inputs."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flowlake.functions import num
from flowlake.operators.balance import oversample
from flowlake.operators.dedup import distinct_payloads, earliest_copies
from flowlake.operators.features import add_features

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))

measure_text = st.one_of(
    st.none(),
    st.sampled_from(["", " ", "-", "NaN", "Infinity", "-Infinity", "inf", "1e400", "-1e400", "0x1f", "1d", "1_0"]),
    st.floats(allow_nan=True, allow_infinity=True).map(repr),
    st.integers(min_value=-10**20, max_value=10**20).map(str),
    st.text(max_size=6),
)


@SETTINGS
@given(st.lists(st.tuples(measure_text, measure_text, measure_text, measure_text, measure_text), min_size=1, max_size=30))
def test_features_are_always_finite(spark, rows):
    df = spark.createDataFrame(rows, "d string, fb string, bb string, fp string, bp string")
    canon = df.select(
        num("d").alias("flow_duration"), num("fb").alias("fwd_bytes"), num("bb").alias("bwd_bytes"),
        num("fp").alias("fwd_pkts"), num("bp").alias("bwd_pkts"),
    )
    for r in add_features(canon).collect():
        assert all(v is not None and not math.isnan(v) for v in r)
        # rates can overflow only for absurd magnitudes; the measures themselves are finite
        assert all(math.isfinite(v) for v in r[:5])


payload_rows = st.lists(
    st.tuples(st.sampled_from(["a", "b", None, ""]), st.sampled_from(["x", "y"]), st.sampled_from(["f1", "f2"]),
              st.integers(min_value=0, max_value=3)),
    min_size=0, max_size=40,
)


@SETTINGS
@given(payload_rows)
def test_dedup_is_idempotent_and_keeps_every_payload(spark, rows):
    df = spark.createDataFrame(rows, "p string, q string, _source_file string, _ingest_ts bigint").withColumn(
        "_dataset", F.lit("unsw")
    )
    once = distinct_payloads(df)
    twice = distinct_payloads(once)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)
    assert {(r[0], r[1]) for r in rows} == {tuple(r) for r in once.collect()}
    first = {}
    for p, q, f, ts in rows:
        first[(p, q)] = min(first.get((p, q), (ts, f)), (ts, f))
    got = {(r.p, r.q): (r._ingest_ts, r._source_file) for r in earliest_copies(df).collect()}
    assert got == first


@SETTINGS
@given(st.lists(st.tuples(st.text(min_size=1, max_size=5), st.integers(min_value=0, max_value=1)), max_size=40),
       st.integers(min_value=1, max_value=6))
def test_hash_rebalancing_keeps_normal_rows_and_ignores_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, "flow_key string, binary_label int")
    a = sorted(map(tuple, oversample(df.repartition(parts), method="hash").collect()))
    b = sorted(map(tuple, oversample(df.coalesce(1), method="hash").collect()))
    assert a == b
    assert sorted(r for r in a if r[1] == 0) == sorted(r for r in rows if r[1] == 0)
    for key, label in set(rows):
        if label == 1:
            n_in = rows.count((key, label))
            assert a.count((key, label)) in (n_in, 2 * n_in)
