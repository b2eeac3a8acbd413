"""Hand-built edge rows for the cleaning, feature, balancing and report operators."""

import math

import pytest
from pyspark.sql import functions as F

from flowlake.functions import attack_family, binary_label, num
from flowlake.operators import quality, reports
from flowlake.operators.balance import hash_copies, oversample, repeat_rows
from flowlake.operators.cleaning import clean
from flowlake.operators.dedup import distinct_payloads, earliest_copies
from flowlake.operators.features import add_features, assemble_features, unify
from flowlake.specs import CIC, FEATURE_COLS, UNSW

UNSW_COLS = list(UNSW.columns) + ["_dataset", "_source_file", "_ingest_ts"]
CIC_COLS = list(CIC.columns) + ["_dataset", "_source_file", "_ingest_ts"]


def unsw_rows(spark, rows):
    """UNSW raw rows from dicts of the columns that matter; the rest are NULL."""
    full = [tuple(r.get(c) for c in UNSW_COLS) for r in rows]
    schema = ", ".join(f"`{c}` string" for c in UNSW_COLS[:-1]) + ", _ingest_ts bigint"
    return spark.createDataFrame(full, schema)


def cic_rows(spark, rows):
    full = [tuple(r.get(c) for c in CIC_COLS) for r in rows]
    schema = ", ".join(f"`{c}` string" for c in CIC_COLS[:-1]) + ", _ingest_ts bigint"
    return spark.createDataFrame(full, schema)


def vector_of(df):
    from pyspark.ml.functions import vector_to_array

    return [list(r[0]) for r in assemble_features(df).select(vector_to_array("features")).collect()]


def test_unsw_row_gives_expected_vector(spark):
    raw = unsw_rows(spark, [dict(dur="2", sbytes="100", dbytes="300", Spkts="4", Dpkts="6", Label="0",
                                 _dataset="unsw", _source_file="a.csv", _ingest_ts=1)])
    out = add_features(clean(raw, UNSW))
    assert vector_of(out) == [[2, 100, 300, 4, 6, 400, 5, 200, 1.5]]


def test_cic_microseconds_give_the_same_vector(spark):
    raw = cic_rows(spark, [dict(flow_duration="2000000", total_length_of_fwd_packets="100",
                                total_length_of_bwd_packets="300", total_fwd_packets="4",
                                total_backward_packets="6", label="BENIGN", _dataset="cic",
                                _source_file="c.csv", _ingest_ts=1)])
    u = unify([add_features(clean(raw, CIC))])
    assert vector_of(u) == [[2, 100, 300, 4, 6, 400, 5, 200, 1.5]]


@pytest.mark.parametrize("value", ["", "-", "NaN", "Infinity", "-Infinity", None, "0x1f", "1d", " ", "1e400"])
def test_unreadable_measures_become_zero(spark, value):
    df = spark.createDataFrame([(value,)], "x string")
    assert df.select(num("x")).first()[0] == 0.0


@pytest.mark.parametrize("value,expected", [(" 12 ", 12.0), ("1.2E7", 1.2e7), ("-1", -1.0), (".5", 0.5), ("5.", 5.0)])
def test_decimal_measures_are_read(spark, value, expected):
    df = spark.createDataFrame([(value,)], "x string")
    assert df.select(num("x")).first()[0] == expected


def test_zero_or_negative_duration_gives_zero_rates_and_keeps_duration(spark):
    raw = unsw_rows(spark, [
        dict(dur="0", sbytes="10", dbytes="10", Spkts="1", Dpkts="1", Label="0", _dataset="unsw", _source_file="a", _ingest_ts=1),
        dict(dur="-1", sbytes="10", dbytes="10", Spkts="0", Dpkts="1", Label="0", _dataset="unsw", _source_file="a", _ingest_ts=1),
    ])
    out = {r.flow_duration: r for r in add_features(clean(raw, UNSW)).collect()}
    assert out[0.0].flow_pkts_per_sec == 0 and out[0.0].flow_bytes_per_sec == 0
    assert out[-1.0].flow_pkts_per_sec == 0 and out[-1.0].down_up_ratio == 0


def test_cic_minus_one_microsecond_is_kept(spark):
    raw = cic_rows(spark, [dict(flow_duration="-1", label="BENIGN", _dataset="cic", _source_file="c", _ingest_ts=1)])
    assert clean(raw, CIC).first().flow_duration == -0.000001


@pytest.mark.parametrize("label,category,expected", [
    ("0", "", (0, "Normal")), (" 0", None, (0, "Normal")), ("0.0", "  ", (0, "Normal")),
    (None, "DoS", (1, "DoS")), ("x", " Fuzzers ", (1, "Fuzzers")), ("", "dos", (1, "dos")),
    ("1", "Backdoors", (1, "Backdoors")), ("NaN", None, (1, "Normal")),
])
def test_unsw_label_rules(spark, label, category, expected):
    df = spark.createDataFrame([(label, category)], "Label string, attack_cat string")
    r = df.select(binary_label("numeric_zero", "Label"), attack_family("numeric_zero", "Label", "attack_cat")).first()
    assert (r[0], r[1]) == expected


@pytest.mark.parametrize("label,expected", [
    (" Benign ", (0, "Normal")), ("BENIGN", (0, "Normal")), (None, (1, None)), ("portscan", (1, "portscan")),
    ("DDoS ", (1, "DDoS")), ("Web Attack � XSS", (1, "Web Attack � XSS")),
])
def test_cic_label_rules(spark, label, expected):
    df = spark.createDataFrame([(label,)], "label string")
    r = df.select(binary_label("benign_name", "label"), attack_family("benign_name", "label")).first()
    assert (r[0], r[1]) == expected


def test_dedup_scopes(spark):
    base = dict(dur="1", sbytes="1", dbytes="1", Spkts="1", Dpkts="1", Label="0", _dataset="unsw", _source_file="a")
    raw = unsw_rows(spark, [dict(base, _ingest_ts=1), dict(base, _ingest_ts=2), dict(base, _ingest_ts=2)])
    assert distinct_payloads(raw, "payload").count() == 1
    assert distinct_payloads(raw, "all").count() == 2


def test_earliest_copy_keeps_its_lineage(spark):
    base = dict(dur="1", Label="0", _dataset="unsw")
    raw = unsw_rows(spark, [dict(base, _source_file="b", _ingest_ts=5), dict(base, _source_file="z", _ingest_ts=3),
                            dict(base, _source_file="a", _ingest_ts=3)])
    r = earliest_copies(raw).collect()
    assert len(r) == 1 and (r[0]._source_file, r[0]._ingest_ts) == ("a", 3)


def test_null_payload_values_count_as_equal(spark):
    raw = unsw_rows(spark, [dict(dur=None, _dataset="unsw", _source_file="a", _ingest_ts=1),
                            dict(dur=None, _dataset="unsw", _source_file="b", _ingest_ts=2)])
    assert clean(raw, UNSW).count() == 1


def test_hash_rule_matches_known_bucket(spark):
    # md5('42:7') starts with 0x5402c51f = 1409445407 < 2^31, so an attack keyed '7' is doubled.
    df = spark.createDataFrame([("7", 1), ("7", 0)], "flow_key string, binary_label int")
    assert sorted(r[0] for r in df.select(hash_copies("flow_key")).collect()) == [1, 2]


def test_hash_oversampling_does_not_depend_on_partitioning(spark):
    df = spark.range(2000).select(F.col("id").cast("string").alias("flow_key"), (F.col("id") % 3 == 0).cast("int").alias("binary_label"))
    a = sorted(map(tuple, oversample(df.repartition(7), method="hash").collect()))
    b = sorted(map(tuple, oversample(df.coalesce(1), method="hash").collect()))
    assert a == b


def test_poisson_oversampling_statistics(spark):
    df = spark.range(10_000).select(F.col("id"), F.lit(1).alias("binary_label"))
    out = oversample(df, fraction=1.5, method="poisson", seed=42)
    n, distinct = out.count(), out.select("id").distinct().count()
    assert abs(n - 15_000) < 5 * math.sqrt(15_000)
    # P(k > 0) = 1 - e^-1.5 = 0.777
    assert abs(distinct - 7_769) < 5 * math.sqrt(10_000 * 0.777 * 0.223)


def test_poisson_copies_of_keyed_rows_are_repeatable(spark):
    df = spark.range(20_000).select(F.col("id").cast("string").alias("flow_key"), F.lit(1).alias("binary_label"))
    counts = {r[0]: r[1] for r in oversample(df.repartition(7), seed=3).groupBy("flow_key").count().collect()}
    assert counts == {r[0]: r[1] for r in oversample(df.coalesce(1), seed=3).groupBy("flow_key").count().collect()}
    for k in range(6):
        share = sum(counts.get(str(i), 0) == k for i in range(20_000)) / 20_000
        chance = math.exp(-1.5) * 1.5**k / math.factorial(k)
        assert abs(share - chance) < 5 * math.sqrt(chance / 20_000)


def test_rebalancing_without_attacks_returns_input(spark):
    df = spark.createDataFrame([(1, 0), (2, 0)], "id int, binary_label int")
    assert sorted(map(tuple, oversample(df).collect())) == [(1, 0), (2, 0)]


def test_rebalancing_leaves_normal_rows_untouched(spark):
    df = spark.range(500).select(F.col("id").cast("string").alias("flow_key"), (F.col("id") % 2).cast("int").alias("binary_label"))
    for method in ("hash", "poisson"):
        normal = oversample(df, method=method).where("binary_label = 0")
        assert sorted(r[0] for r in normal.collect()) == sorted(r[0] for r in df.where("binary_label = 0").collect())


def test_repeat_rows_zero_copies_drops_the_row(spark):
    df = spark.createDataFrame([(1, 0), (2, 3)], "id int, k int")
    assert sorted(r.id for r in repeat_rows(df, F.col("k")).collect()) == [2, 2, 2]


def test_constant_feature_gives_null_correlation(spark):
    rows = [tuple(float(i * (j + 1)) if j != 2 else 5.0 for j in range(9)) for i in range(10)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in FEATURE_COLS))
    got = {(r.feature_a, r.feature_b): r.corr for r in reports.feature_correlation(df).collect()}
    assert len(got) == 81
    assert got[("bwd_bytes", "fwd_bytes")] is None and got[("bwd_bytes", "bwd_bytes")] is None
    assert got[("fwd_bytes", "fwd_bytes")] == 1.0
    assert got[("fwd_bytes", "flow_duration")] == pytest.approx(1.0)
    assert got[("fwd_bytes", "total_bytes")] == got[("total_bytes", "fwd_bytes")]


def test_null_profile_threshold(spark):
    # Three files: a column 50% NULL, 51% NULL, and all '' (values, not NULL).
    rows = [("d", "f50", None if i < 50 else "v") for i in range(100)]
    rows += [("d", "f51", None if i < 51 else "v") for i in range(100)]
    rows += [("d", "fblank", "") for _ in range(10)]
    df = spark.createDataFrame(rows, "_dataset string, _source_file string, x string")
    got = {r.source_file: (r.max_null_pct, r.high_null) for r in quality.null_profile(df).collect()}
    assert got == {"f50": (50.0, False), "f51": (51.0, True), "fblank": (0.0, False)}


def test_measure_classes(spark):
    vals = [None, "", " ", "NaN", "nan", "Infinity", "-inf", "12", "-1", "1.2E7", "-", "0x1f", "-0"]
    df = spark.createDataFrame([(v,) for v in vals], "x string")
    r = quality.measure_quality(df, "t", ["x"]).first()
    assert (r.n_null, r.n_blank, r.n_nan, r.n_infinite, r.n_number, r.n_negative, r.n_other) == (1, 2, 2, 2, 4, 1, 2)
    assert r.n_rows == len(vals)


def test_individual_steps_agree_with_clean(spark):
    from flowlake.operators.cleaning import cast_numeric, deduplicate, map_columns, tag_source, trim_label

    raw = unsw_rows(spark, [
        dict(dur="2", sbytes="100", dbytes="-", Spkts="4", Dpkts="6", Label=" 0 ", attack_cat="", _dataset="unsw", _source_file="a", _ingest_ts=1),
        dict(dur="2", sbytes="100", dbytes="-", Spkts="4", Dpkts="6", Label=" 0 ", attack_cat="", _dataset="unsw", _source_file="b", _ingest_ts=2),
    ])
    steps = tag_source(map_columns(trim_label(deduplicate(raw), UNSW), UNSW), UNSW)
    assert steps.count() == 1
    r = steps.first()
    assert (r.Label, r.flow_duration, r.bwd_bytes, r.source_dataset) == ("0", 2.0, 0.0, "UNSW")
    assert cast_numeric(raw, ["dbytes", "sbytes"]).select("dbytes", "sbytes").first() == (0.0, 100.0)


def test_reconcile_counts_missing_dataset(spark):
    from flowlake.sources.lake import reconcile_counts

    expected = spark.createDataFrame([("unsw", 100), ("cic", 50)], "dataset string, expected_rows bigint")
    counts = spark.createDataFrame([("unsw", 104)], "dataset string, actual_rows bigint")
    got = {r.dataset: (r.expected, r.actual, r.ok) for r in reconcile_counts(counts, expected).collect()}
    assert got == {"unsw": (100, 104, True), "cic": (50, 0, False)}


def test_row_digest_keeps_values_apart(spark):
    from flowlake.operators.dedup import row_digest

    rows = [("a,b", "c"), ("a", "b,c"), (None, ""), ("", None), ("", ""), (None, None), ("a,b", "c")]
    df = spark.createDataFrame(rows, "x string, y string")
    digests = [r[0] for r in df.select(row_digest(["x", "y"])).collect()]
    assert len(set(digests)) == 6 and digests[0] == digests[6]
    assert all(len(d) == 32 for d in digests)
