"""Reports whose result is approximate or random, checked against exact values with their
allowed error; training outputs read back from storage."""

import math

from flowlake.plans import lake, prepare, reports, quality
from flowlake.specs import FEATURE_COLS
from tests.helpers import duck

UNIFIED = "WITH unified AS (" + prepare.UNIFIED_FLOWS_SQL + ")\n"


def test_approx_distinct_sources_within_tolerance(spark, sf001):
    exact = {
        (r[0], r[1]): r[2]
        for r in duck(sf001).execute(
            quality.FLOWS_CTE.replace("WITH flows AS", "WITH f AS")
            + "SELECT dataset, attack_family, count(DISTINCT source_ip) FROM f GROUP BY ALL"
        ).fetchall()
    }
    got = {(r.dataset, r.attack_family): r.n_sources for r in quality.approx_distinct_sources(spark, sf001).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        tol = 2 if n < 40 else 0.05 * n
        assert abs(got[k] - n) <= tol, (k, got[k], n)


def test_feature_quantiles_rank_error(spark, sf001):
    con = duck(sf001)
    quality_rows = reports.feature_quantiles(spark, sf001).collect()
    assert len(quality_rows) == 36
    n = con.execute(UNIFIED + "SELECT count(*) FROM unified").fetchone()[0]
    for r in quality_rows:
        lo, hi = con.execute(
            UNIFIED + f"SELECT count(*) FILTER (WHERE {r.feature} < ?), count(*) FILTER (WHERE {r.feature} <= ?) FROM unified",
            [r.value, r.value],
        ).fetchone()
        target = math.ceil(r.q * n)
        # ranks lo+1 .. hi hold this value; one of them must lie within 1% of N of the target
        assert lo + 1 - 0.01 * n <= target <= hi + 0.01 * n, (r, lo, hi, target)


def test_class_distribution_balanced_bounds(spark, sf001):
    before = {r.binary_label: r.n_rows for r in reports.class_distribution(spark, sf001).collect()}
    after = {r.binary_label: (r.label, r.n_rows) for r in reports.class_distribution_balanced(spark, sf001).collect()}
    a = before[1]
    assert after[0] == ("Normal", before[0])
    assert after[1][0] == "Attack"
    assert abs(after[1][1] - 1.5 * a) <= 5 * math.sqrt(1.5 * a)


def test_prepare_training_set_rows(spark, sf001):
    out = prepare.prepare_training_set(spark, sf001)
    unified = prepare.unified_flows(spark, sf001)
    normal_in = sorted(tuple(r) for r in unified.where("binary_label = 0").select(*FEATURE_COLS).collect())
    normal_out = sorted(tuple(r.features) for r in out.where("binary_label = 0").collect())
    assert normal_in == normal_out
    attack_in = {tuple(r) for r in unified.where("binary_label = 1").select(*FEATURE_COLS).collect()}
    attack_out = [tuple(r.features) for r in out.where("binary_label = 1").collect()]
    a = unified.where("binary_label = 1").count()
    assert abs(len(attack_out) - 1.5 * a) <= 5 * math.sqrt(1.5 * a)
    assert set(attack_out) <= attack_in
    assert out.columns == ["features", "binary_label", "source_dataset", "attack_family"]


def test_written_training_table_reads_back(spark, sf001):
    got = [tuple(r) for r in prepare.verify_training_output(spark, sf001).collect()]
    n = prepare.training_set_hash(spark, sf001).count()
    assert got == [
        (1, "features", "vector", n), (2, "binary_label", "int", n),
        (3, "source_dataset", "string", n), (4, "attack_family", "string", n),
    ]


def test_bounded_sample_is_a_sub_multiset(spark, tiny):
    sample = [tuple(r) for r in reports.bounded_sample(spark, tiny).collect()]
    full = [tuple(r.features) for r in prepare.training_set_hash(spark, tiny).collect()]
    assert len(sample) == min(10_000, len(full))
    counts = {}
    for r in full:
        counts[r] = counts.get(r, 0) + 1
    for r in sample:
        counts[r] -= 1
        assert counts[r] >= 0


def test_correlation_sample_shape(spark, tiny):
    rows = reports.feature_correlation_sample(spark, tiny).collect()
    assert len(rows) == 81
    assert all(r.corr is None or -1.0 - 1e-9 <= r.corr <= 1.0 + 1e-9 for r in rows)


def test_validate_counts_missing_dataset_as_zero(spark):
    files = spark.createDataFrame(
        [("/lake/a/part-1.parquet", 10), ("/lake/a/.part-1.parquet.crc", 1), ("/lake/a/x.PARQUET", 5),
         ("/lake/a/sub/part-2.parquet", 7), ("/lake/a_old/part-3.parquet", 100)],
        "path string, length bigint",
    )
    specs = spark.createDataFrame(
        [("a", "/lake/a", 100), ("b", "/lake/b", 50)], "dataset string, lake_path string, expected_rows bigint"
    )
    counts = spark.createDataFrame([("a", 96)], "dataset string, actual_rows bigint")
    got = {r.dataset: tuple(r)[1:] for r in lake.validate_files(files, specs, counts).collect()}
    assert got == {"a": (2, 23, 100, 96, True), "b": (0, 0, 50, 0, False)}


def test_preparation_reports_equal_the_separate_jobs(spark, sf001, workdir):
    from flowlake.plans.prepare import run_prepare_training_set
    from tests.helpers import rows_of

    out = run_prepare_training_set(
        spark, f"{sf001}/unsw_flows.parquet", f"{sf001}/cic_flows.parquet", f"{workdir}/training",
        f"{workdir}/stages", method="hash", reports_dir=f"{workdir}/reports",
    )
    assert rows_of(out["stage_counts"].collect()) == rows_of(reports.stage_counts(spark, sf001).collect())
    assert rows_of(out["class_distribution"].collect()) == rows_of(reports.class_distribution(spark, sf001).collect())
    assert rows_of(out["dataset_composition"].collect()) == rows_of(reports.dataset_composition(spark, sf001).collect())
    assert rows_of(out["feature_correlation"].collect()) == rows_of(reports.feature_correlation(spark, sf001).collect())
    hashed = prepare.training_set_hash(spark, sf001)
    balanced = {r.binary_label: r.n_rows for r in out["class_distribution_balanced"].collect()}
    assert balanced == {r[0]: r[1] for r in hashed.groupBy("binary_label").count().collect()}
