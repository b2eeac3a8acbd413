"""Physical plans: no Python evaluation in the data jobs, pruned scans, one dedup shuffle."""

import pytest

from flowlake.plans import lake, prepare, quality, reports


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [prepare.unified_flows, prepare.feature_vectors, reports.attack_summary, reports.feature_correlation,
     quality.top_talkers, quality.duplicate_report, lake.message_field_coverage],
    ids=lambda j: j.__name__,
)
def test_no_python_evaluation(spark, tiny, job):
    plan = plan_of(job(spark, tiny))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_report_scan_reads_only_needed_columns(spark, tiny):
    df = lake.validate_lake(spark, tiny)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "modification_time" not in plan


def test_top_talkers_limits_before_the_shuffle(spark, tiny):
    plan = plan_of(quality.top_talkers(spark, tiny))
    assert "WindowGroupLimit" in plan


def test_cleaning_has_one_dedup_shuffle_per_dataset(spark, tiny):
    df = reports.attack_summary(spark, tiny)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    # one payload dedup exchange per dataset plus the summary's own exchange
    assert final.count("Exchange hashpartitioning") == 3
    # every exchange is fed by a partial aggregate, so copies combine before the shuffle
    lines = final.splitlines()
    for i, line in enumerate(lines):
        if "Exchange hashpartitioning" in line:
            below = lines[i + 1]
            assert "HashAggregate" in below and ("partial_" in below or "functions=[]" in below)


def test_dedup_shuffle_carries_only_needed_columns(spark, tiny):
    df = reports.attack_summary(spark, tiny)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    exchanges = [line for line in final.splitlines() if "Exchange hashpartitioning" in line]
    assert exchanges
    # columns the cleaning never reads stay out of every shuffle
    for unused in ("smeansz", "Stime", "flow_iat_mean", "init_win_bytes_forward"):
        assert all(unused not in line for line in exchanges)
