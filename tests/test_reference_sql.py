"""Each job with reference SQL equals DuckDB over the same tables (normal and odd data)."""

import pytest

from flowlake.plans import analysis, lake, prepare, quality, reports, streams, training_sets
from tests.helpers import assert_same, duck

CASES = [
    (prepare.clean_unsw, prepare.CLEAN_UNSW_SQL),
    (prepare.clean_cic, prepare.CLEAN_CIC_SQL),
    (prepare.unified_flows, prepare.UNIFIED_FLOWS_SQL),
    (prepare.feature_vectors, prepare.FEATURE_VECTORS_SQL),
    (prepare.dedup_raw_unsw, prepare.DEDUP_RAW_UNSW_SQL),
    (prepare.dedup_raw_cic, prepare.DEDUP_RAW_CIC_SQL),
    (prepare.training_set_hash, prepare.TRAINING_SET_HASH_SQL),
    (reports.stage_counts, reports.STAGE_COUNTS_SQL),
    (reports.class_distribution, reports.CLASS_DISTRIBUTION_SQL),
    (reports.dataset_composition, reports.DATASET_COMPOSITION_SQL),
    (reports.attack_summary, reports.ATTACK_SUMMARY_SQL),
    (reports.family_balance_report, reports.FAMILY_BALANCE_REPORT_SQL),
    (reports.feature_correlation, reports.FEATURE_CORRELATION_SQL),
    (reports.family_feature_stats, reports.FAMILY_FEATURE_STATS_SQL),
    (quality.null_profile, quality.NULL_PROFILE_SQL),
    (quality.duplicate_report, quality.DUPLICATE_REPORT_SQL),
    (quality.measure_quality_report, quality.MEASURE_QUALITY_REPORT_SQL),
    (quality.label_audit, quality.LABEL_AUDIT_SQL),
    (quality.top_talkers, quality.TOP_TALKERS_SQL),
    (quality.host_pair_summary, quality.HOST_PAIR_SUMMARY_SQL),
    (quality.capture_hour_profile, quality.CAPTURE_HOUR_PROFILE_SQL),
    (quality.file_class_mix, quality.FILE_CLASS_MIX_SQL),
    (analysis.label_conflicts, analysis.LABEL_CONFLICTS_SQL),
    (analysis.source_feature_shift, analysis.SOURCE_FEATURE_SHIFT_SQL),
    (training_sets.split_training_set, training_sets.SPLIT_TRAINING_SET_SQL),
    (training_sets.multiclass_training_set, training_sets.MULTICLASS_TRAINING_SET_SQL),
    (lake.message_rejects, lake.MESSAGE_REJECTS_SQL),
    (lake.message_field_coverage, lake.MESSAGE_FIELD_COVERAGE_SQL),
    (lake.validate_lake, lake.VALIDATE_LAKE_SQL),
    (streams.landed_totals, streams.LANDED_TOTALS_SQL),
    (streams.stream_dedup_redelivered, streams.STREAM_DEDUP_REDELIVERED_SQL),
    (streams.stream_attack_windows, streams.STREAM_ATTACK_WINDOWS_SQL),
]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_equals_reference_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    got = job(spark, tables_dir).collect()
    want = duck(tables_dir).execute(sql).fetchall()
    assert_same(got, want)
