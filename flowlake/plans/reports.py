"""Summary reports of the preparation job, each as a job over the lake tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowlake.operators import reports
from flowlake.operators.balance import bounded_sample as take_rows
from flowlake.operators.balance import hash_copies, oversample, repeat_rows
from flowlake.plans.common import UNIFIED_CTE, UNIFIED_KEY_CTE, FlowTables, copies_sql, unified
from flowlake.session import materialize
from flowlake.specs import FEATURE_COLS


def stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of each raw lake table (copies included) and of the unified table."""
    t = FlowTables(spark, tables_dir)
    return reports.stage_counts([("raw_unsw", t.unsw), ("raw_cic", t.cic), ("unified", unified(t))])


STAGE_COUNTS_SQL = (
    UNIFIED_CTE
    + """SELECT 'raw_unsw' AS stage, count(*)::BIGINT AS n_rows FROM unsw_flows
UNION ALL SELECT 'raw_cic', count(*)::BIGINT FROM cic_flows
UNION ALL SELECT 'unified', count(*)::BIGINT FROM unified"""
)


def class_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normal and attack flows of the unified table, before oversampling."""
    return reports.class_distribution(unified(FlowTables(spark, tables_dir)))


CLASS_DISTRIBUTION_SQL = (
    UNIFIED_CTE
    + """SELECT binary_label, CASE binary_label WHEN 0 THEN 'Normal' WHEN 1 THEN 'Attack' END AS label,
  count(*)::BIGINT AS n_rows FROM unified GROUP BY binary_label"""
)


def class_distribution_balanced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normal and attack flows after Poisson oversampling of attacks (mean 1.5, seed 42)."""
    u = unified(FlowTables(spark, tables_dir), seeds=(42,))
    return reports.class_distribution(oversample(u, fraction=1.5, method="poisson", seed=42, bucket="bucket_42"))


def dataset_composition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and percentage share of each source dataset in the unified table."""
    return reports.dataset_composition(unified(FlowTables(spark, tables_dir)))


DATASET_COMPOSITION_SQL = (
    UNIFIED_CTE
    + """SELECT source_dataset, count(*)::BIGINT AS n_rows,
  round(100.0 * count(*) / sum(count(*)) OVER (), 1) AS pct
FROM unified GROUP BY source_dataset"""
)


def attack_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flows, bytes carried and mean byte rate per source dataset and attack family."""
    return reports.attack_summary(unified(FlowTables(spark, tables_dir)))


ATTACK_SUMMARY_SQL = (
    UNIFIED_CTE
    + """SELECT source_dataset, attack_family, binary_label, count(*)::BIGINT AS n_flows,
  sum(total_bytes)::BIGINT AS total_bytes, avg(flow_bytes_per_sec) AS avg_bytes_per_sec
FROM unified GROUP BY source_dataset, attack_family, binary_label"""
)


def family_balance_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flows per source, family and class before and after hash oversampling of attacks."""
    u = unified(FlowTables(spark, tables_dir), seeds=(42,))
    return reports.family_balance(u, hash_copies(fraction=1.5, seed=42, bucket="bucket_42"))


FAMILY_BALANCE_REPORT_SQL = (
    UNIFIED_KEY_CTE
    + f"""SELECT source_dataset, attack_family, binary_label, count(*)::BIGINT AS n_before,
  sum({copies_sql()})::BIGINT AS n_after,
  100.0 * sum({copies_sql()}) / sum(sum({copies_sql()})) OVER () AS pct_after
FROM unified GROUP BY source_dataset, attack_family, binary_label"""
)


def _hash_balanced_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    u = unified(FlowTables(spark, tables_dir), seeds=(42,))
    return repeat_rows(u, hash_copies(fraction=1.5, seed=42, bucket="bucket_42")).drop("bucket_42")


def feature_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson matrix of the nine features over the whole hash-balanced training table.

    Each unified row is weighted by its number of copies in the training table.
    """
    u = materialize(unified(FlowTables(spark, tables_dir), seeds=(42,)), "unified_flows")
    return reports.feature_correlation(u, weight=hash_copies(fraction=1.5, seed=42, bucket="bucket_42"))


def _corr_sql() -> str:
    sds = ", ".join(f"stddev_pop({c}) AS sd_{c}" for c in FEATURE_COLS)
    covs = ", ".join(
        f"covar_pop({a}, {b}) AS cv_{a}__{b}" for a in FEATURE_COLS for b in FEATURE_COLS
    )
    pairs = []
    for a in FEATURE_COLS:
        for b in FEATURE_COLS:
            corr = (
                f"CASE WHEN sd_{a} > 0 THEN 1.0 END" if a == b
                else f"CASE WHEN sd_{a} > 0 AND sd_{b} > 0 THEN cv_{a}__{b} / (sd_{a} * sd_{b}) END"
            )
            pairs.append(f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, ({corr})::DOUBLE AS corr FROM m")
    return (
        UNIFIED_KEY_CTE
        + f", balanced AS (SELECT u.* FROM unified u, range({copies_sql()}) AS r(i)),\n"
        + f"m AS (SELECT {sds}, {covs} FROM balanced)\n"
        + "\nUNION ALL ".join(pairs)
    )


FEATURE_CORRELATION_SQL = _corr_sql()


def feature_correlation_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlation over the first 10,000 rows of the Poisson-oversampled table.

    This is how a quick heat map is usually drawn; because the oversampled table lists normal
    rows first, the sample can miss attacks entirely. ``feature_correlation`` uses every row.
    """
    u = materialize(unified(FlowTables(spark, tables_dir)), "unified_flows")
    balanced = oversample(u, fraction=1.5, method="poisson", seed=42)
    sample = materialize(take_rows(balanced, list(FEATURE_COLS), 10_000), "correlation_sample")
    return reports.feature_correlation(sample)


def bounded_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Any 10,000 rows of the nine features of the hash-balanced training table."""
    return take_rows(_hash_balanced_features(spark, tables_dir), list(FEATURE_COLS), 10_000)


def family_feature_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample stddev, min and max per source, attack family and feature."""
    return reports.family_feature_stats(unified(FlowTables(spark, tables_dir)))


def _family_stats_sql() -> str:
    parts = []
    for c in FEATURE_COLS:
        parts.append(
            f"SELECT source_dataset, attack_family, '{c}' AS feature, count(*)::BIGINT AS n_rows, "
            f"avg({c}) AS mean, stddev_samp({c}) AS stddev, min({c}) AS min, max({c}) AS max "
            "FROM unified GROUP BY source_dataset, attack_family"
        )
    return UNIFIED_CTE + "\nUNION ALL ".join(parts)


FAMILY_FEATURE_STATS_SQL = _family_stats_sql()


def feature_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles and 99th percentile of each feature over the unified table."""
    return reports.feature_quantiles(unified(FlowTables(spark, tables_dir)))
