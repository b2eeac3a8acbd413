"""The preparation job: raw lake tables -> cleaned snapshots, unified table, training table.

Job functions of ``(spark, tables_dir)`` return one result each; :func:`run_prepare_training_set`
is the whole job over explicit lake and output paths.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlake.operators.balance import oversample
from flowlake.operators.cleaning import clean
from flowlake.operators.dedup import earliest_copies
from flowlake.operators.features import add_features, assemble_features, features_array, unify
from flowlake.operators import reports
from flowlake.plans.common import (
    UNIFIED_CTE,
    UNIFIED_KEY_CTE,
    FlowTables,
    clean_sql,
    copies_sql,
    unified,
    unified_materialized,
    unified_sql,
)
from flowlake.session import materialize, scratch_path
from flowlake.sources.replace import Replacement, replace_table
from flowlake.sources.tables import read_lake
from flowlake.specs import CIC, FEATURE_COLS, UNSW, DatasetSpec

log = logging.getLogger(__name__)

TRAINING_COLS = ("features", "binary_label", "source_dataset", "attack_family")


# ---- cleaning and snapshots ------------------------------------------------------------------

def write_stage(df: DataFrame, path: str) -> DataFrame:
    """Write a snapshot to ``path``, replacing the one before, and return it read back."""
    return replace_table(df, path)


def _clean_snapshot(spark: SparkSession, tables_dir: str, spec: DatasetSpec) -> DataFrame:
    df = clean(FlowTables(spark, tables_dir).raw(spec), spec)
    return write_stage(df, scratch_path(spark, f"clean_{spec.name}"))


def clean_unsw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned unsw rows in the canonical schema, written as a snapshot."""
    return _clean_snapshot(spark, tables_dir, UNSW)


def clean_cic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned cic rows in the canonical schema (durations in seconds), written as a snapshot."""
    return _clean_snapshot(spark, tables_dir, CIC)


CLEAN_UNSW_SQL = clean_sql(UNSW, "unsw_flows")
CLEAN_CIC_SQL = clean_sql(CIC, "cic_flows")


def _dedup_snapshot(spark: SparkSession, tables_dir: str, spec: DatasetSpec) -> DataFrame:
    df = earliest_copies(FlowTables(spark, tables_dir).raw(spec))
    return write_stage(df, scratch_path(spark, f"dedup_raw_{spec.name}"))


def dedup_raw_unsw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The unsw lake with one row per distinct payload: its earliest sent copy and lineage."""
    return _dedup_snapshot(spark, tables_dir, UNSW)


def dedup_raw_cic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cic lake with one row per distinct payload: its earliest sent copy and lineage."""
    return _dedup_snapshot(spark, tables_dir, CIC)


def _earliest_copy_sql(spec: DatasetSpec, table: str) -> str:
    cols = ", ".join(f'"{c}"' for c in spec.columns)
    return f"""SELECT {cols}, _dataset, _source_file, _ingest_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY {cols} ORDER BY _ingest_ts, _source_file) AS rn
  FROM {table}) WHERE rn = 1"""


DEDUP_RAW_UNSW_SQL = _earliest_copy_sql(UNSW, "unsw_flows")
DEDUP_RAW_CIC_SQL = _earliest_copy_sql(CIC, "cic_flows")


# ---- unified table and ML tables -------------------------------------------------------------

def unified_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both cleaned datasets with the four derived features, materialised once."""
    return unified_materialized(FlowTables(spark, tables_dir))


UNIFIED_FLOWS_SQL = unified_sql()


def feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One nine-feature vector with labels per unified flow, before oversampling."""
    u = unified(FlowTables(spark, tables_dir))
    return features_array(u).select(*TRAINING_COLS)


FEATURE_VECTORS_SQL = (
    UNIFIED_CTE
    + "SELECT [" + ", ".join(FEATURE_COLS) + "] AS features, binary_label, source_dataset, attack_family FROM unified"
)


def hash_balanced(u: DataFrame, seed: int = 42, fraction: float = 1.5) -> DataFrame:
    """Unified rows (with ``bucket_<seed>``) oversampled by the deterministic hash rule."""
    bucket = f"bucket_{seed}"
    return oversample(u, fraction=fraction, method="hash", seed=seed, bucket=bucket).drop(bucket)


def training_table(balanced: DataFrame) -> DataFrame:
    """Balanced unified rows -> ``features`` ML vector, ``binary_label, source_dataset, attack_family``."""
    return assemble_features(balanced).select(*TRAINING_COLS)


def write_training_set(df: DataFrame, path: str) -> DataFrame:
    """Write the training table to ``path``, replacing the one before; return it read back."""
    return replace_table(df, path)


def verify_output(spark: SparkSession, path: str) -> DataFrame:
    """Read a written training table back: one row per stored column with the row count."""
    from pyspark.ml.linalg import VectorUDT

    df = spark.read.parquet(path)
    n = df.count()
    rows = []
    for i, f in enumerate(df.schema.fields, start=1):
        if isinstance(f.dataType, VectorUDT):
            t = "vector"
        else:
            t = f.dataType.simpleString()
        rows.append((i, f.name, t, n))
    return spark.createDataFrame(rows, "position int, column_name string, data_type string, n_rows bigint")


def _written_hash_training_set(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, str]:
    # The unified rows are read once and the hash rule is deterministic, so they stream straight
    # into the training write without being materialised first.
    u = unified(FlowTables(spark, tables_dir), seeds=(42,))
    path = scratch_path(spark, "training_set_hash")
    written = write_training_set(training_table(hash_balanced(u)), path)
    return written, path


def training_set_hash(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training table with attacks repeated by the seeded hash rule, written and read back."""
    from pyspark.ml.functions import vector_to_array

    written, path = _written_hash_training_set(spark, tables_dir)
    check = verify_output(spark, path).collect()
    if [r["column_name"] for r in check] != list(TRAINING_COLS):
        raise RuntimeError(f"training table at {path} has unexpected columns {check}")
    return written.select(vector_to_array("features").alias("features"), *TRAINING_COLS[1:])


TRAINING_SET_HASH_SQL = (
    UNIFIED_KEY_CTE
    + "SELECT [" + ", ".join(FEATURE_COLS) + "] AS features, binary_label, source_dataset, attack_family\n"
    + f"FROM unified, range({copies_sql()}) AS r(i)"
)


def verify_training_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schema and row count of the written hash-balanced training table, read back."""
    _, path = _written_hash_training_set(spark, tables_dir)
    return verify_output(spark, path)


def prepare_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The preparation job over the given tables: Poisson-oversampled training rows."""
    from pyspark.ml.functions import vector_to_array

    result = run_prepare_training_set(
        spark,
        unsw_path=f"{tables_dir.rstrip('/')}/unsw_flows.parquet",
        cic_path=f"{tables_dir.rstrip('/')}/cic_flows.parquet",
        out_path=scratch_path(spark, "training_set"),
        stage_dir=scratch_path(spark, "stages"),
        reports_dir=scratch_path(spark, "reports"),
    )
    t = result["training_set"]
    return t.select(vector_to_array("features").alias("features"), *TRAINING_COLS[1:])


def run_prepare_training_set(
    spark: SparkSession,
    unsw_path: str,
    cic_path: str,
    out_path: str,
    stage_dir: str,
    fraction: float = 1.5,
    method: str = "poisson",
    seed: int = 42,
    specs: tuple[DatasetSpec, DatasetSpec] = (UNSW, CIC),
    reports_dir: str | None = None,
) -> dict[str, DataFrame]:
    """Whole preparation job (batch entry point).

    1. Read both raw lake folders (schemas merged across files).
    2. Clean each dataset and write its snapshot (``clean_<dataset>`` in ``stage_dir``).
    3. Add features, union, and materialise the unified table once.
    4. Oversample attacks (``method`` "poisson" or "hash"), pack the feature vector.
    5. Write the training table (``out_path``), read it back and check count and schema.
    6. Report stage counts, class distribution before and after, dataset composition and
       feature correlation: written under ``reports_dir`` when given (small tables), logged,
       and returned with the written training set.
    7. Put all of these in place, together. They replace the results of a run before on the same
       paths, which are kept aside; a run that fails leaves the old results as they are.

    The counts behind the reports are ``observe`` metrics of the writes in steps 2-5, so they
    cost no extra pass over the data; the correlation's first pass rides on the training write
    and only its second pass reads the training table again.
    """
    from pyspark.sql import Observation

    if {p.rstrip("/") for p in (unsw_path, cic_path)} & {out_path.rstrip("/"), *(f"{stage_dir}/clean_{s.name}" for s in specs)}:
        raise ValueError("the results would replace the raw lake")
    new = Replacement(spark)
    raws = {s.name: read_lake(spark, p) for s, p in zip(specs, (unsw_path, cic_path))}
    bucket = f"bucket_{seed}"
    stages, raw_obs = [], {}
    for s in specs:
        raw_obs[s.name] = Observation(f"raw_{s.name}")
        observed = raws[s.name].observe(raw_obs[s.name], F.count(F.lit(1)).alias("n_rows"))
        cleaned_rows = clean(observed, s, seeds=(seed,))
        snap = new.write(cleaned_rows, f"{stage_dir}/clean_{s.name}")
        stages.append(add_features(snap))
    unified_obs = Observation("unified")
    class_counts = [F.count_if(F.col("binary_label") == k).alias(f"class_{k}") for k in (0, 1)]
    source_counts = [F.count_if(F.col("source_dataset") == s.source_dataset).alias(f"source_{i}")
                     for i, s in enumerate(specs)]
    u = new.write(
        unify(stages, keep=(bucket,)).observe(
            unified_obs, F.count(F.lit(1)).alias("n_rows"), *class_counts, *source_counts
        ),
        f"{stage_dir}/unified",
    )
    balanced = oversample(u, fraction=fraction, method=method, seed=seed, bucket=bucket).drop(bucket)
    balanced_obs = Observation("balanced")
    balanced = balanced.observe(balanced_obs, *class_counts, *reports.moment_exprs(FEATURE_COLS))
    written = new.write(training_table(balanced), out_path)
    n_written = written.count()

    m_raw = {name: o.get["n_rows"] for name, o in raw_obs.items()}
    m_u, m_b = unified_obs.get, balanced_obs.get
    stage_rows = [(f"raw_{s.name}", m_raw[s.name]) for s in specs] + [("unified", m_u["n_rows"])]
    classes = lambda m: [(k, n, m[f"class_{k}"]) for k, n in ((0, "Normal"), (1, "Attack")) if m[f"class_{k}"]]
    sources = [(s.source_dataset, m_u[f"source_{i}"]) for i, s in enumerate(specs) if m_u[f"source_{i}"]]
    composition = spark.createDataFrame(sources, "source_dataset string, n_rows bigint").withColumn(
        "pct", F.round(F.lit(100.0) * F.col("n_rows") / F.lit(max(m_u["n_rows"], 1)), 1)
    )
    out = {
        "stage_counts": spark.createDataFrame(stage_rows, "stage string, n_rows bigint"),
        "class_distribution": spark.createDataFrame(classes(m_u), "binary_label int, label string, n_rows bigint"),
        "class_distribution_balanced": spark.createDataFrame(
            classes(m_b), "binary_label int, label string, n_rows bigint"
        ),
        "dataset_composition": composition,
    }
    correlation = lambda training: reports.correlation_from_moments(_unpacked(training), m_b, FEATURE_COLS)
    if n_written != sum(m_b[f"class_{k}"] for k in (0, 1)):
        raise RuntimeError(f"training table at {out_path} holds {n_written} rows, expected {m_b}")
    for stage, n in stage_rows:
        log.info("%s: %d rows", stage, n)
    log.info("training table %s: %d rows", out_path, n_written)
    if reports_dir:
        out["feature_correlation"] = correlation(written)
        for name, report in out.items():
            new.write(report.coalesce(1), f"{reports_dir}/{name}")
    new.publish()
    written = spark.read.parquet(out_path)
    if reports_dir:
        out = {name: spark.read.parquet(f"{reports_dir}/{name}") for name in out}
    else:
        out["feature_correlation"] = correlation(written)
    return out | {"verify": verify_output(spark, out_path), "training_set": written}


def _unpacked(training: DataFrame) -> DataFrame:
    from pyspark.ml.functions import vector_to_array

    arr = vector_to_array("features")
    return training.select(*[arr[i].alias(c) for i, c in enumerate(FEATURE_COLS)], *TRAINING_COLS[1:])
