"""Training tables for particular uses: splits without leaks, and one set of attack classes for both sources."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlake.functions import hash_bucket
from flowlake.operators.balance import hash_copies, repeat_rows
from flowlake.operators.features import assemble_features
from flowlake.plans.common import UNIFIED_CTE, UNIFIED_KEY_CTE, FlowTables, copies_sql, hash_bucket_sql, unified
from flowlake.session import materialize, scratch_path
from flowlake.specs import FEATURE_COLS

SPLITS = ("train", "validation", "test")


def with_split(rows: DataFrame, seed: int = 7) -> DataFrame:
    """Add ``split``: a tenth of all flows each for validation and test, the rest for training.

    Rows equal in all features share a split, so that no model is tested on what it has learned. The smallest
    flow key of such a group decides. A group may hold much of the table: its smallest key comes from a combined
    aggregate, and Spark splits the group in the join.
    """
    same = [F.col(c) + F.lit(0.0) for c in FEATURE_COLS]  # turns -0 into 0
    rows = rows.withColumn("_group", F.xxhash64(*same)).withColumn("_same", F.array(*same))
    keys = rows.groupBy("_group", "_same").agg(F.min("flow_key").alias("_least"))
    g = hash_bucket(seed, "_least") % 10
    split = F.when(g == 0, "test").when(g == 1, "validation").otherwise("train")
    return rows.join(keys.select("_group", "_same", split.alias("split")), ["_group", "_same"]).drop("_group", "_same")


def split_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training, validation and test sets, each written as a table with an ML vector; attacks repeat in training only."""
    rows = with_split(materialize(unified(FlowTables(spark, tables_dir), keep_key=True), "keyed_flows"))
    copies = F.when(F.col("split") == "train", hash_copies()).otherwise(F.lit(1))
    columns = ("features", "binary_label", "source_dataset", "attack_family", "split")
    table = assemble_features(repeat_rows(rows, copies)).select(*columns)
    path = scratch_path(spark, "training_splits")
    table.write.partitionBy("split").parquet(path)  # a folder for each split is a table of its own
    return spark.read.parquet(path).select(vector_to_array("features").alias("features"), *columns[1:])


SPLIT_TRAINING_SET_SQL = (
    UNIFIED_KEY_CTE
    + f""", leaders AS (SELECT *, min(flow_key) OVER (PARTITION BY {', '.join(f'{c} + 0.0' for c in FEATURE_COLS)}) AS least FROM unified),
splits AS (SELECT *, CASE {hash_bucket_sql(7, 'least')} % 10 WHEN 0 THEN 'test' WHEN 1 THEN 'validation' ELSE 'train' END AS split FROM leaders)
SELECT [{', '.join(FEATURE_COLS)}] AS features, binary_label, source_dataset, attack_family, split
FROM splits, range(CASE WHEN split = 'train' THEN {copies_sql()} ELSE 1 END) AS r(i)"""
)


def attack_class(family: str = "attack_family", label: str = "binary_label") -> Column:
    """One name for the attacks that both sources know under different ones."""
    f = F.translate(family, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return (
        F.when(F.col(label) == 0, "normal")
        .when(f.isNull() | f.isin("", "normal"), "unknown")
        .when(f.startswith("dos") | f.startswith("ddos"), "dos")
        .when(f.isin("reconnaissance", "portscan"), "scan")
        .when(f == "backdoors", "backdoor")
        .when(f.endswith("-patator"), "brute force")
        .when(f.startswith("web attack"), "web attack")
        .otherwise(f)
    )


def multiclass_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every unified flow with its attack class, and weights that give all classes the same total; written with an ML
    vector."""
    rows = materialize(unified(FlowTables(spark, tables_dir)).withColumn("attack_class", attack_class()), "classified_flows")
    sizes = rows.groupBy("attack_class").agg(F.count("*").alias("n"))
    every = Window.partitionBy()  # over one row for each class
    weight = F.sum("n").over(every) / (F.count("*").over(every) * F.col("n"))
    sizes = materialize(sizes.select("attack_class", weight.alias("class_weight")), "class_weights")
    columns = ("features", "attack_class", "class_weight", "source_dataset", "attack_family")
    table = assemble_features(rows.join(sizes, "attack_class")).select(*columns)
    table = materialize(table, "multiclass_training_set")
    return table.select(vector_to_array("features").alias("features"), *columns[1:])


MULTICLASS_TRAINING_SET_SQL = (
    UNIFIED_CTE
    + f""", named AS (SELECT *, translate(attack_family, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS f FROM unified),
classes AS (SELECT *, CASE WHEN binary_label = 0 THEN 'normal' WHEN f IS NULL OR f IN ('', 'normal') THEN 'unknown'
  WHEN f LIKE 'dos%' OR f LIKE 'ddos%' THEN 'dos' WHEN f IN ('reconnaissance', 'portscan') THEN 'scan'
  WHEN f = 'backdoors' THEN 'backdoor' WHEN f LIKE '%-patator' THEN 'brute force'
  WHEN f LIKE 'web attack%' THEN 'web attack' ELSE f END AS attack_class FROM named),
sizes AS (SELECT attack_class, count(*) AS n FROM classes GROUP BY attack_class),
totals AS (SELECT sum(n) AS n_all, count(*) AS n_classes FROM sizes)
SELECT [{', '.join(FEATURE_COLS)}] AS features, attack_class, n_all / (n_classes * n)::DOUBLE AS class_weight, source_dataset, attack_family
FROM classes JOIN sizes USING (attack_class), totals"""
)
