"""Model jobs: train and evaluate classifiers, score the topic stream, anomaly scores, clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlake.operators import ml
from flowlake.operators.balance import hash_copies, repeat_rows
from flowlake.plans.common import FlowTables, unified_materialized
from flowlake.plans.streams import message_source
from flowlake.session import materialize, scratch_path
from flowlake.specs import UNIFIED_COLS, specs_from_table
from flowlake.streaming import flows
from flowlake.streaming.sinks import run_stream


def train_classifier(u: DataFrame, model_path: str) -> dict:
    """Train the binary classifier on hash-rebalanced training rows; evaluate on held-out rows.

    ``u`` is the unified table with the md5 buckets of seeds 42 (oversampling) and 7 (holdout).
    Returns the counts, the AUC, the scored held-out rows and the model, which is saved at ``model_path``
    for scoring jobs.
    """
    split = u.withColumn("_test", ml.is_test_row(bucket=f"bucket_{ml.SPLIT_SEED}"))
    train = repeat_rows(split.where(~F.col("_test")), hash_copies(fraction=1.5, seed=42, bucket="bucket_42"))
    train = materialize(train.select(*ml.FEATURE_COLS, "binary_label"), "classifier_train")
    test = split.where("_test")
    model = ml.classifier_pipeline().fit(train)
    model.write().overwrite().save(model_path)
    scored = ml.attack_score(model.transform(test))
    auc = ml.area_under_roc(scored)
    return {"model": model, "n_train": train.count(), "n_test": test.count(), "auc": auc, "scored": scored}


def train_attack_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the intrusion classifier on the rebalanced features and measure it on held-out flows."""
    u = unified_materialized(FlowTables(spark, tables_dir), seeds=(42, ml.SPLIT_SEED))
    r = train_classifier(u, scratch_path(spark, "attack_classifier"))
    return spark.createDataFrame([(r["n_train"], r["n_test"], r["auc"])], "n_train bigint, n_test bigint, auc double")


def alerts_by_family(scored: DataFrame) -> DataFrame:
    """Flows and alerts (attack score of one half or more) for each source, family and true class."""
    return (
        scored.groupBy("source_dataset", "attack_family", "binary_label")
        .agg(F.count(F.lit(1)).alias("n_test"), F.count_if(F.col("predicted") == 1).alias("n_alerts"))
        .withColumn("alert_pct", F.lit(100.0) * F.col("n_alerts") / F.col("n_test"))
    )


def detection_by_family(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which attacks the trained classifier finds or misses among held-out flows, false alarms included."""
    u = unified_materialized(FlowTables(spark, tables_dir), seeds=(42, ml.SPLIT_SEED))
    return alerts_by_family(train_classifier(u, scratch_path(spark, "attack_classifier"))["scored"])


def score_stream(spark: SparkSession, stream: DataFrame, specs, model_path: str, out_path: str, checkpoint: str) -> str:
    """Append attack scores of every landable message (retries included) to ``out_path``."""
    from pyspark.ml import PipelineModel

    model = PipelineModel.load(model_path)
    rows = flows.cleaned_stream(stream, specs, keep=("topic", "partition", "offset"))
    scored = ml.attack_score(model.transform(rows)).select(
        "topic", "partition", "offset", "attack_score", "predicted", "binary_label"
    )
    run_stream(
        scored.writeStream.format("parquet").outputMode("append").option("path", out_path)
        .option("checkpointLocation", checkpoint)
    )
    return out_path


def stream_score_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the topic stream with the classifier trained on the lake tables (saved, then loaded)."""
    t = FlowTables(spark, tables_dir)
    specs = specs_from_table(t.table("dataset_specs"))
    work = scratch_path(spark, "stream_scores")
    train_classifier(unified_materialized(t, seeds=(42, ml.SPLIT_SEED)), f"{work}/model")
    stream = message_source(tables_dir, spark).read_stream(spark, [s.topic for s in specs])
    path = score_stream(spark, stream, specs, f"{work}/model", f"{work}/scores", f"{work}/checkpoint")
    return spark.read.parquet(path).select("topic", "partition", "offset", "attack_score", "predicted")


def attack_family_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train a family classifier on the nine features; per-family recall and precision on
    held-out flows (rows without a family are left out)."""
    u = unified_materialized(FlowTables(spark, tables_dir), seeds=(ml.SPLIT_SEED,)).where(
        F.col("attack_family").isNotNull()
    )
    split = u.withColumn("_test", ml.is_test_row(bucket=f"bucket_{ml.SPLIT_SEED}"))
    pipeline, index_to_string = ml.family_pipeline()
    model = pipeline.fit(split.where(~F.col("_test")))
    model.write().overwrite().save(scratch_path(spark, "family_classifier"))
    labels = model.stages[0].labels
    back = index_to_string(inputCol="prediction", outputCol="predicted_family", labels=labels)
    predicted = back.transform(model.transform(split.where("_test")))
    return ml.family_report(predicted)


def flow_anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Anomaly score per unified flow against normal traffic of its source; flagged above the
    99th percentile of normal scores."""
    u = unified_materialized(FlowTables(spark, tables_dir))
    profile = ml.normal_profile(u)
    scored = ml.anomaly_scores(u, profile)
    cut = scored.where(F.col("binary_label") == 0).groupBy("source_dataset").agg(
        F.percentile_approx("anomaly_score", 0.99, 10_000).alias("_cut")
    )
    return (
        scored.join(F.broadcast(cut), "source_dataset", "left")
        .withColumn("is_anomaly", F.col("anomaly_score") > F.col("_cut"))
        .select(*ml.FEATURE_COLS, "binary_label", "attack_family", "source_dataset", "anomaly_score", "is_anomaly")
    )


def flow_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every unified flow with its cluster: k-means over standardised log features until assignments settle."""
    u = unified_materialized(FlowTables(spark, tables_dir))
    model = ml.cluster_pipeline().fit(u)
    kmeans = model.stages[-1]
    if kmeans.summary.numIter >= kmeans.getMaxIter():
        raise RuntimeError(f"clusters still change after {kmeans.getMaxIter()} iterations")
    return model.transform(u).select(*UNIFIED_COLS, F.col("cluster").cast("int"))
