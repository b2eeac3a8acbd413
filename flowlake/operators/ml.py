"""Models over the nine flow features, trained and applied with Spark ML (distributed).

* a binary attack classifier (gradient-boosted trees) with a hash-based holdout;
* a multi-class attack-family classifier (random forest);
* an anomaly score learned from normal traffic only (per-source standardised log features);
* k-means clusters of flows, iterated until the centres settle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlake.functions import hash_bucket
from flowlake.specs import FEATURE_COLS

SPLIT_SEED = 7
TEST_BUCKETS = 5


def is_test_row(
    key: str | Column = "flow_key", seed: int = SPLIT_SEED, buckets: int = TEST_BUCKETS, bucket: str | None = None
) -> Column:
    """Holdout membership from the flow key's md5 bucket: stable across runs and partitionings.
    ``bucket`` names a column already holding that bucket."""
    b = F.col(bucket) if bucket is not None else hash_bucket(seed, key)
    return F.pmod(b, F.lit(buckets)) == 0


def signed_log(c: str | Column) -> Column:
    """sign(x) * ln(1 + |x|): tames the heavy tails of byte counts and rates."""
    x = F.col(c) if isinstance(c, str) else c
    return F.signum(x) * F.log1p(F.abs(x))


def classifier_pipeline(label: str = "binary_label", seed: int = 42, max_iter: int = 40, max_depth: int = 5):
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.feature import VectorAssembler

    assembler = VectorAssembler(inputCols=list(FEATURE_COLS), outputCol="features", handleInvalid="error")
    gbt = GBTClassifier(
        featuresCol="features", labelCol=label, maxIter=max_iter, maxDepth=max_depth, seed=seed, maxBins=64
    )
    return Pipeline(stages=[assembler, gbt])


def attack_score(scored: DataFrame) -> DataFrame:
    """Scored rows -> ``attack_score`` (probability of class 1) and ``predicted``."""
    from pyspark.ml.functions import vector_to_array

    p = vector_to_array("probability")[1]
    return scored.withColumn("attack_score", p).withColumn(
        "predicted", F.when(F.col("attack_score") >= 0.5, 1).otherwise(0).cast("int")
    )


def area_under_roc(scored: DataFrame, score: str = "attack_score", label: str = "binary_label") -> float:
    """Area under the ROC curve; tied scores form one step, so ties count one half."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    ev = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label, metricName="areaUnderROC", numBins=0)
    return float(ev.evaluate(scored.select(F.col(score).cast("double"), F.col(label).cast("double"))))


def family_pipeline(seed: int = 42, num_trees: int = 30, max_depth: int = 8):
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler

    indexer = StringIndexer(inputCol="attack_family", outputCol="family_index", handleInvalid="keep")
    assembler = VectorAssembler(inputCols=list(FEATURE_COLS), outputCol="features", handleInvalid="error")
    forest = RandomForestClassifier(
        featuresCol="features", labelCol="family_index", numTrees=num_trees, maxDepth=max_depth, seed=seed,
        maxBins=32, subsamplingRate=0.5,
    )
    return Pipeline(stages=[indexer, assembler, forest]), IndexToString


def family_report(predicted: DataFrame) -> DataFrame:
    """Per true family on held-out rows: rows, rows predicted as it, correct ones, recall, precision."""
    truth = predicted.groupBy("attack_family").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_test"),
        F.count_if(F.col("attack_family") == F.col("predicted_family")).cast("bigint").alias("n_correct"),
    )
    pred = predicted.groupBy(F.col("predicted_family").alias("attack_family")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_predicted")
    )
    return (
        truth.join(pred, "attack_family", "full_outer")
        .fillna(0, ["n_test", "n_correct", "n_predicted"])
        .withColumn("recall", F.when(F.col("n_test") > 0, F.col("n_correct") / F.col("n_test")))
        .withColumn("precision", F.when(F.col("n_predicted") > 0, F.col("n_correct") / F.col("n_predicted")))
        .select("attack_family", "n_test", "n_predicted", "n_correct", "recall", "precision")
    )


def normal_profile(flows: DataFrame, by: Sequence[str] = ("source_dataset",)) -> DataFrame:
    """Mean and standard deviation of each log feature over normal rows, per group (small)."""
    normal = flows.where(F.col("binary_label") == 0)
    aggs = []
    for c in FEATURE_COLS:
        aggs += [F.avg(signed_log(c)).alias(f"mu__{c}"), F.stddev_pop(signed_log(c)).alias(f"sd__{c}")]
    return normal.groupBy(*by).agg(*aggs)


def anomaly_scores(flows: DataFrame, profile: DataFrame, by: Sequence[str] = ("source_dataset",)) -> DataFrame:
    """Root mean square z-score of the log features against the normal-traffic profile.

    The profile has one row per group (a few sources), so the join broadcasts a bounded table.
    Features that are constant in normal traffic use a unit scale.
    """
    j = flows.join(F.broadcast(profile), list(by), "left")
    zs = []
    for c in FEATURE_COLS:
        sd = F.when(F.col(f"sd__{c}") > 0, F.col(f"sd__{c}")).otherwise(F.lit(1.0))
        zs.append(F.pow((signed_log(c) - F.coalesce(F.col(f"mu__{c}"), F.lit(0.0))) / sd, 2))
    score = F.sqrt(sum(zs[1:], zs[0]) / F.lit(float(len(zs))))
    drop = [c for c in profile.columns if c not in by]
    return j.withColumn("anomaly_score", score).drop(*drop)


def cluster_pipeline(k: int = 8, seed: int = 42, max_iter: int = 1000, tol: float = 1e-6):
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import SQLTransformer, StandardScaler, VectorAssembler

    logs = ", ".join(f"signum({c}) * ln(1 + abs({c})) AS log_{c}" for c in FEATURE_COLS)
    to_log = SQLTransformer(statement=f"SELECT *, {logs} FROM __THIS__")
    assembler = VectorAssembler(inputCols=[f"log_{c}" for c in FEATURE_COLS], outputCol="log_features")
    scaler = StandardScaler(inputCol="log_features", outputCol="features", withMean=True, withStd=True)
    kmeans = KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed, maxIter=max_iter, tol=tol)
    return Pipeline(stages=[to_log, assembler, scaler, kmeans])
