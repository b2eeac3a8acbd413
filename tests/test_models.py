"""Model jobs meet their quality bars on held-out flows and on the scored stream."""

from flowlake.operators.ml import area_under_roc
from flowlake.plans import models, streams
from flowlake.plans.common import FlowTables
from flowlake.specs import specs_from_table
from flowlake.streaming import flows


def test_attack_classifier_auc(spark, sf001):
    r = models.train_attack_classifier(spark, sf001).first()
    assert r.auc >= 0.85 and r.n_test > 0 and r.n_train > r.n_test


def test_stream_scores_auc(spark, sf001):
    scores = models.stream_score_flows(spark, sf001)
    specs = specs_from_table(FlowTables(spark, sf001).table("dataset_specs"))
    batch = streams.message_source(sf001).read(spark)
    labels = flows.cleaned_stream(batch, specs, keep=("topic", "partition", "offset")).select(
        "topic", "partition", "offset", "binary_label"
    )
    joined = scores.join(labels, ["topic", "partition", "offset"])
    assert joined.count() == scores.count() == labels.count()
    assert joined.where("attack_score < 0 OR attack_score > 1").count() == 0
    assert area_under_roc(joined) >= 0.85


def test_anomaly_scores_rank_attacks_higher(spark, sf001):
    scored = models.flow_anomaly_scores(spark, sf001)
    assert area_under_roc(scored, "anomaly_score") > 0.6


def test_clusters_cover_every_flow(spark, sf001):
    rows = models.flow_clusters(spark, sf001).collect()
    assert len(rows) == models.unified_materialized(FlowTables(spark, sf001)).count()
    assert {r.cluster for r in rows} == set(range(8))
