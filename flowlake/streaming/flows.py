"""Continuous cleaning and reporting over the topic stream.

Messages are decoded once. Retries and re-sent payloads are removed by a streaming aggregate
keyed by topic and a SHA-256 digest of the payload members: unlike ``dropDuplicates`` it
combines copies map-side, so a payload repeated many times within a micro-batch does not send
every copy to one task. There is no watermark, because a copy may arrive arbitrarily late; the
state holds one small canonical row per distinct payload (a RocksDB state store is advisable
at scale). Aggregates run in complete mode into snapshot tables, per-key updates into upsert
logs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlake.functions import binary_label
from flowlake.operators.cleaning import label_columns, measure_columns
from flowlake.operators.features import add_features, unify
from flowlake.sources import messages as msg
from flowlake.specs import LINEAGE_COLS, DatasetSpec

# Members that describe delivery rather than the flow itself.
NON_PAYLOAD_MEMBERS = LINEAGE_COLS + ("_note",)


def payload_digest(fields: Column) -> Column:
    """SHA-256 of the payload members (sorted by name; NULL and '' kept distinct)."""
    payload = F.map_filter(fields, lambda k, v: ~k.isin(*NON_PAYLOAD_MEMBERS))
    return F.sha2(F.to_json(F.array_sort(F.map_entries(payload))), 256)


def landable(stream: DataFrame, specs: Sequence[DatasetSpec]) -> DataFrame:
    topics = [s.topic for s in specs]
    return msg.decode(stream.where(F.col("topic").isin(topics))).where("landable")


def raw_rows(decoded: DataFrame, spec: DatasetSpec, keep=()) -> DataFrame:
    """One dataset's messages as raw lake rows (missing members read as NULL), with the
    envelope columns named in ``keep`` in front."""
    mine = decoded.where(F.col("topic") == F.lit(spec.topic))
    return mine.select(*keep, *msg.raw_row(msg.lake_fields(F.col("fields"), spec), spec))


def cleaned_stream(stream: DataFrame, specs: Sequence[DatasetSpec], keep=()) -> DataFrame:
    """Every landable message -> a canonical flow with features (no deduplication; see
    :func:`first_seen_flows`). ``keep`` names envelope columns (topic, partition, offset) to
    carry along."""
    d = landable(stream, specs)
    parts = []
    for s in specs:
        rows = raw_rows(d, s, keep)
        parts.append(add_features(rows.select(*keep, *measure_columns(s), *label_columns(s))))
    return unify(parts, keep=keep)


def first_seen_flows(stream: DataFrame, specs: Sequence[DatasetSpec]) -> DataFrame:
    """Cleaned flows grouped by (topic, payload digest), in update mode.

    Each group carries its canonical row and the micro-batch times it was first and last seen.
    A group whose ``first_seen`` equals its ``last_seen`` appeared for the first time in the
    current micro-batch (see :func:`new_flows`). The batch time is stored in the offset log, so a
    replayed batch sees the same times.
    """
    d = landable(stream, specs).withColumn("_digest", payload_digest(F.col("fields")))
    parts = []
    keep = ("topic", "_digest")
    for s in specs:
        rows = raw_rows(d, s, keep)
        parts.append(add_features(rows.select(*keep, *measure_columns(s), *label_columns(s))))
    flows = unify(parts, keep=keep).withColumn("_seen", F.current_timestamp())
    canonical = [c for c in flows.columns if c not in ("topic", "_digest", "_seen")]
    return flows.groupBy("topic", "_digest").agg(
        F.min("_seen").alias("first_seen"),
        F.max("_seen").alias("last_seen"),
        F.min(F.struct(*canonical)).alias("row"),
    )


def new_flows(updated: DataFrame) -> DataFrame:
    """The rows of one micro-batch's updated groups that were seen for the first time."""
    return updated.where(F.col("first_seen") == F.col("last_seen")).select("row.*")


def message_labels(stream: DataFrame, specs: Sequence[DatasetSpec]) -> DataFrame:
    """Landable messages with ``binary_label`` by their dataset's rule applied to the members."""
    d = landable(stream, specs)
    label = None
    for s in specs:
        fields = msg.lake_fields(F.col("fields"), s)
        rule = binary_label(s.label_rule, fields[s.label_col])
        cond = F.col("topic") == F.lit(s.topic)
        label = F.when(cond, rule) if label is None else label.when(cond, rule)
    return d.withColumn("binary_label", label)


def attack_windows(stream: DataFrame, specs: Sequence[DatasetSpec], minutes: int = 10) -> DataFrame:
    """Messages and attack messages per topic and tumbling window of message time."""
    return (
        message_labels(stream, specs)
        .groupBy("topic", F.window("timestamp", f"{minutes} minutes"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_messages"),
            F.sum("binary_label").cast("bigint").alias("n_attack"),
        )
        .select("topic", F.col("window.start").alias("window_start"), "n_messages", "n_attack")
    )


def topic_totals(stream: DataFrame, specs: Sequence[DatasetSpec]) -> DataFrame:
    """Messages landed and rejected per topic."""
    topics = [s.topic for s in specs]
    d = msg.decode(stream.where(F.col("topic").isin(topics)))
    return d.groupBy("topic").agg(
        F.count_if(F.col("landable")).cast("bigint").alias("n_landed"),
        F.count_if(~F.col("landable")).cast("bigint").alias("n_rejected"),
    )


def redelivery_counts(stream: DataFrame, specs: Sequence[DatasetSpec]) -> DataFrame:
    """Per distinct (topic, key, value): copies so far and the first copy's position."""
    topics = [s.topic for s in specs]
    return (
        stream.where(F.col("topic").isin(topics) & F.col("value").isNotNull())
        .groupBy("topic", "key", "value")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_copies"),
            F.min(F.struct("offset", "partition")).alias("_first"),
        )
        .select(
            "topic",
            F.col("_first.partition").alias("partition"),
            F.col("_first.offset").alias("offset"),
            "key",
            "value",
            "n_copies",
        )
    )
