"""Streaming jobs over the topic records kept in the ``flow_messages`` table.

The table has the record envelope of a topic (topic, partition, offset, key, value, timestamp),
so it is read with the Parquet topic transport as a stream from the earliest record. Every job
runs with a checkpoint and a drain trigger, then returns its durable result read back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlake.operators import reports
from flowlake.plans.common import FlowTables
from flowlake.plans.producer import load_parsed, run_timestamp_ms
from flowlake.session import scratch_path
from flowlake.sources.csv_lines import existing_paths, parse_lines
from flowlake.sources.tables import read_lake
from flowlake.sources.transport import ParquetTopics
from flowlake.specs import LINEAGE_COLS, UNIFIED_COLS, specs_from_table
from flowlake.streaming import flows
from flowlake.streaming.ingest import batch_null_profile, read_messages, run_ingest
from flowlake.streaming.sinks import BatchLog, SnapshotTable, UpsertLog, run_stream
from flowlake.sources import messages as msg


def message_source(tables_dir: str, spark: SparkSession | None = None) -> ParquetTopics:
    """The recorded topics of a tables folder, as a topic transport.

    The table may be a single Parquet file (picked out of the folder by name) or a folder of
    part files (read as the topic folder itself).
    """
    path = f"{tables_dir.rstrip('/')}/flow_messages.parquet"
    if spark is not None:
        jvm = spark.sparkContext._jvm
        hp = jvm.org.apache.hadoop.fs.Path(path)
        fs = hp.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if fs.exists(hp) and fs.getFileStatus(hp).isDirectory():
            return ParquetTopics(path)
    return ParquetTopics(tables_dir, glob="flow_messages.parquet")


def _specs(spark: SparkSession, tables_dir: str):
    return specs_from_table(FlowTables(spark, tables_dir).table("dataset_specs"))


def ingest_flow_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The consumer over both topics: every landed message with its offset and members."""
    specs = _specs(spark, tables_dir)
    work = scratch_path(spark, "ingest")
    lake_paths = {s.name: f"{work}/lake/{s.name}" for s in specs}
    run_ingest(
        spark, message_source(tables_dir, spark), specs, lake_paths, f"{work}/checkpoints",
        f"{work}/quarantine", profile_path=f"{work}/null_profile", messages_path=f"{work}/messages",
    )
    return read_messages(spark, f"{work}/messages")


def shared_lake_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The streaming consumer and a CSV backfill fill the same lake folders, which are then read as plain tables."""
    specs = specs_from_table(FlowTables(spark, tables_dir).table("dataset_specs"), transport_only=True)
    work = scratch_path(spark, "shared_lake")
    run_ingest(
        spark, message_source(tables_dir, spark), specs, {s.name: f"{work}/lake/{s.name}" for s in specs},
        f"{work}/checkpoints", f"{work}/quarantine/messages", max_files_per_trigger=1,
    )
    load_parsed(
        parse_lines(FlowTables(spark, tables_dir).table("flow_csv_lines")), specs, f"{work}/lake", f"{work}/quarantine/csv",
        run_timestamp_ms(),
    )
    return plain_rows(spark, {s.name: f"{work}/lake/{s.name}" for s in specs})


def plain_rows(spark: SparkSession, folders: dict[str, str]) -> DataFrame:
    """``dataset, source_file, fields`` of all rows of the lake folders that exist; ``fields`` has no NULL values."""
    found = []
    for name, folder in folders.items():
        if existing_paths(spark, [folder]):
            rows = read_lake(spark, folder)
            pairs = [x for c in rows.columns if c not in LINEAGE_COLS for x in (F.lit(c), F.col(f"`{c.replace('`', '``')}`"))]
            fields = F.map_filter(F.create_map(*pairs), lambda k, v: v.isNotNull())
            found.append(rows.select(F.lit(name).alias("dataset"), F.col("_source_file").alias("source_file"), fields.alias("fields")))
    return reduce(DataFrame.union, found)


def landed_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming count of landed and rejected messages per topic."""
    specs = _specs(spark, tables_dir)
    work = scratch_path(spark, "landed_totals")
    table = SnapshotTable(f"{work}/totals", "topic string, n_landed bigint, n_rejected bigint")
    stream = message_source(tables_dir, spark).read_stream(spark, [s.topic for s in specs])
    run_stream(
        flows.topic_totals(stream, specs).writeStream.outputMode("complete")
        .foreachBatch(table.write_batch).option("checkpointLocation", f"{work}/checkpoint")
    )
    return table.read(spark)


def stream_dedup_redelivered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct message of a topic once, with its number of copies (retries however late)."""
    specs = _specs(spark, tables_dir)
    work = scratch_path(spark, "dedup_redelivered")
    log = UpsertLog(f"{work}/messages", ["topic", "key", "value"])
    stream = message_source(tables_dir, spark).read_stream(spark, [s.topic for s in specs])
    run_stream(
        flows.redelivery_counts(stream, specs).writeStream.outputMode("update")
        .foreachBatch(log.write_batch).option("checkpointLocation", f"{work}/checkpoint")
    )
    return log.read(spark).select(
        "topic", "partition", "offset",
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"), "n_copies",
    )


def _unified_stream_to(spark: SparkSession, tables_dir: str, work: str) -> str:
    """Run the continuous cleaning into a table of one folder per micro-batch; return its path."""
    specs = _specs(spark, tables_dir)
    stream = message_source(tables_dir, spark).read_stream(spark, [s.topic for s in specs])
    table = BatchLog(f"{work}/flows")
    run_stream(
        flows.first_seen_flows(stream, specs).writeStream.outputMode("update")
        .foreachBatch(lambda batch, i: table.write_batch(flows.new_flows(batch), i))
        .option("checkpointLocation", f"{work}/checkpoint_flows")
    )
    return table.path


def stream_unified_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic messages cleaned continuously into deduplicated canonical flows with features."""
    work = scratch_path(spark, "stream_flows")
    path = _unified_stream_to(spark, tables_dir, work)
    return BatchLog(path).read(spark).select(*UNIFIED_COLS)


def stream_attack_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attack summary kept up to date over the cleaned stream (complete-mode aggregate).

    The cleaned flows are a table of their own; the summary reads it as a stream, so neither
    query chains two stateful operators.
    """
    work = scratch_path(spark, "stream_summary")
    path = _unified_stream_to(spark, tables_dir, work)
    schema = BatchLog(path).read(spark).schema
    table = SnapshotTable(
        f"{work}/summary",
        "source_dataset string, attack_family string, binary_label int, n_flows bigint, "
        "total_bytes bigint, avg_bytes_per_sec double",
    )
    run_stream(
        reports.attack_summary(
            spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(path)
        )
        .writeStream.outputMode("complete").foreachBatch(table.write_batch)
        .option("checkpointLocation", f"{work}/checkpoint_summary")
    )
    return table.read(spark)


def stream_attack_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages and attack messages per topic in ten-minute windows of message time."""
    specs = _specs(spark, tables_dir)
    work = scratch_path(spark, "attack_windows")
    table = SnapshotTable(
        f"{work}/windows", "topic string, window_start timestamp, n_messages bigint, n_attack bigint"
    )
    stream = message_source(tables_dir, spark).read_stream(spark, [s.topic for s in specs])
    run_stream(
        flows.attack_windows(stream, specs).writeStream.outputMode("complete")
        .foreachBatch(table.write_batch).option("checkpointLocation", f"{work}/checkpoint")
    )
    return table.read(spark)


def stream_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL check of each micro-batch of landable messages, per topic, as the consumer logs it."""
    specs = _specs(spark, tables_dir)
    work = scratch_path(spark, "null_profile")
    log = BatchLog(f"{work}/profile")
    stream = message_source(tables_dir, spark).read_stream(spark, [s.topic for s in specs])
    run_stream(
        stream.writeStream.foreachBatch(lambda b, i: log.write_batch(batch_null_profile(msg.decode(b)), i))
        .option("checkpointLocation", f"{work}/checkpoint")
    )
    return log.read(spark).select(
        "batch_id", "topic", "n_rows", "n_cols", "max_null_pct", "worst_column", "high_null"
    )


_TOPICS_SQL = "'unsw-raw', 'cic-raw'"
_OBJECT_SQL = (
    "coalesce(CASE WHEN json_valid(decode(value)) THEN json_type(TRY_CAST(decode(value) AS JSON)) = 'OBJECT' "
    "ELSE false END, false)"
)

LANDED_TOTALS_SQL = f"""SELECT topic, count(*) FILTER (WHERE {_OBJECT_SQL})::BIGINT AS n_landed,
  count(*) FILTER (WHERE NOT {_OBJECT_SQL})::BIGINT AS n_rejected
FROM flow_messages WHERE topic IN ({_TOPICS_SQL}) GROUP BY topic"""

STREAM_DEDUP_REDELIVERED_SQL = f"""SELECT topic, arg_min("partition", "offset") AS "partition", min("offset") AS "offset",
  decode(key) AS key, decode(value) AS value, count(*)::BIGINT AS n_copies
FROM flow_messages WHERE topic IN ({_TOPICS_SQL}) AND value IS NOT NULL GROUP BY topic, key, value"""

STREAM_ATTACK_WINDOWS_SQL = f"""WITH m AS (
  SELECT topic, "timestamp" AS ts, trim(TRY_CAST(decode(value) AS JSON) ->> 'Label') AS l
  FROM flow_messages WHERE topic IN ({_TOPICS_SQL}) AND value IS NOT NULL AND {_OBJECT_SQL})
SELECT topic, make_timestamp((floor(epoch_us(ts) / 600000000) * 600000000)::BIGINT) AS window_start,
  count(*)::BIGINT AS n_messages,
  sum(CASE WHEN topic = 'unsw-raw' THEN
        (CASE WHEN regexp_matches(l, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$')
              AND TRY_CAST(l AS DOUBLE) = 0 THEN 0 ELSE 1 END)
      ELSE (CASE WHEN lower(l) = 'benign' THEN 0 ELSE 1 END) END)::BIGINT AS n_attack
FROM m GROUP BY topic, window_start"""
