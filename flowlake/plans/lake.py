"""Consumer-side batch jobs: message quarantine, schema drift, replay, reconciliation and the
lake check after ingest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlake.plans.common import FlowTables
from flowlake.session import scratch_path
from flowlake.sources import messages as msg
from flowlake.sources.csv_lines import dataset_of_file, parse_lines, row_counts
from flowlake.sources.lake import folder_totals, organize_by_file, validate_files, validate_totals
from flowlake.sources.transport import ParquetTopics
from flowlake.specs import CIC, DEFAULT_SPECS, LINEAGE_COLS, UNSW, specs_from_table

TOPICS = tuple(s.topic for s in DEFAULT_SPECS)


def _topic_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = FlowTables(spark, tables_dir)
    specs = specs_from_table(t.table("dataset_specs"))
    topics = [s.topic for s in specs]
    return msg.decode(t.table("flow_messages").where(F.col("topic").isin(topics)))


def message_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic messages that cannot be landed: NULL values and values that are not JSON objects."""
    return msg.rejects(_topic_messages(spark, tables_dir))


_TOPIC_LIST_SQL = ", ".join(f"'{t}'" for t in TOPICS)
_IS_OBJECT_SQL = (
    "coalesce(CASE WHEN json_valid(decode(value)) THEN json_type(TRY_CAST(decode(value) AS JSON)) = 'OBJECT' "
    "ELSE false END, false)"
)

MESSAGE_REJECTS_SQL = f"""SELECT topic, "partition", "offset", decode(key) AS key,
  CASE WHEN value IS NULL THEN 'null' ELSE 'malformed' END AS reason
FROM flow_messages
WHERE topic IN ({_TOPIC_LIST_SQL}) AND (value IS NULL OR NOT {_IS_OBJECT_SQL})"""


def field_coverage(decoded: DataFrame) -> DataFrame:
    """Per topic and member name: messages carrying it, leaving it empty, and the absent share.

    Members are exploded from the map (one row per member per message) and counted with a
    grouped aggregate; the per-topic message count is a second small aggregate joined on topic.
    """
    ok = decoded.where("landable")
    per_topic = ok.groupBy("topic").agg(F.count(F.lit(1)).alias("n_messages"))
    members = (
        ok.select("topic", F.explode("fields").alias("member", "v"))
        .groupBy("topic", "member")
        .agg(
            F.count(F.lit(1)).alias("n_present"),
            F.count_if(F.col("v") == F.lit("")).alias("n_empty"),
        )
    )
    return members.join(per_topic, "topic").select(
        "topic",
        "member",
        F.col("n_messages").cast("bigint"),
        F.col("n_present").cast("bigint"),
        F.col("n_empty").cast("bigint"),
        (F.lit(100.0) * (F.col("n_messages") - F.col("n_present")) / F.col("n_messages")).alias("pct_absent"),
    )


def message_field_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Schema drift of the schemaless topics: how often each JSON member is present or empty."""
    return field_coverage(_topic_messages(spark, tables_dir))


MESSAGE_FIELD_COVERAGE_SQL = f"""WITH m AS (
  SELECT topic, TRY_CAST(decode(value) AS JSON) AS j FROM flow_messages
  WHERE topic IN ({_TOPIC_LIST_SQL}) AND value IS NOT NULL AND {_IS_OBJECT_SQL}),
n AS (SELECT topic, count(*) AS n_messages FROM m GROUP BY topic),
k AS (SELECT topic, unnest(json_keys(j)) AS member, j FROM m)
SELECT k.topic, member, n.n_messages::BIGINT AS n_messages, count(*)::BIGINT AS n_present,
  count(*) FILTER (WHERE json_type(j, '$."' || replace(member, '"', '\\"') || '"') = 'VARCHAR'
                     AND (j ->> ('$."' || replace(member, '"', '\\"') || '"')) = '')::BIGINT AS n_empty,
  100.0 * (n.n_messages - count(*)) / n.n_messages AS pct_absent
FROM k JOIN n USING (topic) GROUP BY k.topic, member, n.n_messages"""


# ---- reconciliation --------------------------------------------------------------------------

def reconcile_files(sent: DataFrame, received: DataFrame, landed: DataFrame) -> DataFrame:
    """Per file name: rows sent, messages received, rows landed (0 where nothing to count).

    Each input is an aggregate ``source_file, n`` (one row per file), so the full outer joins
    run over per-file counts, not over rows.
    """
    j = (
        sent.withColumnRenamed("n", "n_sent")
        .join(received.withColumnRenamed("n", "n_received"), "source_file", "full_outer")
        .join(landed.withColumnRenamed("n", "n_landed"), "source_file", "full_outer")
    )
    return j.select(
        dataset_of_file().alias("dataset"),
        "source_file",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("n_sent", "n_received", "n_landed")],
    )


def end_to_end_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source file: rows sent from CSV, messages received, rows in the raw lake."""
    t = FlowTables(spark, tables_dir)
    sent = (
        row_counts(parse_lines(t.table("flow_csv_lines")))
        .where(F.col("source_file").isNotNull())
        .select("source_file", F.col("n_rows").alias("n"))
    )
    decoded = msg.decode(t.table("flow_messages")).where("landable")
    received = (
        decoded.select(F.col("fields")["_source_file"].alias("source_file"))
        .where(F.col("source_file").isNotNull())
        .groupBy("source_file")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    landed = (
        t.unsw.select("_source_file").unionByName(t.cic.select("_source_file"))
        .groupBy(F.col("_source_file").alias("source_file"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return reconcile_files(sent, received, landed)


# ---- replay ----------------------------------------------------------------------------------

def replay_messages(raw: DataFrame, specs) -> DataFrame:
    """Raw lake rows -> ``topic, key, value``: the topic of each row's ``_dataset``, every
    column a JSON member (NULL as null, ``_ingest_ts`` a number); equal rows get equal keys
    (a digest of the value)."""
    from flowlake.plans.producer import topic_of_dataset

    value = F.to_json(F.struct(*[F.col(c) for c in raw.columns]), {"ignoreNullFields": "false"})
    return raw.select(topic_of_dataset(specs, F.col("_dataset")).alias("topic"), value.alias("value")).select(
        "topic",
        F.concat(F.coalesce(F.col("topic"), F.lit("")), F.lit(":"), F.sha2(F.col("value"), 256)).alias("key"),
        "value",
    )


def replay_lake_to_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay both raw lake tables onto their topics (a topic folder under the checkpoint root)."""
    t = FlowTables(spark, tables_dir)
    specs = specs_from_table(t.table("dataset_specs"))
    out = None
    for s in specs:
        part = replay_messages(t.raw(s), specs)
        out = part if out is None else out.unionByName(part)
    # The messages are written once, to the topic folder, and the job returns them read back.
    target = ParquetTopics(scratch_path(spark, "replay_topics")).publish(out)
    return spark.read.parquet(target).select(
        "topic", F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value")
    )


# ---- lake validation -------------------------------------------------------------------------

def validate_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lake check after ingest, over the lake listing table and the landed tables."""
    t = FlowTables(spark, tables_dir)
    counts = (
        t.unsw.select(F.lit("unsw").alias("dataset"))
        .unionByName(t.cic.select(F.lit("cic").alias("dataset")))
        .groupBy("dataset")
        .agg(F.count(F.lit(1)).alias("actual_rows"))
    )
    return validate_files(t.table("lake_files"), t.table("dataset_specs"), counts)


VALIDATE_LAKE_SQL = """WITH f AS (
  SELECT s.dataset,
    count(*) FILTER (WHERE position('/' IN substr(f.path, length(s.lake_path) + 2)) = 0
                       AND contains(substr(f.path, length(s.lake_path) + 2), '.parquet')) AS n_files,
    sum(f.length) AS n_bytes
  FROM dataset_specs s JOIN lake_files f ON starts_with(f.path, s.lake_path || '/')
  GROUP BY s.dataset),
c AS (SELECT 'unsw' AS dataset, count(*) AS n FROM unsw_flows UNION ALL SELECT 'cic', count(*) FROM cic_flows)
SELECT s.dataset, coalesce(f.n_files, 0)::BIGINT AS n_files, coalesce(f.n_bytes, 0)::BIGINT AS n_bytes,
  s.expected_rows::BIGINT AS expected_rows, coalesce(c.n, 0)::BIGINT AS actual_rows,
  abs(coalesce(c.n, 0) - s.expected_rows) <= 0.05 * s.expected_rows AS ok
FROM dataset_specs s LEFT JOIN f USING (dataset) LEFT JOIN c USING (dataset)"""


def run_validate_lake(spark: SparkSession, spec_table: DataFrame, lake_root: str | None = None) -> DataFrame:
    """Validation entry point after ingest: files and bytes of each dataset's lake folder (no file is read), and its
    landed rows. Folders are ``lake_root/<dataset>``, or each spec's ``lake_path``."""
    if lake_root:
        spec_table = spec_table.withColumn("lake_path", F.concat(F.lit(f"{lake_root.rstrip('/')}/"), "dataset"))
    from flowlake.sources.csv_lines import existing_paths
    from flowlake.sources.tables import read_lake

    parts, specs = [], spec_table.select("dataset", "lake_path").collect()
    totals = folder_totals(spark, [r["lake_path"] for r in specs])
    for r in specs:
        n = read_lake(spark, r["lake_path"]).count() if existing_paths(spark, [r["lake_path"]]) else 0
        parts.append((r["dataset"], n))
    counts = spark.createDataFrame(parts, "dataset string, actual_rows bigint")
    return validate_totals(totals, spec_table, counts)


def organize_lake_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rewrite the raw lake by source file, so that one capture file can be read alone; all rows read back."""
    t, path, found = FlowTables(spark, tables_dir), scratch_path(spark, "lake_by_file"), []
    for spec in (UNSW, CIC):
        organize_by_file(t.raw(spec), f"{path}/{spec.name}")
        rows = spark.read.parquet(f"{path}/{spec.name}").drop("capture")
        fields = [x for c in rows.columns if c not in LINEAGE_COLS for x in (F.lit(c), F.col(c).cast("string"))]
        lineage = [F.col(c).alias(n) for c, n in zip(LINEAGE_COLS, ("dataset", "source_file", "ingest_ts"), strict=True)]
        found.append(rows.select(*lineage, F.create_map(*fields).alias("fields")))
    return found[0].union(found[1])
