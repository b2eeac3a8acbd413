"""Table access shared by the jobs, and SQL fragments of the cleaning rules.

The SQL fragments restate the cleaning rules in DuckDB's dialect; the reference SQL of each job
(``*_SQL`` constants beside the job) is built from them and used by the test suite to check the
Spark result on the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowlake.operators.cleaning import clean
from flowlake.operators.features import add_features, unify
from flowlake.session import materialize
from flowlake.sources.tables import read_table
from flowlake.specs import CIC, UNSW, DatasetSpec

RAW_TABLES = {"unsw": "unsw_flows", "cic": "cic_flows"}


class FlowTables:
    """The raw lake tables of one data folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    def raw(self, spec: DatasetSpec) -> DataFrame:
        return self.table(RAW_TABLES[spec.name])

    @property
    def unsw(self) -> DataFrame:
        return self.raw(UNSW)

    @property
    def cic(self) -> DataFrame:
        return self.raw(CIC)


def cleaned(tables: FlowTables, spec: DatasetSpec, keep_key: bool = False, seeds=()) -> DataFrame:
    return clean(tables.raw(spec), spec, keep_key=keep_key, seeds=seeds)


def unified(tables: FlowTables, keep_key: bool = False, seeds=()) -> DataFrame:
    """Both datasets cleaned, given features and unioned (lazy).

    ``seeds`` adds the md5 bucket of each row's flow key for each seed (``bucket_<seed>``),
    which is all seeded sampling and splitting need; ``keep_key`` keeps the key text instead.
    """
    frames = [add_features(cleaned(tables, s, keep_key, seeds)) for s in (UNSW, CIC)]
    keep = ("flow_key",) if keep_key else tuple(f"bucket_{s}" for s in seeds)
    return unify(frames, keep=keep)


def unified_materialized(tables: FlowTables, seeds=()) -> DataFrame:
    """The unified table, written once under the checkpoint folder for reuse by later steps."""
    return materialize(unified(tables, seeds=seeds), "unified_flows")


# ---- SQL fragments (DuckDB dialect) ---------------------------------------------------------

DECIMAL_RE_SQL = "'^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$'"


def q(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def num_sql(c: str) -> str:
    t = f"trim({q(c)})"
    v = f"TRY_CAST({t} AS DOUBLE)"
    return f"(CASE WHEN regexp_matches({t}, {DECIMAL_RE_SQL}) AND isfinite({v}) THEN {v} ELSE 0.0 END)"


def binary_label_sql(spec: DatasetSpec) -> str:
    t = f"trim({q(spec.label_col)})"
    if spec.label_rule == "numeric_zero":
        return (
            f"(CASE WHEN regexp_matches({t}, {DECIMAL_RE_SQL}) AND TRY_CAST({t} AS DOUBLE) = 0 "
            "THEN 0 ELSE 1 END)::INTEGER"
        )
    return f"(CASE WHEN lower({t}) = 'benign' THEN 0 ELSE 1 END)::INTEGER"


def attack_family_sql(spec: DatasetSpec) -> str:
    if spec.label_rule == "numeric_zero":
        f = f"trim({q(spec.category_col)})"
        return f"(CASE WHEN {f} IS NULL OR {f} = '' THEN 'Normal' ELSE {f} END)"
    t = f"trim({q(spec.label_col)})"
    return f"(CASE WHEN lower({t}) = 'benign' THEN 'Normal' ELSE {t} END)"


def duration_sql(spec: DatasetSpec) -> str:
    v = num_sql(spec.measures["flow_duration"])
    if spec.duration_unit_s == 1.0:
        return v
    return f"({v} / {round(1 / spec.duration_unit_s)}.0)"


def payload_list_sql(spec: DatasetSpec) -> str:
    return ", ".join(q(c) for c in spec.columns)


def flow_key_sql(spec: DatasetSpec) -> str:
    parts = " || ',' || ".join(f"coalesce({q(c)}, '')" for c in spec.columns)
    return f"('{spec.source_dataset}|' || {parts})"


def clean_sql(spec: DatasetSpec, table: str, with_key: bool = False) -> str:
    """SELECT of the cleaned rows of one raw table."""
    m = spec.measures
    key = f", {flow_key_sql(spec)} AS flow_key" if with_key else ""
    return f"""SELECT {duration_sql(spec)} AS flow_duration,
  {num_sql(m['fwd_bytes'])} AS fwd_bytes, {num_sql(m['bwd_bytes'])} AS bwd_bytes,
  {num_sql(m['fwd_pkts'])} AS fwd_pkts, {num_sql(m['bwd_pkts'])} AS bwd_pkts,
  {binary_label_sql(spec)} AS binary_label, {attack_family_sql(spec)} AS attack_family,
  '{spec.source_dataset}' AS source_dataset{key}
FROM (SELECT DISTINCT {payload_list_sql(spec)} FROM {table})"""


def features_sql(inner: str, with_key: bool = False) -> str:
    key = ", flow_key" if with_key else ""
    return f"""SELECT flow_duration, fwd_bytes, bwd_bytes, fwd_pkts, bwd_pkts,
  fwd_bytes + bwd_bytes AS total_bytes,
  CASE WHEN flow_duration > 0 THEN (fwd_pkts + bwd_pkts) / flow_duration ELSE 0.0 END AS flow_pkts_per_sec,
  CASE WHEN flow_duration > 0 THEN (fwd_bytes + bwd_bytes) / flow_duration ELSE 0.0 END AS flow_bytes_per_sec,
  CASE WHEN fwd_pkts > 0 THEN bwd_pkts / fwd_pkts ELSE 0.0 END AS down_up_ratio,
  binary_label, attack_family, source_dataset{key}
FROM ({inner})"""


def unified_sql(with_key: bool = False) -> str:
    return (
        f"{features_sql(clean_sql(UNSW, 'unsw_flows', with_key), with_key)}\nUNION ALL\n"
        f"{features_sql(clean_sql(CIC, 'cic_flows', with_key), with_key)}"
    )


def hash_bucket_sql(seed: int, key: str) -> str:
    return f"('0x' || substr(md5('{seed}:' || {key}), 1, 8))::BIGINT"


def copies_sql(key: str = "flow_key") -> str:
    return f"(CASE WHEN binary_label = 1 THEN (CASE WHEN {hash_bucket_sql(42, key)} < 2147483648 THEN 2 ELSE 1 END) ELSE 1 END)"


UNIFIED_CTE = f"WITH unified AS (\n{unified_sql()}\n)\n"
UNIFIED_KEY_CTE = f"WITH unified AS (\n{unified_sql(True)}\n)\n"
