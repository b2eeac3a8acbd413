"""Data-quality and traffic reports over the raw lake tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowlake.operators import quality, traffic
from flowlake.plans.common import (
    DECIMAL_RE_SQL,
    FlowTables,
    attack_family_sql,
    binary_label_sql,
    num_sql,
    payload_list_sql,
    q,
)
from flowlake.specs import CIC, MEASURE_COLS, UNSW, DatasetSpec

SPECS = (UNSW, CIC)
TABLE = {"unsw": "unsw_flows", "cic": "cic_flows"}


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _each(spark: SparkSession, tables_dir: str, fn) -> DataFrame:
    t = FlowTables(spark, tables_dir)
    return _union([fn(t.raw(s), s) for s in SPECS])


# ---- null profile ----------------------------------------------------------------------------

def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed source file: worst column's NULL percentage and a warning above 50%."""
    return _each(spark, tables_dir, lambda df, s: quality.null_profile(df))


def _null_profile_sql(spec: DatasetSpec) -> str:
    cols = list(spec.columns) + ["_dataset", "_source_file", "_ingest_ts"]
    nulls = ", ".join(f"count(*) - count({q(c)})" for c in cols)
    pct = f"100.0 * greatest({nulls}) / count(*)"
    return (
        f"SELECT _dataset AS dataset, _source_file AS source_file, count(*)::BIGINT AS n_rows, "
        f"{len(cols)}::INTEGER AS n_cols, {pct} AS max_null_pct, {pct} > 50 AS high_null "
        f"FROM {TABLE[spec.name]} GROUP BY _dataset, _source_file"
    )


NULL_PROFILE_SQL = "\nUNION ALL\n".join(_null_profile_sql(s) for s in SPECS)


# ---- duplicates ------------------------------------------------------------------------------

def duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset: redelivered copies and re-sent payloads among the raw lake rows."""
    return _each(spark, tables_dir, lambda df, s: quality.duplicate_report(df))


def _duplicate_sql(spec: DatasetSpec) -> str:
    t = TABLE[spec.name]
    return f"""SELECT r._dataset AS dataset, r.n::BIGINT AS n_rows, d.n::BIGINT AS n_distinct_rows,
  p.n::BIGINT AS n_distinct_payloads, (r.n - d.n)::BIGINT AS n_redelivered, (d.n - p.n)::BIGINT AS n_resent
FROM (SELECT _dataset, count(*) AS n FROM {t} GROUP BY _dataset) r
JOIN (SELECT _dataset, count(*) AS n FROM (SELECT DISTINCT * FROM {t}) GROUP BY _dataset) d USING (_dataset)
JOIN (SELECT _dataset, count(*) AS n FROM (SELECT DISTINCT _dataset, {payload_list_sql(spec)} FROM {t}) GROUP BY _dataset) p USING (_dataset)"""


DUPLICATE_REPORT_SQL = "\nUNION ALL\n".join(_duplicate_sql(s) for s in SPECS)


# ---- measure quality -------------------------------------------------------------------------

def measure_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset and raw measure column: NULL, blank, NaN, infinite, number, negative, other."""
    return _each(
        spark,
        tables_dir,
        lambda df, s: quality.measure_quality(df, s.name, [s.measures[m] for m in MEASURE_COLS]),
    )


def _class_sql(c: str) -> str:
    t = f"trim({q(c)})"
    return (
        f"(CASE WHEN {q(c)} IS NULL THEN 'null' WHEN {t} = '' THEN 'blank' "
        f"WHEN lower({t}) = 'nan' THEN 'nan' "
        f"WHEN regexp_matches(lower({t}), '^[+-]?inf(inity)?$') THEN 'infinite' "
        f"WHEN regexp_matches({t}, {DECIMAL_RE_SQL}) THEN 'number' ELSE 'other' END)"
    )


def _measure_sql(spec: DatasetSpec) -> str:
    parts = []
    for m in MEASURE_COLS:
        c = spec.measures[m]
        k = _class_sql(c)
        counts = ", ".join(
            f"count(*) FILTER (WHERE {k} = '{cls}')::BIGINT AS n_{cls}"
            for cls in ("null", "blank", "nan", "infinite", "number")
        )
        neg = f"count(*) FILTER (WHERE {k} = 'number' AND TRY_CAST(trim({q(c)}) AS DOUBLE) < 0)::BIGINT AS n_negative"
        other = f"count(*) FILTER (WHERE {k} = 'other')::BIGINT AS n_other"
        parts.append(
            f"SELECT '{spec.name}' AS dataset, '{c}' AS column_name, count(*)::BIGINT AS n_rows, "
            f"{counts}, {neg}, {other} FROM {TABLE[spec.name]}"
        )
    return "\nUNION ALL\n".join(parts)


MEASURE_QUALITY_REPORT_SQL = "\nUNION ALL\n".join(_measure_sql(s) for s in SPECS)


# ---- label audit -----------------------------------------------------------------------------

def label_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw label spelling with its count and the labels cleaning assigns to it."""
    return _each(spark, tables_dir, quality.label_audit)


def _label_sql(spec: DatasetSpec) -> str:
    cat = q(spec.category_col) if spec.category_col else "NULL::VARCHAR"
    group = f"{q(spec.label_col)}" + (f", {q(spec.category_col)}" if spec.category_col else "")
    return (
        f"SELECT '{spec.name}' AS dataset, {q(spec.label_col)} AS raw_label, {cat} AS raw_category, "
        f"count(*)::BIGINT AS n_rows, {binary_label_sql(spec)} AS binary_label, "
        f"{attack_family_sql(spec)} AS attack_family FROM {TABLE[spec.name]} GROUP BY {group}"
    )


LABEL_AUDIT_SQL = "\nUNION ALL\n".join(_label_sql(s) for s in SPECS)


# ---- traffic ---------------------------------------------------------------------------------

def _flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _each(spark, tables_dir, traffic.distinct_flows)


def top_talkers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset, the ten source addresses with the most distinct flows."""
    return traffic.top_talkers(_flows(spark, tables_dir))


def host_pair_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct flows, attack flows and bytes per source and destination address pair."""
    return traffic.host_pairs(_flows(spark, tables_dir))


def capture_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct flows, attack flows and bytes per dataset and UTC hour of capture."""
    return traffic.capture_hours(_flows(spark, tables_dir))


def approx_distinct_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct source addresses per dataset and attack family."""
    return traffic.approx_sources(_flows(spark, tables_dir))


def file_class_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw source file: distinct flows and the share of attacks."""
    return _each(spark, tables_dir, traffic.file_class_mix)


def _hour_sql(spec: DatasetSpec) -> str:
    t = f"trim({q(spec.capture_time_col)})"
    if spec.capture_time_format == "epoch_seconds":
        s = f"TRY_CAST({t} AS BIGINT)"
        return (
            f"(CASE WHEN regexp_matches({t}, '^[+-]?[0-9]+$') AND {s} BETWEEN -62135596800 AND 253402300799 "
            f"THEN make_timestamp((floor({s} / 3600) * 3600)::BIGINT * 1000000) END)"
        )
    pat = "'^(\\d{1,2})/(\\d{1,2})/(\\d{4}) (\\d{1,2}):(\\d{2})(?::(\\d{2}))?$'"

    def part(i):
        return f"TRY_CAST(regexp_extract({t}, {pat}, {i}) AS INTEGER)"

    sec = f"(CASE WHEN regexp_extract({t}, {pat}, 6) = '' THEN 0 ELSE {part(6)} END)"
    ts = f"TRY(make_timestamp({part(3)}, {part(2)}, {part(1)}, {part(4)}, {part(5)}, {sec}))"
    return f"(CASE WHEN regexp_matches({t}, {pat}) THEN date_trunc('hour', {ts}) END)"


def _flows_sql(spec: DatasetSpec) -> str:
    m = spec.measures
    return (
        f"SELECT '{spec.name}' AS dataset, {q(spec.src_addr_col)} AS source_ip, "
        f"{q(spec.dst_addr_col)} AS destination_ip, {_hour_sql(spec)} AS hour_start, "
        f"{binary_label_sql(spec)} AS binary_label, {attack_family_sql(spec)} AS attack_family, "
        f"{num_sql(m['fwd_bytes'])} + {num_sql(m['bwd_bytes'])} AS bytes "
        f"FROM (SELECT DISTINCT {payload_list_sql(spec)} FROM {TABLE[spec.name]})"
    )


FLOWS_CTE = "WITH flows AS (\n" + "\nUNION ALL\n".join(_flows_sql(s) for s in SPECS) + "\n)\n"
_TOTALS_SQL = "count(*)::BIGINT AS n_flows, sum(binary_label)::BIGINT AS n_attack_flows, sum(bytes)::BIGINT AS total_bytes"

TOP_TALKERS_SQL = (
    FLOWS_CTE
    + f"""SELECT dataset, rank::INTEGER AS rank, source_ip, n_flows, n_attack_flows, total_bytes FROM (
  SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY n_flows DESC, source_ip ASC) AS rank FROM (
    SELECT dataset, source_ip, {_TOTALS_SQL} FROM flows WHERE source_ip IS NOT NULL GROUP BY dataset, source_ip))
WHERE rank <= 10"""
)

HOST_PAIR_SUMMARY_SQL = (
    FLOWS_CTE
    + f"""SELECT dataset, source_ip, destination_ip, {_TOTALS_SQL} FROM flows
WHERE source_ip IS NOT NULL AND destination_ip IS NOT NULL GROUP BY dataset, source_ip, destination_ip"""
)

CAPTURE_HOUR_PROFILE_SQL = FLOWS_CTE + f"SELECT dataset, hour_start, {_TOTALS_SQL} FROM flows GROUP BY dataset, hour_start"


def _file_mix_sql(spec: DatasetSpec) -> str:
    return (
        f"SELECT _dataset AS dataset, _source_file AS source_file, count(*)::BIGINT AS n_flows, "
        f"sum({binary_label_sql(spec)})::BIGINT AS n_attack, "
        f"100.0 * sum({binary_label_sql(spec)}) / count(*) AS attack_pct "
        f"FROM (SELECT DISTINCT * EXCLUDE (_ingest_ts) FROM {TABLE[spec.name]}) GROUP BY _dataset, _source_file"
    )


FILE_CLASS_MIX_SQL = "\nUNION ALL\n".join(_file_mix_sql(s) for s in SPECS)
