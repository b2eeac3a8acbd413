"""Dataset specifications: the declarative description that drives every operator.

A spec names a dataset, its topic, its canonical source tag, which raw columns hold the five
canonical measures (with the unit divisor that turns durations into seconds), and which label
rule applies. Operators only require the columns a spec names and carry everything else along.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

# Lineage columns added by the producer; they are not part of a flow's payload.
LINEAGE_COLS = ("_dataset", "_source_file", "_ingest_ts")

# The nine model features, in vector order.
FEATURE_COLS = (
    "flow_duration",
    "fwd_bytes",
    "bwd_bytes",
    "fwd_pkts",
    "bwd_pkts",
    "total_bytes",
    "flow_pkts_per_sec",
    "flow_bytes_per_sec",
    "down_up_ratio",
)

# The five measures read from raw data; the other four features derive from them.
MEASURE_COLS = FEATURE_COLS[:5]

LABEL_COLS = ("binary_label", "attack_family", "source_dataset")

UNIFIED_COLS = FEATURE_COLS + LABEL_COLS


@dataclass(frozen=True)
class DatasetSpec:
    """How one flow dataset maps onto the canonical schema."""

    name: str  # value of _dataset, and the prefix of CSV file names and keys
    topic: str  # message topic the producer writes to
    source_dataset: str  # canonical tag in the unified table
    measures: dict[str, str]  # canonical measure -> raw column
    label_col: str  # raw label column
    label_rule: str  # "numeric_zero" (0 is normal) or "benign_name"
    category_col: str | None = None  # raw attack category column, if the dataset has one
    duration_unit_s: float = 1.0  # seconds per raw duration unit
    src_addr_col: str = "srcip"
    dst_addr_col: str = "dstip"
    capture_time_col: str = "Stime"
    capture_time_format: str = "epoch_seconds"  # or "day_month_year"
    lake_path: str | None = None
    expected_rows: int | None = None
    columns: tuple[str, ...] = field(default_factory=tuple)  # raw payload columns, table order
    normalize_names: bool = False  # source header names -> lower_snake lake column names

    def measure_source(self, canonical: str) -> str:
        return self.measures[canonical]

    def with_table_row(self, row) -> "DatasetSpec":
        """Overlay the values of one ``dataset_specs`` row (topic, tag, folder, expectation)."""
        return DatasetSpec(
            name=self.name,
            topic=row["topic"],
            source_dataset=row["source_dataset"],
            measures=self.measures,
            label_col=self.label_col,
            label_rule=self.label_rule,
            category_col=self.category_col,
            duration_unit_s=float(row["duration_unit_s"]),
            src_addr_col=self.src_addr_col,
            dst_addr_col=self.dst_addr_col,
            capture_time_col=self.capture_time_col,
            capture_time_format=self.capture_time_format,
            lake_path=row["lake_path"],
            expected_rows=int(row["expected_rows"]),
            columns=self.columns,
            normalize_names=self.normalize_names,
        )


UNSW = DatasetSpec(
    name="unsw",
    topic="unsw-raw",
    source_dataset="UNSW",
    measures={
        "flow_duration": "dur",
        "fwd_bytes": "sbytes",
        "bwd_bytes": "dbytes",
        "fwd_pkts": "Spkts",
        "bwd_pkts": "Dpkts",
    },
    label_col="Label",
    label_rule="numeric_zero",
    category_col="attack_cat",
    duration_unit_s=1.0,
    src_addr_col="srcip",
    dst_addr_col="dstip",
    capture_time_col="Stime",
    capture_time_format="epoch_seconds",
    lake_path="/data/raw/unsw",
    # Raw payload columns of the unsw lake table, in table order.
    columns=(
        "srcip", "sport", "dstip", "dsport", "proto", "state", "dur", "sbytes", "dbytes",
        "sttl", "dttl", "sloss", "dloss", "service", "Sload", "Dload", "Spkts", "Dpkts",
        "smeansz", "dmeansz", "Stime", "Ltime", "ct_srv_src", "attack_cat", "Label",
    ),
)

# CIC column names are the source CSV headers normalised by functions.text.normalize_name.
CIC = DatasetSpec(
    name="cic",
    topic="cic-raw",
    source_dataset="CICIDS",
    measures={
        "flow_duration": "flow_duration",
        "fwd_bytes": "total_length_of_fwd_packets",
        "bwd_bytes": "total_length_of_bwd_packets",
        "fwd_pkts": "total_fwd_packets",
        "bwd_pkts": "total_backward_packets",
    },
    label_col="label",
    label_rule="benign_name",
    category_col=None,
    duration_unit_s=1e-6,
    src_addr_col="source_ip",
    dst_addr_col="destination_ip",
    capture_time_col="timestamp",
    capture_time_format="day_month_year",
    lake_path="/data/raw/cic",
    normalize_names=True,
    # Raw payload columns of the cic lake table, in table order (normalised header names).
    columns=(
        "flow_id", "source_ip", "source_port", "destination_ip", "destination_port",
        "protocol", "timestamp", "flow_duration", "total_fwd_packets",
        "total_backward_packets", "total_length_of_fwd_packets",
        "total_length_of_bwd_packets", "fwd_packet_length_max", "bwd_packet_length_max",
        "flow_bytes_s", "flow_packets_s", "flow_iat_mean", "syn_flag_count", "ack_flag_count",
        "down_up_ratio", "fwd_header_length", "init_win_bytes_forward", "label",
    ),
)

DEFAULT_SPECS = (UNSW, CIC)


def spec_for(name: str, specs=DEFAULT_SPECS) -> DatasetSpec:
    for s in specs:
        if s.name == name:
            return s
    raise KeyError(f"no dataset spec named {name!r}")


def specs_from_table(spec_table: DataFrame, base=DEFAULT_SPECS, transport_only: bool = False) -> tuple[DatasetSpec, ...]:
    """Overlay a ``dataset_specs`` table (one small row per dataset) on the built-in specs.

    Publishing, landing and loading need no more than a dataset's row. With ``transport_only`` datasets
    without a built-in spec are included for these jobs; cleaning needs to know their measures.
    The table holds one row per dataset, so collecting it is bounded by the number of datasets.
    """
    rows = {r["dataset"]: r for r in spec_table.collect()}
    out = []
    for s in base:
        out.append(s.with_table_row(rows[s.name]) if s.name in rows else s)
    if transport_only:
        for name in sorted(set(rows) - {s.name for s in base}):
            plain = DatasetSpec(name, name, name, measures={}, label_col="", label_rule="numeric_zero")
            out.append(plain.with_table_row(rows[name]))
    return tuple(out)


def read_specs(spark: SparkSession, path: str) -> tuple[DatasetSpec, ...]:
    return specs_from_table(spark.read.parquet(path), transport_only=True)
