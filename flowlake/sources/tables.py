"""Reading the lake tables a job works on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowlake.specs import LINEAGE_COLS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_lake(spark: SparkSession, path: str, merge_schema: bool = True) -> DataFrame:
    """Scan a raw lake folder.

    Files written at different times may carry different column sets (a batch that lacked a
    member wrote no column for it), so schemas are merged and a missing column reads as NULL.
    Lineage columns come last.
    """
    df = spark.read.option("mergeSchema", str(merge_schema).lower()).parquet(path)
    lineage = [c for c in LINEAGE_COLS if c in df.columns]
    return df.select(*[df[f"`{c.replace('`', '``')}`"] for c in df.columns if c not in lineage], *lineage)
