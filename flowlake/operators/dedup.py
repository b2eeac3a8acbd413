"""Duplicate handling for raw lake rows.

Two kinds of repeats reach the lake: redelivered copies (every column equal) and re-sent payloads
(same payload, later ``_ingest_ts``, maybe another file). All deduplication here is a grouped
aggregate over the payload columns, so Spark combines copies map-side before the shuffle and a
payload repeated millions of times never lands in one task as millions of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlake.specs import LINEAGE_COLS


def payload_columns(df: DataFrame, lineage: Sequence[str] = LINEAGE_COLS) -> list[str]:
    """Every column except the lineage columns, in table order."""
    return [c for c in df.columns if c not in lineage]


def row_digest(cols: Sequence[str]) -> Column:
    """32-byte SHA-256 of the values of ``cols`` in order, encoded as a JSON array so that NULL,
    '' and separators inside values stay distinct. Equal digests mean equal values (a collision
    of SHA-256 is not a practical concern)."""
    return F.unhex(F.sha2(F.to_json(F.array(*[F.col(c).cast("string") for c in cols])), 256))


def distinct_payloads_narrow(df: DataFrame, needed: Sequence[str], derived: dict | None = None) -> DataFrame:
    """One row per distinct payload, keeping only ``needed`` columns (and ``derived`` columns
    computed from the payload on the map side).

    Rows are grouped by those columns and a digest of the whole payload, so the shuffle carries
    a few columns and 32 bytes instead of every payload column; copies still combine map-side.
    """
    payload = payload_columns(df)
    derived = derived or {}
    cols = [F.col(c) for c in needed] + [e.alias(n) for n, e in derived.items()]
    return df.select(*cols, row_digest(payload).alias("_payload")).distinct().drop("_payload")


def distinct_payloads(df: DataFrame, scope: str = "payload") -> DataFrame:
    """One row per distinct payload (``scope="payload"``) or per distinct row (``"all"``).

    Strings compare exactly and NULL equals NULL, as in SQL DISTINCT.
    """
    if scope == "payload":
        return df.select(*payload_columns(df)).distinct()
    if scope == "all":
        return df.distinct()
    raise ValueError(f"unknown dedup scope {scope!r}")


def earliest_copies(df: DataFrame) -> DataFrame:
    """One row per distinct payload with the lineage of its earliest sent copy.

    The earliest copy has the smallest ``_ingest_ts``, ties broken by the smallest
    ``_source_file``. ``min`` over a struct is an ordinary partial aggregate, so no window gathers
    each payload's copies together. Rows are grouped by the payload's digest: Spark sorts for a
    ``min`` of strings, and so compares one short key instead of every payload column.
    """
    first = F.min(F.struct("_ingest_ts", "_source_file", "_dataset", *payload_columns(df))).alias("_first")
    found = df.groupBy(row_digest(payload_columns(df)).alias("_payload")).agg(first)
    return found.select("_first.*").select(*df.columns)
