"""Record-level steps of the producer: tidy names and values, tag lineage, key and encode rows.

These work on any DataFrame of string columns (for instance a CSV read by Spark's own reader),
on batch and streaming input alike, except where a step notes it needs a batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlake.functions.text import strip_ws, strip_ws_py
from flowlake.operators.ordinal import ordinal_within
from flowlake.specs import LINEAGE_COLS


def strip_headers(df: DataFrame) -> DataFrame:
    """Strip white space from column names; when two names collide the later column wins."""
    names = [strip_ws_py(c) for c in df.columns]
    keep = [i for i, n in enumerate(names) if n not in names[i + 1:]]
    positional = df.toDF(*[f"_c{i}" for i in range(len(names))])
    return positional.select(*[F.col(f"_c{i}").alias(names[i]) for i in keep])


def strip_values(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Strip leading and trailing Unicode white space from string values (all string columns
    by default); NULL stays NULL."""
    targets = set(cols) if cols is not None else {f.name for f in df.schema.fields if f.dataType.simpleString() == "string"}
    return df.select(*[strip_ws(c).alias(c) if c in targets else F.col(c) for c in df.columns])


def add_lineage(
    df: DataFrame, dataset: str, ingest_ts: int | Column | None = None, source_file: str | Column | None = None
) -> DataFrame:
    """Add ``_dataset``, ``_source_file`` (the input file's base name unless given) and
    ``_ingest_ts`` (epoch milliseconds; one value per job or micro-batch unless given)."""
    if source_file is None:
        source_file = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1)
    elif isinstance(source_file, str):
        source_file = F.col(source_file)
    if ingest_ts is None:
        ts = F.unix_millis(F.current_timestamp())
    elif isinstance(ingest_ts, int):
        ts = F.lit(ingest_ts)
    else:
        ts = ingest_ts
    return df.withColumns(
        {"_dataset": F.lit(dataset), "_source_file": source_file, "_ingest_ts": ts.cast("bigint")}
    )


def add_record_key(
    df: DataFrame, dataset: str, order_by: str | None = None, file_col: str = "_source_file", out: str = "key"
) -> DataFrame:
    """Message key ``<dataset>_<n>``.

    With ``order_by`` (a unique integer per file, such as the line number) ``n`` counts the
    file's rows from 0 in that order; files are numbered in bounded buckets, so a huge file is not
    gathered into one task (batch input only). Without it ``n`` is a hash of the payload, which
    needs no ordering and also works on streams.
    """
    if order_by is not None:
        numbered = ordinal_within(df, file_col, order_by, out="_n")
        return numbered.withColumn(out, F.concat(F.lit(f"{dataset}_"), F.col("_n").cast("string"))).drop("_n")
    payload = [c for c in df.columns if c not in LINEAGE_COLS]
    digest = F.xxhash64(*[F.col(c) for c in payload]) if payload else F.lit(0)
    return df.withColumn(out, F.concat(F.lit(f"{dataset}_"), F.hex(digest)))


def encode_records(df: DataFrame, topic: str, key: str = "key") -> DataFrame:
    """Rows -> messages ``topic, key, value``: the value is a JSON object of every other column,
    NULL written as JSON null (so no column is left out)."""
    cols = [c for c in df.columns if c != key]
    value = F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})
    return df.select(F.lit(topic).alias("topic"), F.col(key).cast("string").alias("key"), value.alias("value"))
