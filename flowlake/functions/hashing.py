"""Deterministic per-row hashing, so sampling and splits do not depend on partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowlake.functions.text import col_of


def payload_text(source_tag: str | Column, cols: Sequence[str]) -> Column:
    """Flow key text: the source tag, '|', then the payload values in column order joined with
    ',' (NULL written as empty). It names one distinct raw payload of one dataset."""
    tag = F.lit(source_tag) if isinstance(source_tag, str) else source_tag
    values = [F.coalesce(F.col(c), F.lit("")) for c in cols]
    return F.concat(tag, F.lit("|"), F.concat_ws(",", *values))


def hash_bucket(seed: int | str, key: str | Column) -> Column:
    """Integer value (0 .. 2^32-1) of the first 8 hex digits of md5('<seed>:' || key)."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), col_of(key)))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
