"""Column-expression helpers. Everything here returns a ``pyspark.sql.Column`` built from
built-in functions, so it stays inside whole-stage codegen and works on streams too."""

from flowlake.functions.text import (
    DECIMAL_PATTERN,
    is_decimal,
    normalize_name,
    normalize_name_col,
    num,
    strip_ws,
    utf8_text,
)
from flowlake.functions.labels import attack_family, binary_label
from flowlake.functions.hashing import hash_bucket, payload_text

__all__ = [
    "DECIMAL_PATTERN",
    "attack_family",
    "binary_label",
    "hash_bucket",
    "is_decimal",
    "normalize_name",
    "normalize_name_col",
    "num",
    "payload_text",
    "strip_ws",
    "utf8_text",
]
