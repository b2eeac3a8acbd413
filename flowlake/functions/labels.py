"""Label rules: the binary label and the attack family each dataset's raw label gives."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowlake.functions.text import DECIMAL_PATTERN, col_of


def binary_label(rule: str, label: str | Column) -> Column:
    """0 for normal traffic, 1 otherwise (NULL and unreadable labels count as attacks).

    ``numeric_zero``: the trimmed label is a number equal to 0 ('0', ' 0', '0.0').
    ``benign_name``: the trimmed label equals 'benign' in any case.
    """
    t = F.trim(col_of(label))
    if rule == "numeric_zero":
        normal = t.rlike(DECIMAL_PATTERN) & (t.try_cast("double") == F.lit(0.0))
    elif rule == "benign_name":
        normal = F.lower(t) == F.lit("benign")
    else:
        raise ValueError(f"unknown label rule {rule!r}")
    return F.when(normal, F.lit(0)).otherwise(F.lit(1)).cast("int")


def attack_family(rule: str, label: str | Column, category: str | Column | None = None) -> Column:
    """Attack family name, kept in its own case and spelling.

    ``numeric_zero`` datasets name the family in a category column: blank or NULL is 'Normal'.
    ``benign_name`` datasets use the label itself: benign is 'Normal', NULL stays NULL.
    """
    if rule == "numeric_zero":
        if category is None:
            raise ValueError("numeric_zero datasets need a category column")
        f = F.trim(col_of(category))
        return F.when(f.isNull() | (f == F.lit("")), F.lit("Normal")).otherwise(f)
    if rule == "benign_name":
        t = F.trim(col_of(label))
        return F.when(F.lower(t) == F.lit("benign"), F.lit("Normal")).otherwise(t)
    raise ValueError(f"unknown label rule {rule!r}")
