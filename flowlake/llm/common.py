"""What the jobs of this package share: their input tables, and numbers for rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlake.session import materialize
from flowlake.sources.tables import read_table


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def numbered_rows(docs: DataFrame, stored: bool = False) -> DataFrame:
    """``row``, a number that no other row has, and ``doc``, all columns of the row.

    Ids may repeat or be NULL. The rows are written with their numbers, so that these are the same each time they
    are read. That copy is saved if ``docs`` is ``stored``: a Parquet table just as it was read. Its rows are then
    numbered by their file and their place in it.
    """
    if stored:
        place = docs.metadataColumn("_metadata")
        rows = docs.select(F.struct("*").alias("doc"), place["file_path"].alias("file"), place["row_index"].alias("at"))
        files = rows.select("file").distinct().select("file", F.row_number().over(Window.orderBy("file")).alias("file_no"))
        rows = rows.join(F.broadcast(materialize(files, "file_numbers")), "file")
        return rows.select(F.expr("shiftleft(cast(file_no as bigint), 40) + at").alias("row"), "doc")
    return materialize(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "numbered_rows")
