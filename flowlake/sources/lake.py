"""Writing and listing the raw lake."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlake.sources.landing import MAX_ROWS_PER_FILE, land_once, stream_id

def land_parquet(
    df: DataFrame,
    path: str,
    checkpoint: str | None = None,
    max_rows: int = MAX_ROWS_PER_FILE,
    drain: bool = True,
):
    """Append rows to a lake folder as Snappy Parquet, at most ``max_rows`` rows per file.

    A batch DataFrame is appended in one job. A streaming DataFrame needs ``checkpoint``: every
    micro-batch then lands exactly once and a restart continues where it stopped; the started query
    is returned. Both may fill one folder (see ``sources.landing``).
    """
    if df.isStreaming:
        if not checkpoint:
            raise ValueError("landing a stream needs a checkpoint folder")
        from flowlake.streaming.sinks import run_stream

        def land(batch: DataFrame, batch_id: int) -> None:
            land_once(batch, path, f"{stream_id(batch.sparkSession, checkpoint)}-{batch_id}", max_rows)

        return run_stream(df.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint), drain)
    land_once(df, path, max_rows=max_rows)
    return None


def organize_by_file(raw: DataFrame, path: str) -> None:
    """Write raw rows to the new folder ``path`` with a folder for each source file: ``capture=name-<file>``,
    or ``capture=unnamed`` for rows without one.

    Small parts of a file are merged before the write; a file too large for one task is split over several.
    """
    name = F.coalesce(F.concat(F.lit("name-"), "_source_file"), F.lit("unnamed"))
    rows = raw.withColumn("capture", name).hint("rebalance", "capture")
    rows.write.partitionBy("capture").option("compression", "snappy").parquet(path)


def ancestors(path_col: str = "path") -> F.Column:
    """Every ancestor folder of a path ('/a/b/c.parquet' -> ['/a/b', '/a'])."""
    parts = F.split(F.col(path_col), "/")
    n = F.size(parts)
    return F.transform(
        F.sequence(F.lit(2), n - 1), lambda k: F.array_join(F.slice(parts, 1, k), "/")
    )


def validate_files(files: DataFrame, spec_table: DataFrame, counts: DataFrame) -> DataFrame:
    """Per dataset spec: data files and bytes in its lake folder, landed rows against expected."""
    return validate_totals(listed_totals(files, spec_table), spec_table, counts)


def listed_totals(files: DataFrame, spec_table: DataFrame) -> DataFrame:
    """``folder, n_files, n_bytes`` of the lake folders from a listing of files.

    A file counts as a data file when it sits directly in the folder and its name contains
    '.parquet' (case-sensitive); bytes count files at any depth. Files are matched to folders
    by exploding each path's ancestors and equi-joining on the folder (no cross join); the spec
    table holds one row per dataset.
    """
    specs = spec_table.select(F.col("lake_path").alias("folder"))
    return (
        files.select("path", "length", F.explode(ancestors()).alias("folder"))
        .select(
            "folder",
            "length",
            F.substring_index(F.col("path"), "/", -1).alias("name"),
            (F.regexp_replace(F.col("path"), "/[^/]*$", "") == F.col("folder")).alias("direct"),
        )
        .join(F.broadcast(specs), "folder", "left_semi")
        .groupBy("folder")
        .agg(
            F.count_if(F.col("direct") & F.col("name").contains(".parquet")).alias("n_files"),
            F.sum("length").alias("n_bytes"),
        )
    )


def folder_totals(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """``folder, n_files, n_bytes`` of existing lake folders, as :func:`listed_totals` gives them.

    The file system adds up each folder itself, hidden files included; no row is made for a file.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    found = []
    for folder in folders:
        fs = path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if fs.exists(path(folder)):
            data = fs.globStatus(path(f"{folder.rstrip('/')}/*.parquet*"))
            found.append((folder, len(data), fs.getContentSummary(path(folder)).getLength()))
    return spark.createDataFrame(found, "folder string, n_files bigint, n_bytes bigint")


def validate_totals(totals: DataFrame, spec_table: DataFrame, counts: DataFrame) -> DataFrame:
    """Per dataset spec: what its folder holds (``folder, n_files, n_bytes``), landed rows against expected."""
    specs = spec_table.select("dataset", F.col("lake_path").alias("folder"), "expected_rows")
    return (
        specs.join(totals, "folder", "left")
        .join(counts, "dataset", "left")
        .select(
            "dataset",
            F.coalesce("n_files", F.lit(0)).cast("bigint").alias("n_files"),
            F.coalesce("n_bytes", F.lit(0)).cast("bigint").alias("n_bytes"),
            F.col("expected_rows").cast("bigint"),
            F.coalesce("actual_rows", F.lit(0)).cast("bigint").alias("actual_rows"),
        )
        .withColumn(
            "ok",
            F.abs(F.col("actual_rows") - F.col("expected_rows")) <= F.lit(0.05) * F.col("expected_rows"),
        )
    )


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Recursive listing of a folder (``path, length, modification_time``), metadata only.

    Uses the Hadoop file system API, which includes hidden side files ('.crc', '_SUCCESS')
    that Spark's data sources skip.
    """
    import datetime

    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(root)
    fs = p.getFileSystem(conf)
    rows = []
    if fs.exists(p):
        it = fs.listFiles(p, True)
        while it.hasNext():
            st = it.next()
            path = st.getPath().toUri().getPath()
            ts = datetime.datetime.fromtimestamp(st.getModificationTime() / 1000, datetime.timezone.utc)
            rows.append((path, int(st.getLen()), ts))
    return spark.createDataFrame(rows, "path string, length bigint, modification_time timestamp")


def reconcile_counts(counts: DataFrame, expected: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Landed rows against the rows expected per dataset: ``dataset, expected, actual, ok``.

    ``counts`` has ``dataset, actual_rows`` and ``expected`` has ``dataset, expected_rows`` (one
    row per dataset each). A dataset with nothing landed counts 0; ``ok`` holds when the actual
    count is within ``tolerance`` of the expected one.
    """
    return (
        expected.join(counts, "dataset", "left")
        .select(
            "dataset",
            F.col("expected_rows").cast("bigint").alias("expected"),
            F.coalesce("actual_rows", F.lit(0)).cast("bigint").alias("actual"),
        )
        .withColumn("ok", F.abs(F.col("actual") - F.col("expected")) <= F.lit(tolerance) * F.col("expected"))
    )


def lake_inventory(listing: DataFrame, folders: DataFrame) -> DataFrame:
    """Data files and bytes per lake folder from a file listing (``path, length``).

    ``folders`` has ``dataset, folder``. Data files sit directly in the folder with '.parquet' in
    their name; bytes count every file below the folder.
    """
    specs = folders.select("dataset", F.col("folder").alias("lake_path"), F.lit(0).cast("bigint").alias("expected_rows"))
    counts = folders.select("dataset", F.lit(0).cast("bigint").alias("actual_rows"))
    return validate_files(listing, specs, counts).select("dataset", "n_files", "n_bytes")


def list_lake(spark: SparkSession, root: str) -> DataFrame:
    """Recursive listing of a lake folder without reading any file."""
    return list_files(spark, root)
