"""Session-level helpers: where jobs keep intermediate tables, and how they materialise them.

Intermediate tables live under the folder the cluster names in ``spark.checkpoint.dir`` (a shared
file system on a cluster). Session settings are left as they were.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from flowlake.sources.commits import _files

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Folders of the intermediate tables that the innermost running ``materialize_alone`` has to delete.
_intermediate: ContextVar[list[str] | None] = ContextVar("intermediate", default=None)


def work_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, without a trailing slash."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a shared folder (HDFS, S3, ...) "
            "so jobs can keep intermediate tables that survive executor loss"
        )
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job step."""
    return f"{work_root(spark)}/flowlake/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str, path: str | None = None, **options: object) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and read it back.

    This cuts the lineage (a lost executor never recomputes the upstream plan), lets every later
    step reuse the result, and keeps Parquet statistics for pushdown and join planning. ``options`` are
    for the Parquet writer.
    """
    spark = df.sparkSession
    target = path or scratch_path(spark, name)
    if path is None and (tables := _intermediate.get()) is not None:
        tables.append(target)
    df.write.mode("errorifexists").options(**options).parquet(target)
    return spark.read.parquet(target)


def materialize_alone(spark: SparkSession, make: Callable[[], DataFrame], name: str) -> DataFrame:
    """Materialise what ``make`` returns, then delete every table that it materialised on the way.

    Meanwhile shuffle files go as soon as the query that wrote them ends, not when the driver next happens to
    collect its garbage. So a job of many steps needs the disk space of its largest step, not of all together.
    """
    target, tables, before = scratch_path(spark, name), [], spark.conf.get(FREE_SHUFFLES, "false")
    if (outer := _intermediate.get()) is not None:
        outer.append(target)
    running = _intermediate.set(tables)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        make().write.parquet(target)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
        _intermediate.reset(running)
        for table in tables:
            _, folder, files = _files(spark, table)
            files.delete(folder, True)
    return spark.read.parquet(target)
