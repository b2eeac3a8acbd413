"""Repeated preparation under one folder: each run's results replace those of the run before.

A run writes its snapshots, reports and training table to a folder of its own. They take effect together, once
one marker names that folder, so readers see either the old results or the new ones, also if a run fails.
Earlier results stay on disk for whoever still reads them, until the owner of the folder removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowlake.plans.prepare import run_prepare_training_set
from flowlake.sources.commits import commit_attempt, committed_attempts, new_attempt


def refresh_prepared(spark: SparkSession, unsw_path: str, cic_path: str, root: str, **options) -> dict[str, DataFrame]:
    """Prepare the training table from the whole lake as the new current results of ``root``.

    Attack rows are repeated by the hash rule, so that equal input gives equal rows; ``options`` are those of
    ``run_prepare_training_set``. Fails if another run finished meanwhile, whose results then stay.
    """
    root = root.rstrip("/")
    run = len(committed_attempts(spark, root)) + 1
    folder = new_attempt(root, run)
    out = run_prepare_training_set(
        spark, unsw_path, cic_path, f"{folder}/training_set", f"{folder}/stages",
        reports_dir=f"{folder}/reports", **{"method": "hash"} | options,
    )
    if not commit_attempt(spark, root, run, folder):
        raise RuntimeError(f"another preparation under {root} finished first; run this one again")
    return out


def read_prepared(spark: SparkSession, root: str, name: str = "training_set") -> DataFrame:
    """The current ``training_set``, or a snapshot or report such as ``stages/clean_unsw``."""
    done = committed_attempts(spark, root.rstrip("/"))
    if not done:
        raise FileNotFoundError(f"no finished preparation under {root}")
    return spark.read.parquet(f"{done[-1]}/{name}")
