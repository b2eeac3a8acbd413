"""Output folders whose contents a run replaces.

New contents are written beside their folders and put in place together at the end, each by a rename. A run that
fails before leaves all folders as they were; if a rename fails, those before it are undone. Nothing is deleted:
what stood in a folder is kept next to it under ``_replaced-<run>``, until its owner removes it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from flowlake.sources.commits import _files


class Replacement:
    """The folders that one run replaces."""

    def __init__(self, spark: SparkSession):
        self.spark, self.run, self.targets = spark, uuid.uuid4().hex[:12], []

    def _beside(self, target: str, kind: str) -> str:
        parent, name = target.rstrip("/").rsplit("/", 1)
        return f"{parent}/_{kind}-{self.run}/{name}"

    def write(self, df: DataFrame, target: str) -> DataFrame:
        """Write what will stand at ``target``; until :meth:`publish` only the returned table reads it."""
        draft = self._beside(target, "draft")
        df.write.parquet(draft)
        self.targets.append(target.rstrip("/"))
        return self.spark.read.parquet(draft)

    def publish(self) -> None:
        """Put everything written in place."""
        old = [target for target in self.targets if self._is_table(target)]
        done: list[tuple[str, str]] = []
        try:
            for target in self.targets:
                if target in old:
                    self._rename(target, self._beside(target, "replaced"), done)
                self._rename(self._beside(target, "draft"), target, done)
        except Exception:
            for source, target in reversed(done):
                self._rename(target, source, [])
            raise

    def _is_table(self, target: str) -> bool:
        """Whether a table stands at ``target``; an error if anything else does."""
        _, path, fs = _files(self.spark, target)
        if not fs.exists(path):
            return False
        names = [s.getPath().getName() for s in fs.listStatus(path)] if fs.getFileStatus(path).isDirectory() else ["a file"]
        other = [name for name in names if not name.startswith(("part-", "_", "."))]
        if other:
            raise ValueError(f"{target} holds {other[0]} and is not replaced: it isn't a table that Spark wrote")
        return True

    def _rename(self, source: str, target: str, done: list[tuple[str, str]]) -> None:
        _, to, fs = _files(self.spark, target)
        fs.mkdirs(to.getParent())
        if not fs.rename(_files(self.spark, source)[1], to):
            raise RuntimeError(f"{source} could not be renamed to {target}")
        done.append((source, target))


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the new contents of ``path`` and return it read back."""
    new = Replacement(df.sparkSession)
    new.write(df, path)
    new.publish()
    return df.sparkSession.read.parquet(path)
