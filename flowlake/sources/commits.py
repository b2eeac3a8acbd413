"""Batches that are written in full or not at all, and never twice.

Every attempt at a batch writes to a folder of its own. The batch counts once a marker names the attempt;
markers appear by an atomic rename that fails if the batch has one. Readers look at marked attempts only, so
parts of failed attempts and repeated batches never show. Works on any file system that Hadoop can open.
"""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

MARKERS = "_commits"


def _files(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    where = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, where, where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def write_once(df: DataFrame, folder: str, **options) -> bool:
    """Write ``df`` as the new Parquet folder ``folder``; False, without any work, if the folder exists.

    The rows are written beside it under a name that readers skip, and appear by one atomic rename.
    """
    spark = df.sparkSession
    jvm, target, fs = _files(spark, folder)
    if fs.exists(target):
        return False
    draft = f"{folder.rsplit('/', 1)[0]}/_attempt-{uuid.uuid4().hex[:12]}"
    df.write.options(**options).parquet(draft)
    return _renamed(spark, fs, jvm.org.apache.hadoop.fs.Path(draft), target)


def _renamed(spark: SparkSession, fs, source, target) -> bool:
    jvm = spark.sparkContext._jvm
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), fs.getConf())
    options = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    try:
        context.rename(source, target, options)
    except Py4JJavaError:
        if not fs.exists(target):
            raise
        return False
    return True


def is_committed(spark: SparkSession, root: str, batch: str | int) -> bool:
    _, marker, fs = _files(spark, f"{root}/{MARKERS}/{batch}")
    return fs.exists(marker)


def new_attempt(root: str, batch: str | int) -> str:
    """A folder that no other attempt uses; the caller writes the batch there."""
    return f"{root}/attempts/{batch}-{uuid.uuid4().hex[:12]}"


def commit_attempt(spark: SparkSession, root: str, batch: str | int, attempt: str) -> bool:
    """Make ``attempt`` the batch; False if another attempt is it already."""
    jvm, marker, fs = _files(spark, f"{root}/{MARKERS}/{batch}")
    draft = jvm.org.apache.hadoop.fs.Path(f"{root}/{MARKERS}/.{uuid.uuid4().hex}")
    out = fs.create(draft, False)
    out.write(bytearray(attempt.rsplit("/", 1)[-1].encode()))
    out.close()
    return _renamed(spark, fs, draft, marker)


def committed_attempts(spark: SparkSession, root: str) -> list[str]:
    """The folders of all committed batches, in order of their batch names."""
    jvm, folder, fs = _files(spark, f"{root}/{MARKERS}")
    if not fs.exists(folder):
        return []
    names = sorted((s.getPath().getName() for s in fs.listStatus(folder)), key=lambda n: (len(n), n))
    found = []
    for name in names:
        if not name.startswith("."):
            data = fs.open(jvm.org.apache.hadoop.fs.Path(folder, name))
            found.append(f"{root}/attempts/{jvm.org.apache.commons.io.IOUtils.toString(data, 'UTF-8')}")
            data.close()
    return found
