"""Token counts by source, language and tokenizer, kept up to date by signed changes.

A ledger is a folder of committed batches. A batch holds one row for each document that it adds (sign 1) or
takes away (sign -1); a revised document is taken away with its old count and added with its new one. Totals
are sums of signed rows and stored with each batch, so that reading them never touches documents.

A batch id is committed once: repeating a batch, after a failure or by mistake, changes nothing. Unfinished
attempts are never read.

Defined results for odd input: NULL and empty texts have no tokens but count as documents; NULL sources and
languages are groups of their own; repeated rows count as often as they occur; an empty batch is committed
and changes nothing.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlake.llm.common import documents
from flowlake.llm.training_order import load_vocabulary, vocabulary_path
from flowlake.session import scratch_path
from flowlake.sources.commits import commit_attempt, committed_attempts, is_committed, new_attempt

GROUP = ["source", "lang", "tokenizer"]
CHANGES = "doc_id long, source string, lang string, tokenizer string, n_tokens long, sign int"
TOTALS = "source string, lang string, tokenizer string, n_docs long, n_tokens long"


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id, source, lang, tokenizer, n_tokens``; the tokenizer is named after its vocabulary file."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_vocabulary(vocabulary)
        for batch in batches:
            n = [len(encoding.encode_ordinary(text.as_py() or "")) for text in batch.column(3)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(n, pa.int64())], ["doc_id", "source", "lang", "n_tokens"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source", "lang", "text")
    counted = rows.mapInArrow(run, "doc_id long, source string, lang string, n_tokens long")
    return counted.withColumn("tokenizer", F.lit(os.path.basename(vocabulary)))


def _read(spark: SparkSession, ledger: str, table: str, schema: str) -> DataFrame:
    paths = [f"{a}/{table}" for a in committed_attempts(spark, ledger)]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def current_counts(spark: SparkSession, ledger: str) -> DataFrame:
    """The documents that the ledger holds now: ``doc_id, source, lang, tokenizer, n_tokens, copies``."""
    rows = _read(spark, ledger, "changes", CHANGES)
    return rows.groupBy("doc_id", *GROUP, "n_tokens").agg(F.sum("sign").alias("copies")).where("copies != 0")


def totals(spark: SparkSession, ledger: str) -> DataFrame:
    """``source, lang, tokenizer, n_docs, n_tokens`` over all committed batches."""
    sums = _read(spark, ledger, "totals", TOTALS).groupBy(*GROUP).agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens"))
    return sums.where("n_docs != 0")


def commit_batch(ledger: str, batch: str, docs: DataFrame, vocabulary: str, deleted: DataFrame | None = None) -> bool:
    """Add or revise ``docs`` and take away the documents in ``deleted`` (``doc_id``).

    Counts of other tokenizers stay. False, without any work, if the batch was committed before.
    """
    spark = docs.sparkSession
    if is_committed(spark, ledger, batch):
        return False
    attempt = new_attempt(ledger, batch)
    new = count_tokens(docs, vocabulary).withColumn("sign", F.lit(1))
    touched = docs.select("doc_id") if deleted is None else docs.select("doc_id").union(deleted.select("doc_id"))
    same = F.col("old.doc_id").eqNullSafe(F.col("touched.doc_id"))
    old = current_counts(spark, ledger).where(F.col("tokenizer") == os.path.basename(vocabulary)).alias("old")
    old = old.join(touched.distinct().alias("touched"), same, "left_semi").withColumn("sign", -F.col("copies"))
    columns = [c.split()[0] for c in CHANGES.split(", ")]
    changes = new.select(columns).union(old.select(columns)) if committed_attempts(spark, ledger) else new.select(columns)
    changes.withColumn("sign", F.col("sign").cast("int")).write.parquet(f"{attempt}/changes")
    written = spark.read.schema(CHANGES).parquet(f"{attempt}/changes")
    sums = written.groupBy(*GROUP).agg(F.sum("sign").cast("long").alias("n_docs"), F.sum(F.col("sign") * F.col("n_tokens")).alias("n_tokens"))
    sums.write.parquet(f"{attempt}/totals")
    return commit_attempt(spark, ledger, batch, attempt)


def document_token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token totals of all documents, committed to a new ledger as one batch."""
    ledger = scratch_path(spark, "token_ledger")
    commit_batch(ledger, "documents", documents(spark, tables_dir), vocabulary_path())
    return totals(spark, ledger)
