"""From raw documents to training data: the stages in order.

Each stage reads a stored table, the documents or what the stage before left of them, and its result is written
before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowlake.llm import decontamination, fuzzy_simhash, quality_rules, source_mix, training_order
from flowlake.llm.common import documents
from flowlake.session import materialize_alone
from flowlake.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that fail the quality rules go."""
    return quality_rules.keep_good_documents(docs, stored=True)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates stays."""
    return fuzzy_simhash.keep_one_of_each(docs, stored=True)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item go."""
    return decontamination.keep_clean_documents(docs, read_table(spark, tables_dir, "benchmark"), stored=True)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often, and in the order, that the target weights of their sources ask for."""
    return source_mix.in_mixed_order(docs, stored=True)


def tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token sequences are written in training order; where each document went."""
    return training_order.in_training_order(docs)


STAGES = [
    ("quality rules", quality),
    ("near-duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_leaks),
    ("source mix", mix),
    ("training order", tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; the result of the last one. What a stage left goes once the next has read it."""

    def after(n: int) -> DataFrame:
        if not n:
            return documents(spark, tables_dir)
        name, stage = STAGES[n - 1]
        return materialize_alone(spark, lambda: stage(spark, after(n - 1), tables_dir), name.replace(" ", "_"))

    return after(len(STAGES))
