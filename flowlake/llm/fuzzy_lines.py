"""Removing lines that repeat across documents.

Lines are normalised (lower case, single spaces) and get a SimHash of their word pairs. Lines whose fingerprints
differ in at most three of 64 bits agree in one of four 16-bit blocks, on which they are joined; pairs count
as near if their edit distance is at most a fifth of the longer line. Of each group that near lines connect,
the first occurrence stays, in order of document and line. Equal lines are always found. A changed word moves many
bits of a short line's fingerprint, so most such pairs are missed; longer lines are found more often.

Everything is a built-in DataFrame function. Each occurrence gets its fingerprint; keys and links are made once
for each different line.

Defined results for odd input: blank lines always stay and belong to no group; a NULL text stays NULL; rows
that repeat a doc_id count as one document, and those with a NULL id as one too; an empty table gives an
empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlake.llm.common import documents, numbered_rows
from flowlake.llm.linking import near_groups
from flowlake.session import materialize, materialize_alone

MAX_BITS = 3
BLOCK_BITS = 16
MIN_SIMILARITY = 0.8
FEW_EDITS = (64, 512, 4096)


def normalised_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, line_no, line, node`` for every line with a word; equal lines have equal nodes."""
    spaces = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"  # all but single spaces
    # Normalised inside the array: after posexplode, the filter and each column would do it again.
    lines = F.transform(F.split("text", "\n"), lambda line: F.lower(F.trim(F.regexp_replace(line, spaces, F.lit(" ")))))
    lines = docs.select("doc_id", F.posexplode(lines).alias("line_no", "line"))
    return lines.where("line != ''").withColumn("node", F.xxhash64("line"))


def _majority(lane: int) -> Column:
    """Each bit that more than half of the numbers in column ``pairs`` have.

    A sum counts one bit in each lane of ``lane`` bits. Lanes start so far below a power of two that a majority
    reaches it. That holds for fewer than ``2 ** (lane - 1) - 1`` numbers.
    """
    ones = sum(1 << at for at in range(0, 64, lane))
    start = F.expr(f"({(1 << (lane - 2)) - 1} - size(pairs) div 2) * {ones}L")
    bits = lambda number, at: F.shiftrightunsigned(number, at).bitwiseAND(F.lit(ones))
    sign = F.lit(0).cast("long")
    for k in range(lane):
        count = F.aggregate("pairs", start, lambda n, h: n + bits(h, k))
        sign = sign.bitwiseOR(F.shiftleft(bits(count, lane - 2), k))
    return sign


def with_signs(lines: DataFrame) -> DataFrame:
    """Add ``sign``: each bit of a fingerprint is the majority of that bit in the hashes of the line's pairs of
    neighbouring words. (Single words would not do: the few most frequent ones would decide most bits.)
    """
    pairs = "transform(sequence(0, greatest(size(w) - 2, 0)), k -> xxhash64(w[k], get(w, k + 1)))"
    x = lines.withColumn("w", F.split("line", " ")).withColumn("pairs", F.expr(pairs))
    return x.withColumn("sign", F.when(F.size("pairs") < 127, _majority(8)).otherwise(_majority(32))).drop("w", "pairs")


def _close(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b)) <= MAX_BITS


def line_groups(docs: DataFrame) -> DataFrame:
    """``doc_id, line_no, group, kept`` for every line with a word.

    The documents are read three times, so that only texts of lines to be compared are written.
    """
    lines = materialize(with_signs(normalised_lines(docs)).drop("line"), "lines")
    signs = materialize(lines.select("node", "sign").distinct(), "line_signs")
    blocks = [F.expr(f"{k} * 65536L + (shiftrightunsigned(sign, {k * BLOCK_BITS}) & 65535)") for k in range(64 // BLOCK_BITS)]

    def similar(pairs: DataFrame) -> DataFrame:
        pairs = materialize(pairs, "line_pairs")
        wanted = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
        texts = normalised_lines(docs).select("node", "line").join(wanted, "node", "left_semi")
        texts = texts.groupBy("node").agg(F.max("line").alias("line"))
        texts = materialize(texts, "line_texts")
        x = pairs.join(texts.toDF("a", "line_a"), "a").join(texts.toDF("b", "line_b"), "b")
        edits = f"cast(floor({1 - MIN_SIMILARITY:.3f} * greatest(char_length(line_a), char_length(line_b))) as int)"
        # The cost grows with the limit, and most near lines differ by few edits: higher limits are for the rest.
        limits = [*(f"least({edits}, {few})" for few in FEW_EDITS), edits]
        return x.where(F.expr(" or ".join(f"levenshtein(line_a, line_b, {n}) >= 0" for n in limits))).select("a", "b")

    keyed = signs.select(F.explode(F.array(*blocks)).alias("key"), "node", "sign")
    near = materialize_alone(docs.sparkSession, lambda: near_groups(keyed, _close, similar), "line_groups")
    places = lines.select("doc_id", "line_no", "node").join(near, "node", "left")
    places = materialize(places.select("doc_id", "line_no", F.coalesce("component", "node").alias("group")), "line_places")
    first = places.groupBy("group").agg(F.min(F.struct("doc_id", "line_no")).alias("first"))
    kept = F.struct("doc_id", "line_no").eqNullSafe(F.col("first"))
    return places.join(first, "group").select("doc_id", "line_no", "group", kept.alias("kept"))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, n_lines, dropped``: lines with a word, and the numbers (from 0) of those that repeat others."""
    dropped = F.sort_array(F.collect_list(F.when(~F.col("kept"), F.col("line_no"))))
    numbers = [F.count(F.lit(1)).alias("n_lines"), dropped.alias("dropped")]
    return materialize_alone(docs.sparkSession, lambda: line_groups(docs).groupBy("doc_id").agg(*numbers), "repeated_lines")


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents with repeated lines cut from their texts; other columns stay as they are.

    Each row is a document of its own here, whatever its doc_id.
    """
    rows = numbered_rows(docs)
    found = repeated_lines(rows.select(F.struct("doc.doc_id", "row").alias("doc_id"), "doc.text"))
    packed = rows.join(found.where(F.size("dropped") > 0).select("doc_id.row", "dropped"), "row", "left")
    left = F.expr("array_join(filter(split(doc.text, '\\n'), (line, k) -> not array_contains(dropped, k)), '\\n')")
    text = F.when(F.col("dropped").isNull(), F.col("doc.text")).otherwise(left)
    return packed.select(*(text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns))


def document_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated lines of every document that has a line."""
    return repeated_lines(documents(spark, tables_dir))
