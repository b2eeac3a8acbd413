"""Scores of texts under a language model of bytes, beside those of their words alone.

1. One pass over the training documents counts words and byte sequences; Spark adds the counts up.
2. The context tree is built in parts that share no long context (``context_tree``).
3. Passes over all documents add up the log10 probabilities of their bytes. The model is broadcast in slices
   of bounded size, each for some contexts and with a pass of its own, so that no machine holds all of a large one.
4. Words are scored by their counts: frequent ones from a bounded table, the many rare ones by a join.

Texts are scored as their words (runs other than ASCII white space, A-Z lower-cased) with single spaces and
an end mark. Defined results for odd input: NULL and blank texts are an end mark alone; repeated rows are
trained on and scored each; without training documents every bit is one half; an empty table gives an empty
result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from flowlake.llm import context_tree as tree
from flowlake.llm.common import documents
from flowlake.session import materialize

COUNTED_BYTES, SCORED_BYTES = 4 << 20, 1 << 19
FREQUENT_WORDS = 1_000_000
SLICE_NODES = 3_000_000
PART_GRAMS = 500_000
GRAM, WORD, NODE = 0, 1, 2


def _units(batches: Iterator[pa.RecordBatch], text_bytes: int) -> Iterator[tuple[pa.RecordBatch, list[list[bytes]]]]:
    """Slices of the batches with about ``text_bytes`` of text, and the words of each text (last column)."""
    for batch in batches:
        start = size = 0
        words: list[list[bytes]] = []
        for k, text in enumerate(batch.column(batch.num_columns - 1)):
            words.append((text.as_py() or b"").lower().split())
            size += len(text.as_py() or b"")
            if size >= text_bytes or k == batch.num_rows - 1:
                yield batch.slice(start, k + 1 - start), words
                start, size, words = k + 1, 0, []


def _word_hashes(words) -> np.ndarray:
    return np.array([xxh64_intdigest(w) for w in words], np.uint64).view(np.int64)


def _added(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, at = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    return keys, np.bincount(at, np.concatenate([n for _, n in parts]), len(keys)).astype(np.int64)


def corpus_counts(docs: DataFrame) -> DataFrame:
    """``kind, key, n``: how often each byte sequence and each word (hashed) occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, list] = {GRAM: [], WORD: []}

        def emptied() -> Iterator[pa.RecordBatch]:
            for kind, parts in found.items():
                if parts:
                    keys, n = _added(parts)
                    for k in range(0, len(keys), 100_000):
                        columns = [np.full(len(keys[k : k + 100_000]), kind, np.int32), keys[k : k + 100_000], n[k : k + 100_000]]
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["kind", "key", "n"])
                    parts.clear()

        for _, words in _units(batches, COUNTED_BYTES):
            grams, _ = tree.buffer_grams([b" ".join(w) for w in words])
            found[GRAM].append(np.unique(grams, return_counts=True))
            counted = Counter(w for text in words for w in text)
            found[WORD].append((_word_hashes(counted), np.fromiter(counted.values(), np.int64, len(counted))))
            if sum(len(k) for k, _ in found[GRAM]) > 8_000_000:
                yield from emptied()
        yield from emptied()

    rows = docs.select(F.col("text").cast("binary")).mapInArrow(run, "kind int, key long, n long")
    return rows.groupBy("kind", "key").agg(F.sum("n").alias("n"))


def _subtrees(grams: DataFrame, parts: int, build: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Apply ``build`` to parts of the grams that hold all those with the same two bytes before the last."""
    context = F.expr("shiftright(key, 8) & 65535")
    return grams.groupBy(F.pmod(F.xxhash64(context), F.lit(parts)).alias("part")).applyInPandas(build, schema)


def train(counts: DataFrame) -> DataFrame:
    """``kind, context, key, value``: log10 probabilities of known grams, and the log odds of a one at each node."""
    spark = counts.sparkSession
    grams = counts.where(F.col("kind") == GRAM)
    parts = grams.count() // PART_GRAMS + 8

    def split_nodes(pdf: pd.DataFrame) -> pd.DataFrame:
        top = tree.subtree(pdf["key"].to_numpy(), pdf["n"].to_numpy())[0][-1]
        return pd.DataFrame({"key": top.key, "zeros": top.zeros, "ones": top.ones, "log_weighted": top.log_weighted})

    # At most 255 nodes for each pair of bytes.
    split = _subtrees(grams, parts, split_nodes, "key long, zeros double, ones double, log_weighted double").toPandas()
    split = split.sort_values("key")
    columns = [split[c].to_numpy() for c in ("key", "zeros", "ones")]
    top = tree.top_levels(tree.Level(tree.SPLIT_DEPTH, *columns, np.ones(len(split)), split["log_weighted"].to_numpy()))
    shared = spark.sparkContext.broadcast(top[-1])

    def values(pdf: pd.DataFrame) -> pd.DataFrame:
        gram = pdf["key"].to_numpy()
        levels, leaf = tree.subtree(gram, pdf["n"].to_numpy())
        mixed = tree.mix_down(levels, shared.value)
        one = mixed[-1].one()[leaf].reshape(8, -1)
        bits = np.stack([gram >> 7 - j & 1 for j in range(8)])
        out = [(GRAM, gram, gram >> 8, np.log10(np.where(bits, one, 1 - one)).sum(axis=0))]
        out += [(NODE, tree.tagged(tree.SPLIT_DEPTH + k, m.key), m.key >> 8, m.log_odds()) for k, m in enumerate(mixed)]
        frames = [pd.DataFrame({"kind": kind, "context": c & 65535, "key": key, "value": v}) for kind, key, c, v in out]
        return pd.concat(frames)

    schema = "kind int, context int, key long, value float"
    rows = [pd.DataFrame({"kind": NODE, "context": -1, "key": tree.tagged(d, m.key), "value": m.log_odds()}) for d, m in enumerate(top)]
    return _subtrees(grams, parts, values, schema).union(spark.createDataFrame(pd.concat(rows), schema))


def _slice_of(context: np.ndarray, slices: int) -> np.ndarray:
    return (context * 40503 >> 4) % slices


def _model_slice(model: DataFrame, k: int, slices: int) -> tuple[np.ndarray, ...]:
    """Keys and values of the grams, then of the nodes, that slice ``k`` needs."""
    mine = model.where((F.col("context") == -1) | (F.expr(f"shiftright(context * 40503L, 4) % {slices}") == k))
    columns = []
    for kind in (GRAM, NODE):
        part = mine.where(F.col("kind") == kind).select("key", "value").toArrow()
        columns += [part.column("key").to_numpy(), part.column("value").to_numpy()]
    return tuple(columns)


def _frequent(words: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """The least count for which FREQUENT_WORDS words at most are as frequent, and these words with their counts."""
    steps = words.groupBy(F.expr("cast(floor(log2(n)) as int)").alias("power")).count().orderBy(F.desc("power")).collect()
    least, total = 1 << 62, 0
    for r in steps:
        total += r["count"]
        if total > FREQUENT_WORDS:
            break
        least = 1 << r["power"]
    table = words.where(F.col("n") >= least).select("key", "n").toArrow()
    key, n = table.column("key").to_numpy(), table.column("n").to_numpy()
    order = np.argsort(key)
    return least, key[order], n[order]


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Train on the documents for which ``training`` holds, and score all.

    Returns ``doc_id, trained_on, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte``;
    scores are log10 probabilities. The words' score gives a word seen c times (c + 1) / (N + V + 1), with N
    words and V different ones in training, end marks included.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), training.alias("trained_on"), F.col("text").cast("binary").alias("text"))
    chosen = rows.where("trained_on")
    counts = materialize(corpus_counts(chosen), "corpus_counts")
    words = counts.where(F.col("kind") == WORD).select("key", "n")
    ends = chosen.count()
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("v")).first()
    n_train, share = total.n + ends, np.log10(total.n + ends + total.v + (ends > 0) + 1)
    least, frequent, frequent_n = _frequent(words)
    model = materialize(train(counts), "context_tree")
    slices = model.where(F.col("kind") == NODE).count() // SLICE_NODES + 1
    rows = rows.select(F.monotonically_increasing_id().alias("row"), "*")
    if slices > 1:  # written, so that a row has the same number in each slice
        rows = materialize(rows, "numbered_texts")
    scores = None
    for k in range(slices):
        shared = spark.sparkContext.broadcast((_model_slice(model, k, slices), *((frequent, frequent_n) if k == 0 else (frequent[:0], frequent_n[:0]))))

        def run(batches: Iterator[pa.RecordBatch], k=k, shared=shared) -> Iterator[pa.RecordBatch]:
            arrays, frequent, frequent_n = shared.value
            lm = tree.Model(*arrays)
            for batch, words in _units(batches, SCORED_BYTES):
                grams, start = tree.buffer_grams([b" ".join(w) for w in words])
                if slices > 1:
                    mine = _slice_of(grams >> 8 & 65535, slices) == k
                    log = np.zeros(len(grams))
                    log[mine] = lm.log10(grams[mine])
                else:
                    log = lm.log10(grams)
                score = np.add.reduceat(log, start)
                size = np.diff(np.append(start, len(grams)))
                columns = [*batch.columns[:3], pa.array(size), pa.array(score)]
                columns += _word_columns(words if k == 0 else [[]] * len(words), frequent, frequent_n)
                yield pa.RecordBatch.from_arrays(columns, names)

        names = ["row", "doc_id", "trained_on", "n_bytes", "score", "n_words", "n_known", "word_logs", "rare"]
        part = rows.mapInArrow(
            run,
            "row long, doc_id long, trained_on boolean, n_bytes long, score double, n_words long, n_known long, word_logs double, rare array<long>",
        ).withColumn("slice", F.lit(k))
        part = materialize(part, "text_scores")
        shared.destroy()
        scores = part if scores is None else scores.union(part)
    rare = scores.where("slice = 0").select("row", F.explode("rare").alias("key")).join(words.where(F.col("n") < least), "key")
    rare = rare.groupBy("row").agg(F.count(F.lit(1)).alias("rare_known"), F.sum(F.log10(F.col("n") + 1)).alias("rare_logs"))
    out = scores.where("slice = 0").drop("rare", "slice").join(rare, "row", "left")
    if slices > 1:
        more = scores.where("slice > 0").groupBy("row").agg(F.sum("score").alias("more"))
        out = out.join(more, "row").withColumn("score", F.col("score") + F.col("more"))
    zero = lambda c: F.coalesce(F.col(c), F.lit(0))
    end = float(np.log10(ends + 1))
    return out.select(
        "doc_id",
        "trained_on",
        (F.col("n_words") + 1).alias("n_tokens"),
        (F.col("n_known") + zero("rare_known") + int(ends > 0)).alias("n_known"),
        F.lit(n_train).cast("long").alias("train_tokens"),
        (F.col("word_logs") + zero("rare_logs") + end - (F.col("n_words") + 1) * float(share)).alias("base_score"),
        "score",
        (-F.col("score") / F.lit(float(np.log10(2))) / F.col("n_bytes")).alias("bits_per_byte"),
    )


def _word_columns(words: list[list[bytes]], frequent: np.ndarray, frequent_n: np.ndarray) -> list[pa.Array]:
    """For each text: words, frequent ones, the sum of their log10(count + 1), and the hashes of all others."""
    ids: dict[bytes, int] = {}
    at = np.array([ids.setdefault(w, len(ids)) for text in words for w in text], np.int64)
    n = np.array([len(text) for text in words], np.int64)
    key = _word_hashes(ids)
    where = np.searchsorted(frequent, key).clip(0, max(0, len(frequent) - 1))
    known = frequent[where] == key if len(frequent) else np.zeros(len(key), bool)
    logs = np.zeros(len(key))
    logs[known] = np.log10(frequent_n[where[known]] + 1)
    text = np.repeat(np.arange(len(words)), n)
    hit = known[at]
    rare = np.bincount(text[~hit], minlength=len(words))
    offsets = pa.array(np.concatenate([[0], np.cumsum(rare)]).astype(np.int32))
    sums = [np.bincount(text[hit], minlength=len(words)), np.bincount(text, logs[at], len(words))]
    return [pa.array(n), pa.array(sums[0].astype(np.int64)), pa.array(sums[1].astype(np.float64)), pa.ListArray.from_arrays(offsets, pa.array(key[at[~hit]]))]


def text_scores(spark: SparkSession, tables_dir: str, fold: int = 2) -> DataFrame:
    """Scores of all documents, learned from those outside one of seven folds."""
    remainder = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7
    scored = score_texts(documents(spark, tables_dir), F.coalesce(remainder != fold, F.lit(True)))
    return scored.withColumn("held_out", ~F.col("trained_on")).drop("trained_on")
