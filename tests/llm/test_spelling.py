"""Spelling groups against a plain edit-distance comparison of all words."""

import random

from pyspark.sql import functions as F

from flowlake.llm.spelling import document_words, near_words, spelling_groups


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(counts: dict[str, int]) -> dict:
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: b if b and counts[b] >= 2 * counts[w] else None for w, b in best.items()}

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), n, len(near[w]), counts[form[w]] if form[w] else None) for w, n in counts.items()}


def grouped(spark, counts: dict[str, int], **options) -> dict:
    rows = spark.createDataFrame(list(counts.items()), "word string, n int")
    words = rows.select(F.explode(F.array_repeat("word", F.col("n"))).alias("word"))
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_groups(words, **options).collect()}


def test_equal_to_comparing_all_words(spark):
    rng = random.Random(5)
    words = {"".join(rng.choices("abé", k=rng.randint(5, 8))) for _ in range(400)}
    counts = {w: rng.randint(3, 40) for w in words}
    assert grouped(spark, counts) == expected(counts)
    # Files of more than 20 words are cut into blocks, which must find the same.
    assert grouped(spark, counts, block_words=20) == expected(counts)


def test_chains_ties_and_long_words(spark):
    long = "x" * 3000
    counts = {"aaaaa": 3, "aaaab": 6, "aaabb": 12, "aabbb": 24, "abbbb": 48, "zzzzz": 3, "zzzzy": 6, "zzzzx": 6, long: 9, long + "y": 3}
    got = grouped(spark, counts)
    assert got == expected(counts)
    assert got["aaaaa"][:2] == ("aaaab", "abbbb")
    assert got["zzzzz"][0] == "zzzzx"
    assert got[long + "y"][0] == long


def test_words_of_odd_documents(spark):
    rows = [(1, "Été ÉTÉ x1y"), (1, "Été"), (2, None), (None, ""), (3, "a" * 100_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("word", F.lit("other"))
    got = sorted((r.doc_id, r.word) for r in document_words(docs).collect())
    assert got == sorted([(1, "Été"), (1, "ÉtÉ"), (1, "x"), (1, "y"), (1, "Été"), (3, "a" * 100_000)])


def test_empty(spark):
    empty = spark.createDataFrame([], "word string")
    assert spelling_groups(empty).collect() == []
    assert near_words(spark.createDataFrame([("alone", 3)], "word string, n long")).collect() == []
