"""Quality rules whose cut-offs follow the data: quantile sketches per language and source.

Every document is measured with built-in functions (``measure_texts``). For each language and source
a KLL quantile sketch summarises each measure; merged sketches do so for each language and for all
documents. Fences around the middle of each distribution then decide which documents stay (``judge``).

A fence must hold though a large part of a source is junk. It therefore has two forms: a strict one around
the median, whose spread is that of the narrower half of the middle, so that junk on one side doesn't widen
it; and a loose one beyond the outer quartiles. A source gets its loose fence as far as the fence of its
language allows, and its strict one at least; a language is bounded by all documents in the same way. Small
groups take the fence of their language, and small languages that of all documents.

Defined results for odd input: a NULL or blank text has no words and fails the base rules; NULL
languages and sources form groups of their own; repeated rows are judged alike, each on its own; an
empty table gives an empty result. Input columns other than those read are carried along, and a
column with the name of a result is replaced by the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlake.llm.common import documents, numbered_rows
from flowlake.session import materialize, materialize_alone

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

#: Measure -> (how far beyond the middle the fence lies, in quartile distances, and at least by how much).
FENCES = {
    "symbols_per_word": (3.0, 0.10),
    "dup_line_share": (3.0, 0.34),
    "repeat_share": (3.0, 0.34),
    "chars_per_word": (12.0, 2.0),
}
TWO_SIDED = {"chars_per_word"}

_HASHES = "if(_n < 3, cast(array() as array<bigint>), transform(sequence(0, _n - 3), i -> xxhash64(_words[i], _words[i + 1], _words[i + 2])))"
#: Each window as one number, its hash above its position; none for a text in which no window repeats.
_WINDOWS = "if(size(array_distinct(_hashes)) = size(_hashes), cast(array() as array<bigint>), sort_array(transform(_hashes, (h, i) -> (h & _high) | i)))"
#: Two neighbours hold the same window if they differ in their positions alone.
_REPEATED = "filter(_windows, (x, k) -> coalesce(((x ^ get(_windows, k + 1)) & _high) = 0, false) or coalesce(((x ^ get(_windows, k - 1)) & _high) = 0, false))"


def measure_texts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_lines, n_dup_lines and n_repeat_words.

    A word is a run of characters other than ASCII white space. Repeated words are those covered by a
    three-word window that occurs more than once in the text. Windows are sorted as one number each,
    hash above position, so that equal ones meet without comparing all pairs: n log n for any length.
    """
    x = docs.withColumn("_text", F.coalesce(F.col(text), F.lit("")))
    x = x.withColumn("_words", F.array_remove(F.split("_text", r"[\x20\x09-\x0D]+"), ""))
    x = x.withColumn("_lines", F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
    x = x.withColumn("_n", F.size("_words")).withColumn("_high", F.expr("shiftleft(-1L, length(bin(_n)))"))
    x = x.withColumn("_hashes", F.expr(_HASHES)).withColumn("_windows", F.expr(_WINDOWS))
    x = x.withColumn("_at", F.expr(f"sort_array(transform({_REPEATED}, x -> x & ~_high))"))
    covered = "aggregate(transform(_at, (p, k) -> least(3L, coalesce(get(_at, k + 1) - p, 3L))), 0L, (a, b) -> a + b)"
    measures = {
        "n_words": F.col("_n").cast("long"),
        "word_chars": F.char_length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.regexp_count("_text", F.lit("[#*$%&|<>]")).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": F.expr(covered),
    }
    return x.withColumns(measures).drop("_text", "_words", "_lines", "_n", "_high", "_hashes", "_windows", "_at")


def _shares(df: DataFrame) -> DataFrame:
    per = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))
    return df.withColumns(
        {
            "symbols_per_word": per("n_symbols", "n_words"),
            "dup_line_share": per("n_dup_lines", "n_lines"),
            "repeat_share": per("n_repeat_words", "n_words"),
            "chars_per_word": per("word_chars", "n_words"),
            "base_failed": (F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")),
        }
    )


def thresholds(measured: DataFrame, lang: str = "lang", source: str = "source", min_docs: int = 200) -> DataFrame:
    """One row per language and source: ``<measure>_low`` and ``<measure>_high``.

    Documents that fail the base rules don't shape the fences. A group of fewer than ``min_docs``
    documents has no fence of its own.
    """
    sketch = [F.kll_sketch_agg_double(m).alias(m) for m in FENCES]
    merge = lambda tag: [F.kll_merge_agg_double(m).alias(f"{m}_{tag}") for m in FENCES]
    groups = measured.groupBy(F.col(lang).alias("_lang"), F.col(source).alias("_source"))
    ok = measured.where(~F.col("base_failed")).groupBy(F.col(lang).alias("_lang"), F.col(source).alias("_source"))
    own = ok.agg(F.count(F.lit(1)).alias("_docs"), *sketch)
    own = materialize(own, "quality_sketches")
    langs = own.groupBy(F.col("_lang").alias("_l")).agg(F.sum("_docs").alias("_lang_docs"), *merge("lang"))
    every = own.agg(F.sum("_docs").alias("_all_docs"), *merge("all"))
    same = F.col("g._lang").eqNullSafe(F.col("o._lang")) & F.col("g._source").eqNullSafe(F.col("o._source"))
    x = groups.agg(F.count(F.lit(1)).alias("_rows")).alias("g").join(own.alias("o"), same, "left")
    x = x.select("g._lang", "g._source", "_docs", *FENCES)
    x = x.join(langs, F.col("_lang").eqNullSafe(F.col("_l")), "left").join(F.broadcast(every), how="left")
    out = []
    for m, (reach, least) in FENCES.items():
        low = high = F.lit(None).cast("double")
        sketches = [F.col(f"{m}_all"), F.when(F.col("_lang_docs") >= min_docs, F.col(f"{m}_lang")), F.when(F.col("_docs") >= min_docs, F.col(m))]
        for k, s in enumerate(sketches):  # each bounds the next; greatest and least skip the NULLs of small groups
            q1, q2, q3 = (F.kll_sketch_get_quantile_double(s, F.lit(q)) for q in (0.25, 0.5, 0.75))
            strict = F.greatest(2 * reach * F.least(q2 - q1, q3 - q2), F.lit(least))
            loose = F.greatest(reach * (q3 - q1), F.lit(least))
            low = F.least(q2 - strict, F.greatest(q1 - loose, low)) if k else q2 - strict
            high = F.greatest(q2 + strict, F.least(q3 + loose, high)) if k else q2 + strict
        out += [low.alias(f"{m}_low"), high.alias(f"{m}_high")]
    return x.select("_lang", "_source", *out)


def judge(measured: DataFrame, lang: str = "lang", source: str = "source", min_docs: int = 200) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to documents measured by ``measure_texts``.

    The measured rows are written once, so that texts are not measured again for the second pass.
    """
    x = materialize(_shares(measured), "quality_measures")
    t = materialize(thresholds(x, lang, source, min_docs), "quality_thresholds")
    same = F.col(lang).eqNullSafe(F.col("_lang")) & F.col(source).eqNullSafe(F.col("_source"))
    inside = F.lit(True)
    for m in FENCES:
        inside &= F.coalesce(F.col(m) <= F.col(f"{m}_high"), F.lit(True))
        if m in TWO_SIDED:
            inside &= F.coalesce(F.col(m) >= F.col(f"{m}_low"), F.lit(True))
    return x.join(t, same, "left").withColumn("kept", ~F.col("base_failed") & inside).drop(*t.columns)


def keep_good_documents(docs: DataFrame, stored: bool = False) -> DataFrame:
    """The documents that pass the base rules and the fences of their language and source, columns unchanged.

    ``stored`` is that of ``numbered_rows``.
    """
    rows = numbered_rows(docs, stored)

    def failed() -> DataFrame:
        measured = measure_texts(rows.select("row", "doc.text", "doc.lang", "doc.source")).drop("text")
        return judge(measured).where("kept is not true").select("row")

    return rows.join(materialize_alone(docs.sparkSession, failed, "failed_rows"), "row", "left_anti").select("doc.*")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = documents(spark, tables_dir).select("doc_id", "text", "lang", "source")
    return judge(measure_texts(docs).drop("text")).drop("lang", "source")
