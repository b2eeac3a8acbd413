"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A trigram's vector binds those of its letters, rotated by
their place, by multiplication; a text's vector bundles its trigrams by addition. Languages are the sums of
their texts' directions, and a text gets the language with the largest cosine.

Training takes about ``per_language`` texts of each language, chosen by a hash of their id, so that the time
to learn is bounded while every text is classified whole.

Defined results for odd input: a NULL text or one without letters is ``und`` with score 0; documents without
a language are classified but not learned from; repeated rows are classified alike; without any training
text every text is ``und``; an empty table gives an empty result.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlake.llm.common import documents

DIMENSIONS = 1024
PER_LANGUAGE = 4000
MAX_LANGUAGES = 1000
UNKNOWN = "und"
_TRIGRAMS_AT_ONCE = 4096


class Encoder:
    """Text vectors; letter vectors are drawn from the letter's code point when first met."""

    def __init__(self, dimensions: int = DIMENSIONS):
        self.dimensions = dimensions
        self.row = np.full(0x110000, -1, np.int32)  # -1: not met yet, -2: no letter
        self.places = [np.zeros((0, dimensions), np.int8)] * 3
        self.stands_alone = np.zeros(0, bool)  # combining marks need a letter before them
        self._learn(np.array([32]))

    def _learn(self, points: np.ndarray) -> None:
        letters = [p for p in points.tolist() if p == 32 or unicodedata.category(chr(p))[0] in "LM"]
        self.row[points] = -2
        self.row[letters] = len(self.places[0]) + np.arange(len(letters))
        new = [np.random.default_rng(p).integers(0, 2, self.dimensions, np.int8) * 2 - 1 for p in letters]
        if new:
            self.places = [np.vstack([old, np.roll(new, place, axis=1)]) for place, old in enumerate(self.places)]
        self.stands_alone = np.append(self.stands_alone, [unicodedata.category(chr(p))[0] == "L" for p in letters]).astype(bool)

    def vector(self, text: str | None) -> np.ndarray | None:
        """The bundled trigrams of the lower-cased words, scaled to length one; None without letters."""
        points = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le", "surrogatepass"), "<u4")
        rows = self.row[points]
        if (rows == -1).any():
            self._learn(np.unique(points[rows == -1]))
            rows = self.row[points]
        rows = np.maximum(rows, 0).astype(np.int64)
        rows = rows[(rows > 0) | (np.roll(rows, 1) > 0)]  # one space between words
        if not self.stands_alone[rows].any():
            return None
        rows = np.concatenate([[0], rows, [0]])
        grams, count = np.unique(rows[:-2] << 42 | rows[1:-1] << 21 | rows[2:], return_counts=True)
        total = np.zeros(self.dimensions, np.float32)
        for k in range(0, len(grams), _TRIGRAMS_AT_ONCE):
            g = grams[k : k + _TRIGRAMS_AT_ONCE]
            bound = self.places[2][g >> 42] * self.places[1][g >> 21 & 0x1FFFFF] * self.places[0][g & 0x1FFFFF]
            total += count[k : k + _TRIGRAMS_AT_ONCE].astype(np.float32) @ bound.astype(np.float32)
        return total / max(float(np.linalg.norm(total)), 1e-9)


def language_profiles(labelled: DataFrame, per_language: int = PER_LANGUAGE, dimensions: int = DIMENSIONS) -> pd.DataFrame:
    """One row per language: ``lang`` and its ``profile``, learned from about ``per_language`` texts of each."""
    sizes = labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    if len(sizes) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    if not sizes:
        return pd.DataFrame({"lang": [], "profile": []})
    spark = labelled.sparkSession
    share = spark.createDataFrame([(r["lang"], min(1.0, per_language / r["count"])) for r in sizes], "lang string, share double")
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("profile")), F.lit(1_000_000)) < F.col("share") * 1_000_000
    chosen = labelled.join(F.broadcast(share), "lang").where(drawn).select("lang", "text")

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, sums = Encoder(dimensions), {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if (vector := encoder.vector(text.as_py())) is not None:
                    sums[lang] = sums.get(lang, 0) + vector.astype(np.float64)
        for lang, total in sums.items():
            rows = [pa.array([lang] * dimensions), pa.array(np.arange(dimensions)), pa.array(total)]
            yield pa.RecordBatch.from_arrays(rows, ["lang", "at", "value"])

    parts = chosen.mapInArrow(bundle, "lang string, at long, value double").groupBy("lang", "at").agg(F.sum("value").alias("value"))
    table = parts.toPandas().sort_values(["lang", "at"])
    return pd.DataFrame([{"lang": k, "profile": g["value"].to_numpy()} for k, g in table.groupby("lang")], columns=["lang", "profile"])


def predict_languages(docs: DataFrame, profiles: pd.DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """``doc_id, lang_pred, score``; the score is the cosine with the language's profile, 0 at least."""
    names = profiles["lang"].tolist()
    matrix = np.array([p / np.linalg.norm(p) for p in profiles["profile"]], np.float32).reshape(len(names), dimensions)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(dimensions)
        for batch in batches:
            langs, scores = [], []
            for text in batch.column(1):
                vector = encoder.vector(text.as_py()) if names else None
                cosine = matrix @ vector if vector is not None else None
                langs.append(UNKNOWN if cosine is None else names[int(cosine.argmax())])
                scores.append(0.0 if cosine is None else float(np.clip(cosine.max(), 0, 1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def identify_languages(docs: DataFrame, held_out: Column) -> DataFrame:
    """Predictions for all documents, learned from those with a language for which ``held_out`` is false."""
    profiles = language_profiles(docs.where(~held_out & F.col("lang").isNotNull()).select("doc_id", "lang", "text"))
    return predict_languages(docs, profiles)


def document_languages(spark: SparkSession, tables_dir: str, fold: int = 2) -> DataFrame:
    """Predicted language of every document; one of four folds is held out from learning."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == fold, F.lit(False))
    return identify_languages(documents(spark, tables_dir), held_out).withColumn("held_out", held_out)
