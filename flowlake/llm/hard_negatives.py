"""Hard negatives for contrastive training: rows of other labels that score nearly as high as a true match.

Vectors are compared by their integer inner product. Every row stores its norm and its angles to a few reference
directions. By the triangle inequality, the angle between two rows lies between the difference and the sum of
their angles to any direction. That gives an interval for their cosine and, multiplied by both norms and widened
for rounding, bounds for their score. Rows lie in tiles of one label with similar angles, and a tile is scored
only for anchors whose window of wanted scores overlaps the tile's bounds.

1. For each anchor, the highest-scoring rows of its own label are its positives.
2. Each positive sets a window, a share of its score; the highest-scoring rows of other labels in it are the negatives.

Rows are filed by their nearest direction in blocks of bounded size, and anchors in parts. Each pair of block and
part is one unit of work and returns a few rows for each anchor, so neither a hot direction nor equal vectors
gather in one task.

Defined results for odd input: rows take no part if id, label, vector or any component is NULL, or a component is
not finite. Of rows with one id, the one with the smallest label and vector counts. A shorter vector is
filled up with zeros. Components count as at most 2^25 after scaling. An anchor alone in its label has no positives and no result, and so
has a positive with a score below zero. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlake.session import materialize

SCALE = 256
POSITIVES = 5
NEGATIVES = 10
WINDOW_PERCENT = (30, 90)
DIRECTIONS = 16
BLOCK_ROWS = 32_768
PART_ANCHORS = 16_384
TILE_ROWS = 256
CHUNK_SCORES = 1 << 22
LARGEST = 1 << 25

_UNSCORED = np.iinfo(np.int64).min
_ROW = "vec_id bigint, label bigint, vector array<int>, norm double, angles array<double>"


def integer_vectors(rows: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id, label, vector``: one row for each id that can take part, each component floor(scale * x)."""
    whole = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall("embedding", lambda x: F.abs(x.cast("double")) < float("inf"))
    held = lambda x: F.greatest(F.least(F.floor(x.cast("double") * scale), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int")
    x = rows.where(whole).select("vec_id", F.struct(F.col("label").cast("long").alias("label"), F.transform("embedding", held).alias("vector")).alias("row"))
    return x.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*")


def _matrix(column: pa.ChunkedArray | pa.Array, width: int | None = None) -> np.ndarray:
    """Lists as the rows of a matrix, short ones filled up with zeros."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    length = np.diff(lists.offsets.to_numpy())
    width = max(width or 0, length.max(initial=0))
    out = np.zeros((len(length), width), lists.values.type.to_pandas_dtype())
    out[np.arange(width) < length[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def with_angles(vectors: DataFrame, directions: int = DIRECTIONS) -> DataFrame:
    """Add ``norm`` and ``angles``, those to ``directions`` rows picked by a hash of their ids."""
    picked = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(directions).select("vector").toArrow()
    reference = _matrix(picked["vector"]).astype(float)
    reference /= np.maximum(np.linalg.norm(reference, axis=1, keepdims=True), 1)

    def run(batches):
        for batch in batches:
            x = _matrix(batch.column(2), reference.shape[1]).astype(float)
            norm = np.linalg.norm(x, axis=1)
            cosine = x[:, : reference.shape[1]] @ reference.T / np.maximum(norm, 1)[:, None]
            angles = np.arccos(np.clip(cosine, -1, 1))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(norm), pa.array(list(angles), pa.list_(pa.float64()))],
                                             ["vec_id", "label", "vector", "norm", "angles"])

    return vectors.mapInArrow(run, _ROW)


def score_bounds(anchor: dict, low: np.ndarray, high: np.ndarray, norms: tuple) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest possible score of each anchor with the rows of each tile.

    A tile's rows have angles from ``low`` to ``high`` to each direction, and norms in the range ``norms``.
    """
    angle, norm = anchor["angles"][:, None], anchor["norm"][:, None]
    least = np.maximum(np.maximum(angle - high, low - angle), 0).max(axis=2, initial=0)
    most = np.minimum(angle + high, 2 * np.pi - angle - low).min(axis=2, initial=np.pi)
    nearest, farthest = np.cos(least), np.cos(np.clip(most, 0, np.pi))
    slack = 1 + 1e-6 * norm * norms[1]
    upper = norm * nearest * np.where(nearest > 0, norms[1], norms[0]) + slack
    return norm * farthest * np.where(farthest < 0, norms[1], norms[0]) - slack, upper


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer inner products; as floating-point numbers where these are exact, which is faster."""
    most = a.shape[1] * float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0))
    return (a.astype(float) @ b.T.astype(float)).astype(np.int64) if most < 2**53 else a.astype(np.int64) @ b.T.astype(np.int64)


def _read(table: pa.Table, width: int) -> dict[str, np.ndarray]:
    x = {name: table[name].to_numpy() for name in ("vec_id", "label", "norm")}
    return x | {"vector": _matrix(table["vector"], width), "angles": _matrix(table["angles"])}


def _scores(anchors: pa.Table, rows: pa.Table, same_label: bool, windows: np.ndarray | None, k: int):
    """In chunks: positions of anchors, their row ids and scores, where ``k`` rows or more reach every wanted place.

    ``windows``: least, lowest upper and highest upper score that each anchor wants; None: its ``k`` best rows.
    """
    width = max(int(np.diff(t["vector"].combine_chunks().offsets.to_numpy()).max(initial=0)) for t in (anchors, rows))
    a, x = _read(anchors, width), _read(rows, width)
    order = np.lexsort((x["angles"].min(axis=1, initial=np.pi), x["label"]))
    x = {name: values[order] for name, values in x.items()}
    new = np.flatnonzero(np.diff(x["label"], prepend=x["label"][0] - 1))
    starts = np.unique(np.concatenate([np.arange(s, e, TILE_ROWS) for s, e in zip(new, [*new[1:], len(order)], strict=True)]))
    ends = np.append(starts[1:], len(order))
    low, high = np.minimum.reduceat(x["angles"], starts), np.maximum.reduceat(x["angles"], starts)
    norms = np.minimum.reduceat(x["norm"], starts), np.maximum.reduceat(x["norm"], starts)
    step = max(1, CHUNK_SCORES // len(order))
    for at in range(0, len(a["norm"]), step):
        some = {name: values[at : at + step] for name, values in a.items()}
        wanted = (some["label"][:, None] == x["label"][starts]) == same_label
        least, most = score_bounds(some, low, high, norms)
        if windows is None:  # a tile of more than k rows has k besides the anchor that score its lower bound
            floor = np.where(wanted & (ends - starts > k), least, -np.inf).max(axis=1)
            top = first = np.full(len(floor), np.iinfo(np.int64).max)
        else:
            floor, first, top = windows[at : at + step].T
        wanted &= (most >= floor[:, None]) & (least <= top[:, None])
        score = np.full((len(floor), len(order)), _UNSCORED)
        for tile in np.flatnonzero(wanted.any(axis=0)):
            who = np.flatnonzero(wanted[:, tile])
            score[who, starts[tile] : ends[tile]] = _products(some["vector"][who], x["vector"][starts[tile] : ends[tile]])
        score[some["vec_id"][:, None] == x["vec_id"]] = _UNSCORED
        enough = np.where(score <= first[:, None], score, _UNSCORED)
        enough = np.partition(enough, -k, axis=1)[:, -k] if len(order) > k else np.full(len(floor), _UNSCORED)
        found = (score >= np.maximum(enough, _UNSCORED + 1)[:, None]) & (score <= top[:, None])
        anchor, row = np.nonzero(found)
        yield pd.DataFrame({"at": at + anchor, "vec_id": x["vec_id"][row], "score": score[anchor, row]})


def _best(found: pd.DataFrame, group: list[str], k: int) -> pd.DataFrame:
    found = found.sort_values(["score", "vec_id"], ascending=[False, True])
    return found[found.groupby(group).cumcount() < k]


def _matches(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The ``k`` best rows of an anchor's own label in a block."""

    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        ids, parts = anchors["vec_id"].to_numpy(), [pd.DataFrame({"at": [], "vec_id": [], "score": []}, dtype="int64")]
        if len(anchors) and len(rows):
            parts += [_best(found, ["at"], k) for found in _scores(anchors, rows, True, None, k)]
        out = pd.concat(parts)
        return pa.table({"anchor_id": ids[out["at"]], "vec_id": out["vec_id"], "score": out["score"]})

    return run


def _negatives(k: int, window: tuple[int, int]) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The ``k`` best rows of other labels in a block for each window of an anchor."""
    names = ["anchor_id", "positive_id", "positive_score", "vec_id", "score"]

    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = [pd.DataFrame({name: [] for name in names}, dtype="int64")]
        if len(anchors) and len(rows):
            lists = anchors["positives"].combine_chunks()
            pairs = pd.DataFrame({"at": np.repeat(np.arange(len(anchors)), np.diff(lists.offsets.to_numpy()))})
            pairs["anchor_id"] = anchors["vec_id"].to_numpy()[pairs["at"]]
            pairs["positive_id"] = lists.flatten().field("vec_id").to_numpy()
            pairs["positive_score"] = lists.flatten().field("score").to_numpy()
            scores = pairs["positive_score"].tolist()  # whole numbers of any size from here on
            pairs["least"], pairs["most"] = [-(-window[0] * s // 100) for s in scores], [window[1] * s // 100 for s in scores]
            wanted = pairs.groupby("at").agg(least=("least", "min"), first=("most", "min"), top=("most", "max")).to_numpy()
            for some in _scores(anchors, rows, False, wanted, k):
                some = pairs.merge(some, on="at")
                some = some[(some["score"] >= some["least"]) & (some["score"] <= some["most"])]
                found.append(_best(some, ["anchor_id", "positive_id"], k)[names])
        return pa.Table.from_pandas(pd.concat(found), preserve_index=False)

    return run


def _in_blocks(anchors: DataFrame, rows: DataFrame, blocks: int, parts: int, run: Callable, schema: str) -> DataFrame:
    """``run`` on every pair of a part of the anchors and a block of the rows."""
    every = lambda n: F.explode(F.expr(f"sequence(0L, {n - 1}L)"))
    a = anchors.withColumns({"part": F.pmod(F.xxhash64("vec_id"), F.lit(parts)), "block": every(blocks)})
    x = rows.withColumn("part", every(parts))
    return a.groupBy("block", "part").cogroup(x.groupBy("block", "part")).applyInArrow(run, schema)


def hard_negatives(
    rows: DataFrame, is_anchor: str, positives: int = POSITIVES, negatives: int = NEGATIVES, window_percent: tuple[int, int] = WINDOW_PERCENT,
    scale: int = SCALE, block_rows: int = BLOCK_ROWS, part_anchors: int = PART_ANCHORS,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for the rows that the SQL
    condition ``is_anchor`` picks.

    ``rows``: ``vec_id, label, embedding``. Higher scores come first, ties by the smaller id. A negative scores
    from ``window_percent[0]`` to ``window_percent[1]`` percent of the positive.
    """
    vectors = materialize(integer_vectors(rows, scale), "integer_vectors")
    x = materialize(with_angles(vectors), "stored_angles")
    nearest = F.coalesce(F.array_position("angles", F.array_min("angles")).cast("int"), F.lit(0))
    sizes = sorted(x.groupBy(nearest.alias("near")).count().collect())  # a row for each direction at most
    anchors = x.where(is_anchor)
    parts = anchors.count() // part_anchors + 1
    block, blocks = F.lit(0), 0
    for near, size in sizes:
        cut = size // block_rows + 1
        block = F.when(nearest == near, blocks + F.pmod(F.xxhash64("vec_id"), F.lit(cut))).otherwise(block)
        blocks += cut
    x = x.withColumn("block", block.cast("long"))

    by_score = [F.desc("score"), "vec_id"]
    found = _in_blocks(anchors, x, max(blocks, 1), parts, _matches(positives), "anchor_id bigint, vec_id bigint, score bigint")
    place = F.row_number().over(Window.partitionBy("anchor_id").orderBy(*by_score))
    found = found.withColumn("place", place).where(F.col("place") <= positives)
    matched = found.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("vec_id", "score")).alias("positives"))
    anchors = materialize(anchors.join(matched, "vec_id"), "matched_anchors")
    schema = "anchor_id bigint, positive_id bigint, positive_score bigint, vec_id bigint, score bigint"
    found = _in_blocks(anchors, x, max(blocks, 1), parts, _negatives(negatives, window_percent), schema)
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(*by_score))
    found = found.withColumn("rank", rank).where(F.col("rank") <= negatives)
    return found.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
