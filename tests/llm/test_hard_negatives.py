"""Hard negatives against scoring every pair."""

import math

import numpy as np

from flowlake.llm.hard_negatives import hard_negatives, score_bounds

SCHEMA = "vec_id long, label int, embedding array<float>, norm string, angles string"


def expected(rows: list[tuple]) -> list[tuple]:
    usable = [r for r in rows if None not in r[:3] and all(x is not None and math.isfinite(x) for x in r[2])]
    width = max((len(r[2]) for r in usable), default=0)
    x = {i: (label, [math.floor(256 * float(np.float32(v))) for v in e] + [0] * (width - len(e))) for i, label, e, *_ in usable}
    out = []
    for anchor, (label, vector) in x.items():
        if anchor % 10:
            continue
        score = {i: sum(a * b for a, b in zip(vector, v, strict=True)) for i, (_, v) in x.items() if i != anchor}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if x[i][0] == label][:5]:
            found = [i for i in order if x[i][0] != label and 30 * score[p] <= 100 * score[i] <= 90 * score[p]][:10]
            out += [(anchor, p, rank, i, score[p], score[i]) for rank, i in enumerate(found, 1)]
    return sorted(out)


def mined(spark, rows: list[tuple], **options) -> list[tuple]:
    return sorted(tuple(r) for r in hard_negatives(spark.createDataFrame(rows, SCHEMA), "vec_id % 10 = 0", **options).collect())


def test_equal_to_scoring_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 8))
    rows = [(i, int(rng.integers(3)), (centres[i % 6] + rng.normal(size=8) * rng.choice([0.05, 1])).tolist(), "", "") for i in range(500)]
    assert mined(spark, rows) == expected(rows)
    assert mined(spark, rows, block_rows=40, part_anchors=7) == expected(rows)


def test_ties_and_odd_rows(spark):
    same = [(i, i % 2, [0.5, 0.25], None, None) for i in range(60)]
    near = [(i, 1, [0.4, 0.1], None, None) for i in range(100, 130)]
    odd = [
        (200, None, [1.0, 1.0], None, None), (201, 0, None, None, None), (202, 0, [1.0, None], None, None),
        (203, 0, [float("nan"), 1.0], None, None), (204, 1, [float("inf"), 1.0], None, None), (None, 1, [1.0, 1.0], None, None),
        (205, 1, [0.6], None, None), (210, 7, [1.0, 1.0], None, None), (211, 1, [], None, None), (220, 0, [0.0, 0.0], None, None),
        (230, 1, [-3.0, 2e4], None, None),
    ]
    rows = same + near + odd
    got = mined(spark, rows)
    assert got == expected(rows)
    assert mined(spark, [*rows, *same]) == got  # a repeated id counts once


def test_bounds_hold_for_every_score():
    rng = np.random.default_rng(4)
    x, a, reference = (rng.normal(size=(n, 6)) * 100 for n in (50, 20, 4))
    angles = lambda v: np.arccos(np.clip(v @ reference.T / np.linalg.norm(v, axis=1)[:, None] / np.linalg.norm(reference, axis=1), -1, 1))
    norm = np.linalg.norm(x, axis=1)
    least, most = score_bounds({"angles": angles(a), "norm": np.linalg.norm(a, axis=1)}, angles(x), angles(x), (norm, norm))
    assert (least <= a @ x.T).all() and (a @ x.T <= most).all()


def test_empty(spark):
    assert mined(spark, []) == []
