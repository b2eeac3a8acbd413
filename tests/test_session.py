"""Intermediate tables of jobs: written where asked, and gone once their result stands."""

import os

from flowlake.session import materialize, materialize_alone, work_root


def _tables(spark) -> set[str]:
    folder = f"{work_root(spark).removeprefix('file:')}/flowlake"
    return set(os.listdir(folder)) if os.path.isdir(folder) else set()


def test_only_the_result_of_a_job_stays(spark, workdir):
    before, kept = _tables(spark), f"{workdir}/kept"

    def inner():
        return materialize(spark.range(10), "first")

    def outer():
        return materialize(materialize_alone(spark, inner, "second"), "third").union(materialize(spark.range(5), "named", kept))

    found = materialize_alone(spark, outer, "result")
    assert found.count() == 15 and spark.read.parquet(kept).count() == 5
    assert [name.split("-")[0] for name in _tables(spark) - before] == ["result"]
