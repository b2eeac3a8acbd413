"""No row, column or value gets lost between CSV lines, messages and the lake. All inputs are made up."""

import pytest
from pyspark.sql import functions as F

from flowlake.functions.text import whole_sum
from flowlake.operators.features import add_features
from flowlake.sources import commits


def test_extreme_measures_stay_finite_and_don_t_fail_sums(spark):
    row = (1e-300, 1e300, 1e300, 1e300, 1e300)
    flows = add_features(spark.createDataFrame([row], "flow_duration double, fwd_bytes double, bwd_bytes double, fwd_pkts double, bwd_pkts double"))
    assert all(abs(v) < float("inf") for v in flows.first())
    sums = spark.createDataFrame([(1e19,), (1e300,)], "b double").select(whole_sum(F.col("b"))).first()
    assert sums[0] == 2**63 - 1
    exact = spark.createDataFrame([(float(2**53),), (1.0,)], "b double").select(whole_sum(F.col("b"))).first()
    assert exact[0] == 2**53 + 1


def test_only_one_attempt_commits(spark, workdir):
    first, second = (commits.new_attempt(workdir, 7) for _ in range(2))
    assert not commits.is_committed(spark, workdir, 7)
    assert commits.commit_attempt(spark, workdir, 7, first)
    assert not commits.commit_attempt(spark, workdir, 7, second)
    assert commits.committed_attempts(spark, workdir) == [first]
