import pytest

from flowlake.plans import prepare, refresh
from flowlake.sources.replace import Replacement, replace_table
from tests.helpers import rows_of


def test_a_later_run_replaces_the_results_of_the_first(spark, sf001, workdir):
    root, unsw, cic = f"{workdir}/prepared", f"{sf001}/unsw_flows.parquet", f"{sf001}/cic_flows.parquet"
    with pytest.raises(FileNotFoundError):
        refresh.read_prepared(spark, root)
    spark.read.parquet(unsw).limit(50).write.parquet(f"{workdir}/earlier")
    refresh.refresh_prepared(spark, f"{workdir}/earlier", cic, root)
    before = refresh.read_prepared(spark, root).count()
    refresh.refresh_prepared(spark, unsw, cic, root)

    columns = prepare.TRAINING_COLS[1:]
    now = refresh.read_prepared(spark, root).select(*columns)
    assert now.count() > before
    assert rows_of(now.collect()) == rows_of(prepare.training_set_hash(spark, sf001).select(*columns).collect())
    snapshot = refresh.read_prepared(spark, root, "stages/clean_unsw")
    assert snapshot.count() == prepare.clean_unsw(spark, sf001).count()

    with pytest.raises(Exception):  # a run that fails leaves the current results in place
        refresh.refresh_prepared(spark, f"{workdir}/missing", cic, root)
    assert refresh.read_prepared(spark, root).count() == now.count()


def test_results_are_replaced_at_their_paths(spark, sf001, workdir):
    unsw, cic = f"{sf001}/unsw_flows.parquet", f"{sf001}/cic_flows.parquet"
    out = (f"{workdir}/out/training", f"{workdir}/out/stages")
    spark.read.parquet(unsw).limit(50).write.parquet(f"{workdir}/earlier")
    prepare.run_prepare_training_set(spark, f"{workdir}/earlier", cic, *out, method="hash")
    first = spark.read.parquet(out[0]).count()
    prepare.run_prepare_training_set(spark, unsw, cic, *out, method="hash")

    columns = prepare.TRAINING_COLS[1:]
    now = rows_of(spark.read.parquet(out[0]).select(*columns).collect())
    assert len(now) > first
    assert now == rows_of(prepare.training_set_hash(spark, sf001).select(*columns).collect())

    with pytest.raises(Exception):
        prepare.run_prepare_training_set(spark, unsw, f"{workdir}/missing", *out, method="hash")
    with pytest.raises(ValueError):
        prepare.run_prepare_training_set(spark, unsw, cic, cic, out[1], method="hash")
    assert rows_of(spark.read.parquet(out[0]).select(*columns).collect()) == now


def test_folders_change_together_or_not_at_all(spark, workdir):
    tables = [f"{workdir}/{name}" for name in "abc"]
    for path in tables[:2]:
        replace_table(spark.range(3), path)
    new = Replacement(spark)
    for path in tables:
        new.write(spark.range(7), path)
    assert spark.read.parquet(tables[0]).count() == 3
    rename, renamed = new._rename, []

    def fails_late(source, target, done):
        if len(renamed) == 4:
            renamed.append("failed")
            raise RuntimeError("made-up failure of the last rename")
        renamed.append(target)
        rename(source, target, done)

    new._rename = fails_late
    with pytest.raises(RuntimeError):
        new.publish()
    assert [spark.read.parquet(path).count() for path in tables[:2]] == [3, 3]
    new._rename = rename
    new.publish()
    assert [spark.read.parquet(path).count() for path in tables] == [7, 7, 7]


def test_other_folders_are_never_replaced(spark, workdir):
    with open(f"{workdir}/notes.txt", "w") as notes:
        notes.write("not a table")
    with pytest.raises(ValueError):
        replace_table(spark.range(3), workdir)
    assert open(f"{workdir}/notes.txt").read() == "not a table"
