"""Token files and counts: exact round trips. All texts are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowlake.llm import token_ledger, training_order

SCHEMA = "doc_id long, text string, source string, lang string"


@pytest.fixture(scope="module")
def docs(spark):
    texts = [f"Document {k} says hello.\n" * (k % 13 + 1) for k in range(60)] + [None, "", "né 你好 <|endoftext|>", "long " * 3000]
    rows = [(k, t, f"s{k % 2}" if k % 5 else None, "en") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4).cache()


def test_slots_are_a_permutation():
    for total in (1, 2, 3, 17, 1000, 4097):
        slots = training_order.training_slot(np.arange(total), total)
        assert sorted(slots) == list(range(total))
    assert (training_order.training_slot(np.arange(1000), 1000, key=1) != training_order.training_slot(np.arange(1000), 1000, key=2)).any()


def test_documents_come_back_from_the_shards(spark, docs, workdir):
    path = f"file://{workdir}/order"
    vocabulary = training_order.vocabulary_path()
    places = training_order.write_training_order(docs, vocabulary, path, length=64, rows_per_shard=10).toPandas()
    records = list(training_order.read_slots(path, 0, 10**6, 64, 10))
    assert len(records) == places.slot.nunique() == places.slot.max() + 1
    assert all((a == b).all() for a, b in zip(records[13:20], training_order.read_slots(path, 13, 7, 64, 10), strict=True))
    assert (places.shard * 10 + places.shard_row == places.slot).all()
    encoding = training_order.load_vocabulary(vocabulary)
    for r in docs.collect():
        parts = places[places.doc_id == r.doc_id].sort_values("doc_start")
        tokens = np.concatenate([records[p.slot][p.start : p.start + p.n_tokens] for p in parts.itertuples()])
        assert tokens[-1] == encoding.n_vocab
        assert encoding.decode(tokens[:-1].tolist()) == (r.text or "")


def test_no_documents_give_no_shards(spark, workdir):
    empty = spark.createDataFrame([], SCHEMA)
    assert training_order.write_training_order(empty, training_order.vocabulary_path(), f"file://{workdir}/none").count() == 0


def test_ledger_follows_inserts_revisions_and_deletes(spark, docs, workdir):
    ledger, vocabulary = f"file://{workdir}/ledger", training_order.vocabulary_path()
    found = lambda: {tuple(r)[:3]: tuple(r)[3:] for r in token_ledger.totals(spark, ledger).collect()}

    def counted(rows):
        sums = token_ledger.count_tokens(rows, vocabulary).groupBy(*token_ledger.GROUP).agg(F.count(F.lit(1)), F.sum("n_tokens"))
        return {tuple(r)[:3]: tuple(r)[3:] for r in sums.collect()}

    assert token_ledger.commit_batch(ledger, "1", docs, vocabulary)
    assert found() == counted(docs)
    revised = docs.where("doc_id between 10 and 19").withColumns({"text": F.lit("new text"), "source": F.lit("moved")})
    for expected in (True, False):  # the second time is a replay
        assert token_ledger.commit_batch(ledger, "2", revised, vocabulary, docs.where("doc_id < 5")) is expected
        assert found() == counted(docs.where("doc_id between 5 and 9 or doc_id > 19").union(revised))
    assert token_ledger.commit_batch(ledger, "3", docs.where("false"), vocabulary, docs)
    assert found() == {}
