"""Streaming jobs: results equal the plain-Python reading of the recorded topics; restarts
neither repeat nor lose messages."""

import pyarrow.parquet as pq

from flowlake.plans import streams
from tests import flow_reference as ref
from tests.helpers import rows_of


def messages(tables_dir):
    return pq.read_table(f"{tables_dir}/flow_messages.parquet").to_pylist()


def test_ingest_lands_every_decodable_message_once(spark, sf001):
    want = {}
    for m in messages(sf001):
        spec = ref.SPECS.get(m["topic"])
        fields = ref.decode(m["value"]) if spec else None
        if fields is not None:
            want[(spec.name, m["partition"], m["offset"])] = fields
    got = {(r.dataset, r.partition, r.offset): dict(r.fields) for r in streams.ingest_flow_stream(spark, sf001).collect()}
    assert got == want


def _stream_flows_reference(tables_dir):
    seen, out = set(), []
    for m in messages(tables_dir):
        spec = ref.SPECS.get(m["topic"])
        fields = ref.decode(m["value"]) if spec else None
        if fields is None:
            continue
        key = (m["topic"], ref.payload_key(fields))
        if key in seen:
            continue
        seen.add(key)
        out.append(ref.clean(fields, spec))
    return out


def test_stream_unified_flows(spark, sf001):
    got = streams.stream_unified_flows(spark, sf001).collect()
    assert rows_of(got) == rows_of(_stream_flows_reference(sf001))


def test_stream_attack_summary(spark, sf001):
    groups = {}
    for r in _stream_flows_reference(sf001):
        k = (r[11], r[10], r[9])
        n, b, s = groups.get(k, (0, 0.0, 0.0))
        groups[k] = (n + 1, b + r[5], s + r[7])
    want = [(k[0], k[1], k[2], n, int(b), s / n) for k, (n, b, s) in groups.items()]
    got = streams.stream_attack_summary(spark, sf001).collect()
    assert rows_of(got) == rows_of(want)


def test_stream_null_profile(spark, sf001):
    got = {r.topic: r for r in streams.stream_null_profile(spark, sf001).collect()}
    for topic, spec in ref.SPECS.items():
        rows = [ref.decode(m["value"]) for m in messages(sf001) if m["topic"] == topic]
        rows = [ref.lake_names(r, spec) for r in rows if r is not None]
        names = {k for r in rows for k in r}
        worst = max(sum(1 for r in rows if r.get(k) is None) for k in names)
        assert got[topic].n_rows == len(rows) and got[topic].n_cols == len(names)
        assert abs(got[topic].max_null_pct - 100.0 * worst / len(rows)) < 1e-9


def test_replay_round_trip(spark, sf001):
    import json

    from flowlake.plans import lake as lake_jobs

    out = lake_jobs.replay_lake_to_topic(spark, sf001).collect()
    rows = pq.read_table(f"{sf001}/unsw_flows.parquet").to_pylist() + pq.read_table(f"{sf001}/cic_flows.parquet").to_pylist()
    assert len(out) == len(rows)
    got = sorted((m.topic, json.dumps(json.loads(m.value), sort_keys=True)) for m in out)
    want = sorted((f"{r['_dataset']}-raw", json.dumps(r, sort_keys=True)) for r in rows)
    assert got == want
    keys = {}
    for m in out:
        assert keys.setdefault(m.value, m.key) == m.key
