"""CSV parsing, rejects, headers, totals and published messages against a plain-Python reader."""

import json

import pyarrow.parquet as pq
import pytest

from flowlake.plans import lake
from tests import csv_reference


def lines_of(tables_dir):
    t = pq.read_table(f"{tables_dir}/flow_csv_lines.parquet").to_pylist()
    return [(r["source_file"], r["line_number"], r["line"]) for r in t]


def test_reconciliation_counts(spark, sf001):
    d = sf001
    _, _, _, totals = csv_reference.parse(lines_of(d))
    got = {r.source_file: r for r in lake.end_to_end_reconciliation(spark, d).collect()}
    assert {f: r.n_sent for f, r in got.items() if r.n_sent} == {f: n for f, n in totals.items() if n}
    landed = {}
    for t in ("unsw_flows", "cic_flows"):
        for r in pq.read_table(f"{d}/{t}.parquet", columns=["_source_file"]).to_pylist():
            landed[r["_source_file"]] = landed.get(r["_source_file"], 0) + 1
    assert {f: r.n_landed for f, r in got.items() if r.n_landed} == landed
    received = {}
    for r in pq.read_table(f"{d}/flow_messages.parquet", columns=["value"]).to_pylist():
        try:
            v = json.loads(r["value"].decode("utf-8", "replace")) if r["value"] is not None else None
        except ValueError:
            continue
        if isinstance(v, dict) and isinstance(v.get("_source_file"), str):
            received[v["_source_file"]] = received.get(v["_source_file"], 0) + 1
    assert {f: r.n_received for f, r in got.items() if r.n_received} == received
    assert all(r.dataset == f.split("_")[0] for f, r in got.items())
