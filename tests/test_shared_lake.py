"""One lake folder filled by the stream and by CSV backfills, read as a plain table."""

import pyarrow.dataset as ds
import pyarrow.parquet as pq
import pytest

from flowlake.plans import streams
from flowlake.specs import DEFAULT_SPECS, LINEAGE_COLS
from tests import csv_reference, flow_reference


def expected(tables_dir):
    """``(dataset, source_file, fields)`` of every landable message and accepted CSV row."""
    found = []
    for m in pq.read_table(f"{tables_dir}/flow_messages.parquet").to_pylist():
        fields = flow_reference.decode(m["value"]) if m["topic"] in flow_reference.SPECS else None
        if fields is not None:
            found.append((flow_reference.SPECS[m["topic"]], fields.get("_source_file"), fields))
    lines = pq.read_table(f"{tables_dir}/flow_csv_lines.parquet").to_pylist()
    rows = csv_reference.parse([(r["source_file"], r["line_number"], r["line"]) for r in lines])[0]
    for (name, _), fields in rows.items():
        found += [(s, name, fields) for s in DEFAULT_SPECS if name.split("_")[0] == s.name]
    plain = lambda spec, fields: {k: v for k, v in flow_reference.lake_names(fields, spec).items() if v is not None and k not in LINEAGE_COLS}
    return sorted((spec.name, name or "", sorted(plain(spec, fields).items())) for spec, name, fields in found)


def landed(spark, folders):
    return sorted((r.dataset, r.source_file or "", sorted(r.fields.items())) for r in streams.plain_rows(spark, folders).collect())


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_every_message_and_row_is_in_the_lake(spark, tables, request):
    tables_dir = request.getfixturevalue(tables)
    got = sorted((r.dataset, r.source_file or "", sorted(r.fields.items())) for r in streams.shared_lake_ingest(spark, tables_dir).collect())
    assert got == expected(tables_dir)
