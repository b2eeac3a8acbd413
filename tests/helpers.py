import datetime
import math

import duckdb

TABLES = ("unsw_flows", "cic_flows", "flow_messages", "flow_csv_lines", "lake_files", "dataset_specs")


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con


def norm(v, digits=6):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}") if abs(v) >= 1 else round(v, digits + 3)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def rows_of(records, digits=6):
    return sorted((tuple(norm(x, digits) for x in r) for r in records), key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_rows, duck_rows, digits=6):
    a, b = rows_of(spark_rows, digits), rows_of(duck_rows, digits)
    assert len(a) == len(b), f"{len(a)} rows from Spark, {len(b)} from the reference SQL"
    if a != b:
        sa, sb = set(a), set(b)
        raise AssertionError(f"Spark only: {list(sa - sb)[:3]}\nSQL only: {list(sb - sa)[:3]}")
