"""Record-level producer steps and the CSV reader over real files."""

import json

from pyspark.sql import functions as F

from flowlake.operators.records import add_lineage, add_record_key, encode_records, strip_headers, strip_values
from flowlake.sources.lake import folder_totals, lake_inventory, land_parquet, list_lake


def test_strip_headers_later_column_wins(spark):
    df = spark.createDataFrame([("a", "b", "c")], "` x` string, x string, ` y ` string")
    out = strip_headers(df)
    assert out.columns == ["x", "y"] and tuple(out.first()) == ("b", "c")


def test_strip_values_unicode_space(spark):
    df = spark.createDataFrame([("\t a ", None, 1)], "s string, t string, n int")
    assert tuple(strip_values(df).first()) == ("a", None, 1)


def test_lineage_and_ordinal_keys(spark):
    # Made-up rows of two files, with gaps in the line numbers.
    df = spark.createDataFrame(
        [("f1", 2, "a"), ("f1", 3, "b"), ("f2", 2, "c"), ("f2", 5, "d")], "_source_file string, line int, v string"
    )
    keyed = add_record_key(add_lineage(df, "unsw", ingest_ts=7, source_file="_source_file"), "unsw", order_by="line")
    got = sorted((r._source_file, r.line, r.key, r._ingest_ts, r._dataset) for r in keyed.collect())
    assert got == [("f1", 2, "unsw_0", 7, "unsw"), ("f1", 3, "unsw_1", 7, "unsw"),
                   ("f2", 2, "unsw_0", 7, "unsw"), ("f2", 5, "unsw_1", 7, "unsw")]


def test_hash_keys_equal_for_equal_payloads(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], "v string, _ingest_ts bigint")
    keys = [r.key for r in add_record_key(df, "cic").orderBy("_ingest_ts").collect()]
    assert keys[0] == keys[1] != keys[2] and keys[0].startswith("cic_")


def test_encode_records_keeps_nulls(spark):
    df = spark.createDataFrame([("k1", "x", None, 5)], "key string, a string, b string, _ingest_ts bigint")
    r = encode_records(df, "t").first()
    assert (r.topic, r.key) == ("t", "k1")
    assert json.loads(r.value) == {"a": "x", "b": None, "_ingest_ts": 5}


def test_land_parquet_caps_rows_per_file(spark, workdir):
    df = spark.range(120).select(F.col("id").cast("string").alias("v")).coalesce(1)
    land_parquet(df, f"{workdir}/lake/unsw", max_rows=50)
    listing = list_lake(spark, f"{workdir}/lake")
    data_files = [r for r in listing.collect() if r.path.endswith(".parquet")]
    assert len(data_files) == 3
    folders = spark.createDataFrame([("unsw", f"{workdir}/lake/unsw")], "dataset string, folder string")
    inv = lake_inventory(listing, folders).first()
    assert inv.n_files == 3 and inv.n_bytes >= sum(r.length for r in data_files)
    total = folder_totals(spark, [f"{workdir}/lake/unsw", f"{workdir}/missing"]).collect()
    assert [(r.folder, r.n_files) for r in total] == [(f"{workdir}/lake/unsw", 3)]
    assert total[0].n_bytes >= sum(r.length for r in data_files)
    assert spark.read.parquet(f"{workdir}/lake/unsw").count() == 120


def test_land_parquet_stream_restart(spark, workdir):
    src = f"{workdir}/src"
    spark.range(10).select(F.col("id").cast("string").alias("v")).write.parquet(f"{src}/a")
    stream = spark.readStream.schema("v string").option("recursiveFileLookup", "true").parquet(src)
    land_parquet(stream, f"{workdir}/out", checkpoint=f"{workdir}/ck")
    land_parquet(spark.readStream.schema("v string").option("recursiveFileLookup", "true").parquet(src),
                 f"{workdir}/out", checkpoint=f"{workdir}/ck")
    assert spark.read.parquet(f"{workdir}/out").count() == 10
