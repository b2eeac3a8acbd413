"""Dataset specs read from the specs table, and the unit conversion they drive."""

from pyspark.sql import functions as F

from flowlake.operators.cleaning import to_seconds
from flowlake.specs import CIC, UNSW, read_specs


def test_specs_table_overlays_builtin_specs(spark, sf001):
    specs = {s.name: s for s in read_specs(spark, f"{sf001}/dataset_specs.parquet")}
    assert specs["unsw"].topic == "unsw-raw" and specs["cic"].topic == "cic-raw"
    assert specs["unsw"].source_dataset == "UNSW" and specs["cic"].source_dataset == "CICIDS"
    assert specs["cic"].duration_unit_s == 1e-6 and specs["cic"].columns == CIC.columns
    assert specs["unsw"].lake_path and specs["unsw"].expected_rows > 0
    assert specs["unsw"].measures == UNSW.measures


def test_microseconds_divide_exactly(spark):
    df = spark.createDataFrame([(104054.0,), (-1.0,), (2000000.0,)], "d double")
    got = [r[0] for r in df.select(to_seconds(F.col("d"), 1e-6)).collect()]
    assert got == [104054 / 1e6, -1 / 1e6, 2.0]
