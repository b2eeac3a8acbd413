"""flowlake: Spark jobs that turn raw network-flow exports into intrusion-detection training data.

The library covers the whole path of two flow datasets (UNSW-NB15 style and CIC-IDS-2017 style):
CSV exports are parsed and published as keyed JSON messages, messages are landed in a raw Parquet
lake by a checkpointed stream, and a preparation job cleans both datasets into one canonical
schema, derives traffic features, rebalances classes, reports statistics and writes ML vectors.

Every step is a ``DataFrame -> DataFrame`` function, so the same code runs on batch tables and
on streaming micro-batches.
"""

__version__ = "0.1.0"
