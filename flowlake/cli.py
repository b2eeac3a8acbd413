"""Command-line entry points.

Run with ``python -m flowlake.cli <command> ...``, or with spark-submit by shipping the package
(``zip -r flowlake.zip flowlake``) and passing this file:

    spark-submit --py-files flowlake.zip flowlake/cli.py prepare --unsw /data/raw/unsw \
        --cic /data/raw/cic --out /data/processed/training --stages /data/processed/stages \
        --reports /data/processed/reports
    spark-submit --py-files flowlake.zip flowlake/cli.py publish --specs specs.parquet \
        --topics-dir /data/topics --quarantine /data/quarantine/csv /exports/*.csv
    spark-submit --py-files flowlake.zip flowlake/cli.py ingest --specs specs.parquet \
        --topics-dir /data/topics --checkpoint /data/checkpoints/ingest --quarantine /data/quarantine/messages
    spark-submit --py-files flowlake.zip flowlake/cli.py load --specs specs.parquet --folder /exports \
        --quarantine /data/quarantine/csv
    spark-submit --py-files flowlake.zip flowlake/cli.py validate --specs specs.parquet --lake-root /data/raw

``--kafka host:port`` replaces ``--topics-dir`` to use Kafka topics (add the spark-sql-kafka
package). The dataset specs table has one row per dataset (``dataset, topic, source_dataset,
lake_path, expected_rows, n_source_files, duration_unit_s``).
"""

from __future__ import annotations

import argparse
import glob as globmod
import logging
import sys

from pyspark.sql import SparkSession

from flowlake.specs import DEFAULT_SPECS, read_specs


def _transport(args):
    from flowlake.sources.transport import KafkaTopics, ParquetTopics

    if args.kafka:
        return KafkaTopics(args.kafka)
    return ParquetTopics(args.topics_dir)


def _specs(spark, args):
    return read_specs(spark, args.specs) if args.specs else DEFAULT_SPECS


def main(argv=None) -> int:
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    p = argparse.ArgumentParser(prog="flowlake")
    sub = p.add_subparsers(dest="cmd", required=True)

    prep = sub.add_parser("prepare", help="raw lake -> training table and reports")
    prep.add_argument("--unsw", required=True)
    prep.add_argument("--cic", required=True)
    prep.add_argument("--out", required=True)
    prep.add_argument("--stages", required=True)
    prep.add_argument("--reports")
    prep.add_argument("--method", choices=("poisson", "hash"), default="poisson")
    prep.add_argument("--fraction", type=float, default=1.5)
    prep.add_argument("--seed", type=int, default=42)

    again = sub.add_parser("refresh", help="prepare again under one folder; the new results replace the old ones")
    again.add_argument("--unsw", required=True)
    again.add_argument("--cic", required=True)
    again.add_argument("--root", required=True)

    helps = {
        "publish": "CSV exports -> keyed JSON messages on the dataset topics",
        "ingest": "topics -> raw lake folders (checkpointed stream)",
        "load": "CSV exports straight into the raw lake folders",
        "validate": "lake folders against the expected row totals",
    }
    for name in ("publish", "ingest", "load", "validate"):
        sp = sub.add_parser(name, help=helps[name])
        sp.add_argument("--specs", help="dataset specs table (Parquet)")
        if name in ("publish", "ingest"):
            sp.add_argument("--topics-dir")
            sp.add_argument("--kafka")
        if name == "publish":
            sp.add_argument("--quarantine", required=True)
            sp.add_argument("files", nargs="+")
        if name == "ingest":
            sp.add_argument("--checkpoint", required=True)
            sp.add_argument("--quarantine", required=True)
            sp.add_argument("--profile")
            sp.add_argument("--lake-root", help="land under <root>/<dataset> instead of the specs' lake paths")
            sp.add_argument("--keep-running", action="store_true")
        if name == "load":
            sp.add_argument("--folder", required=True)
            sp.add_argument("--quarantine", required=True)
            sp.add_argument("--lake-root")
        if name == "validate":
            sp.add_argument("--lake-root", help="check <root>/<dataset> instead of the specs' lake paths")

    args = p.parse_args(argv)
    spark = SparkSession.builder.appName(f"flowlake-{args.cmd}").getOrCreate()

    if args.cmd == "prepare":
        from flowlake.plans.prepare import run_prepare_training_set

        out = run_prepare_training_set(
            spark, args.unsw, args.cic, args.out, args.stages, fraction=args.fraction, method=args.method,
            seed=args.seed, reports_dir=args.reports,
        )
        out["verify"].show(truncate=False)
    elif args.cmd == "refresh":
        from flowlake.plans.refresh import refresh_prepared

        refresh_prepared(spark, args.unsw, args.cic, args.root)["verify"].show(truncate=False)
    elif args.cmd == "publish":
        from flowlake.plans.producer import run_publish_csv

        files = [f for pattern in args.files for f in (globmod.glob(pattern) or [pattern])]
        out = run_publish_csv(spark, _specs(spark, args), files, _transport(args), args.quarantine)
        out["totals"].orderBy("dataset", "source_file").show(1000, truncate=False)
    elif args.cmd == "ingest":
        from flowlake.streaming.ingest import run_ingest

        specs = _specs(spark, args)
        lake = {s.name: (f"{args.lake_root.rstrip('/')}/{s.name}" if args.lake_root else s.lake_path) for s in specs}
        queries = run_ingest(
            spark, _transport(args), specs, lake, args.checkpoint, args.quarantine, profile_path=args.profile,
            drain=not args.keep_running,
        )
        if args.keep_running:
            spark.streams.awaitAnyTermination()
    elif args.cmd == "load":
        from flowlake.plans.producer import run_load_csv_to_lake

        out = run_load_csv_to_lake(spark, _specs(spark, args), args.folder, args.quarantine, args.lake_root)
        out["totals"].orderBy("dataset", "source_file").show(1000, truncate=False)
    elif args.cmd == "validate":
        from flowlake.plans.lake import run_validate_lake

        spec_table = spark.read.parquet(args.specs)
        run_validate_lake(spark, spec_table, args.lake_root).show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
