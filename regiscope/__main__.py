"""Command-line entry point for the scheduled jobs.

Examples (run with ``spark-submit`` or ``python -m regiscope``)::

    python -m regiscope refresh --establishments in/etab.csv --legal-units in/units.csv \\
        --coordinates in/communes.csv --activity-labels in/activities.json \\
        --store hdfs:///register/store --format csv
    python -m regiscope merge  ...same inputs...  --store hdfs:///register/store
    python -m regiscope counts --store hdfs:///register/store \\
        --coordinates in/communes.csv --activity-labels in/activities.json --format csv

``refresh`` replaces the stored registers with the delivery and runs both jobs;
``merge`` stores the merged register and the located subset; ``counts``
publishes the three extracts from the stored tables.  The summary of written
extracts is printed as JSON lines.  Every run overwrites its outputs, so a
failed run is simply started again.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import DataFrame, SparkSession

from regiscope.plans import jobs
from regiscope.schemas import CODE_LABELS
from regiscope.session import build_session
from regiscope.sources.dictionary import label_dictionary_scan


def read_labels(spark: SparkSession, path: str) -> DataFrame:
    """A code dictionary: a JSON object file as delivered, or a stored Parquet table."""
    if path.endswith(".parquet"):
        return spark.read.schema(CODE_LABELS).parquet(path)
    return label_dictionary_scan(spark, path)


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="regiscope", description=__doc__.split("\n")[0])
    sub = p.add_subparsers(dest="command", required=True)
    for name in ("refresh", "merge", "counts"):
        s = sub.add_parser(name)
        s.add_argument("--store", required=True, help="root folder of the stored tables and extracts")
        s.add_argument("--coordinates", required=True)
        s.add_argument("--format", choices=["parquet", "csv"], default="parquet")
        s.add_argument("--coordinates-sep", default=";")
        if name != "merge":
            s.add_argument("--activity-labels", required=True, help="JSON object file or .parquet table")
        if name != "counts":
            s.add_argument("--establishments", required=True)
            s.add_argument("--legal-units", required=True)
            s.add_argument("--files", type=int, default=None, help="at most this many files per table")
            s.add_argument("--hot-key-share", type=float, default=None)
    return p


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    store = jobs.Store(args.store)
    delivery = jobs.Delivery(
        getattr(args, "establishments", ""),
        getattr(args, "legal_units", ""),
        args.coordinates,
        format=args.format,
        coordinates_sep=args.coordinates_sep,
    )
    if args.command == "merge":
        jobs.run_merge_job(spark, delivery, store, args.files, args.hot_key_share)
        return None
    labels = read_labels(spark, args.activity_labels)
    if args.command == "counts":
        return jobs.extract_counts_job(spark, store, delivery.read(spark, "coordinates"), labels)
    return jobs.daily_refresh(spark, delivery, store, labels, args.files, args.hot_key_share)


def main(argv: list[str] | None = None) -> int:
    args = parser().parse_args(sys.argv[1:] if argv is None else argv)
    spark = build_session("regiscope-jobs")
    summary = run(spark, args)
    if summary is not None:
        for row in summary.orderBy("extract").toLocalIterator():
            print(json.dumps(row.asDict()))
    return 0


if __name__ == "__main__":
    sys.exit(main())
