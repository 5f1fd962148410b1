"""Command line for the load, for use with spark-submit.

    spark-submit --py-files eventlake.zip eventlake/cli.py \\
        --input hdfs:///landing/web --root hdfs:///lake/activity \\
        --ledger hdfs:///lake/activity_ledger --database shop --table activity

Prints one line per loaded file (file name, batch, rows) and exits non-zero on failure, so the
scheduler that runs it can alert and retry. With ``--stream --checkpoint LOCATION`` the same load runs
as a file stream: it processes the files present and stops, or keeps polling with ``--poll``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from eventlake.plans.ingest import LoadSettings, ingest
from eventlake.streaming.file_stream import start_stream_ingest
from eventlake.schema import (
    DEFAULT_CODEC,
    DEFAULT_DAY_FORMAT,
    DEFAULT_MAX_RECORDS_PER_FILE,
    DEFAULT_ROW_GROUP_BYTES,
    DEFAULT_ZONE,
    SUPPORTED_CODECS,
)


def parse_args(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="eventlake", description="Load new landing CSV files into the table.")
    parser.add_argument("--input", required=True, help="landing directory")
    parser.add_argument("--root", required=True, help="output root, also the table location")
    parser.add_argument("--ledger", required=True, help="ledger location")
    parser.add_argument("--database", required=True)
    parser.add_argument("--table", required=True)
    parser.add_argument("--reload", action="append", default=[], metavar="FILE_NAME",
                        help="load this file again, replacing its batch (repeatable)")
    parser.add_argument("--rebuild", action="store_true", help="load every current file again")
    parser.add_argument("--zone", default=DEFAULT_ZONE)
    parser.add_argument("--fmt", default=DEFAULT_DAY_FORMAT, help="day-key pattern of yyyy, MM and dd")
    parser.add_argument("--codec", default=DEFAULT_CODEC, choices=SUPPORTED_CODECS)
    parser.add_argument("--max-records-per-file", type=int, default=DEFAULT_MAX_RECORDS_PER_FILE)
    parser.add_argument("--row-group-bytes", type=int, default=DEFAULT_ROW_GROUP_BYTES)
    parser.add_argument("--partition-sync", default="full", choices=("full", "written"))
    parser.add_argument("--stream", action="store_true",
                        help="run as a file stream with a checkpoint instead of a single batch run")
    parser.add_argument("--checkpoint", help="stream checkpoint location (required with --stream)")
    parser.add_argument("--poll", metavar="INTERVAL",
                        help="with --stream, keep polling at this interval (for example '1 minute') "
                             "instead of processing what is there and stopping")
    args = parser.parse_args(argv)
    if args.stream and not args.checkpoint:
        parser.error("--stream needs --checkpoint")
    if args.stream and (args.reload or args.rebuild):
        parser.error("--reload and --rebuild run as batch loads, not with --stream")
    return args


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    session = spark or SparkSession.builder.appName("eventlake-load").getOrCreate()
    settings = LoadSettings(
        zone=args.zone,
        fmt=args.fmt,
        codec=args.codec,
        max_records_per_file=args.max_records_per_file,
        row_group_bytes=args.row_group_bytes,
        partition_sync=args.partition_sync,
    )
    if args.stream:
        query = start_stream_ingest(session, args.input, args.root, args.database, args.table, args.checkpoint,
                                    args.ledger, settings, available_now=args.poll is None,
                                    processing_time=args.poll)
        query.awaitTermination()
        return 0
    report = ingest(session, args.input, args.root, args.ledger, args.database, args.table,
                    reload=args.reload, reload_all=args.rebuild, settings=settings)
    for row in report.collect():
        print(f"{row.file_name}\t{row.batch}\t{row.n_rows}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
