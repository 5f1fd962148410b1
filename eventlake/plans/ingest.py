"""The incremental load: landing CSV files in, day-partitioned Parquet table and ledger out.

One run:

1. lists the landing directory and selects the files a load reads;
2. takes the files the ledger does not name, plus files named for reload;
3. reads each file's header line and fails before writing anything if any
   file lacks a required column (new files succeed or fail together);
4. reads the files with a schema bound by header names and curates them;
5. creates the database and the external table if absent;
6. notes which recorded files it replaces, writes every batch of the run in one
   job with dynamic partition overwrite, removes the days that a batch no longer
   has, and syncs the table's partitions with the directories on disk;
7. appends one ledger record per loaded file, header-only files included,
   only after the data is written and published.

Write, publish and record are not one transaction. Because the ledger comes
last and every earlier step is repeatable, a run that stops anywhere is
completed by the next run without lost or doubled rows; a reload that stopped
is found by its note, which is younger than the file's last record.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from eventlake.catalog import (
    add_partitions,
    check_location,
    clear_batches,
    clear_partitions,
    ensure_database,
    ensure_table,
    registered_partitions,
    sync_partitions,
    table_name,
)
from eventlake.functions.times import fits_day_format
from eventlake.operators.curate import curate_events
from eventlake.operators.discovery import discover_files
from eventlake.operators.ledger import finished_records, pending_files, read_ledger, record_completed, reload_notes
from eventlake.plans.rewrite import finish_rewrite
from eventlake.schema import (
    DEFAULT_CODEC,
    DEFAULT_DAY_FORMAT,
    DEFAULT_MAX_RECORDS_PER_FILE,
    DEFAULT_ROW_GROUP_BYTES,
    DEFAULT_ZONE,
    PARTITION_COLUMNS,
    TABLE_SCHEMA,
)
from eventlake.sinks.parquet import write_partitioned, writer_options
from eventlake.sources.events import check_headers, header_names, read_raw_events
from eventlake.sources.landing import collect_headers, list_landing
from eventlake.sources.paths import escape_glob, partition_folder

LOAD_REPORT_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("batch", StringType()),
        StructField("n_rows", LongType()),
        StructField("n_days", LongType()),
    ]
)


@dataclass(frozen=True)
class LoadSettings:
    """How rows are curated and written."""

    zone: str = DEFAULT_ZONE
    fmt: str = DEFAULT_DAY_FORMAT
    codec: str = DEFAULT_CODEC
    max_records_per_file: int = DEFAULT_MAX_RECORDS_PER_FILE
    row_group_bytes: int = DEFAULT_ROW_GROUP_BYTES
    # "full": list the whole output root and make the catalog match it (adds and drops);
    # "written": register only the partitions this run wrote, for tables with very many partitions.
    partition_sync: str = "full"

    def writer(self) -> dict:
        return {
            "codec": self.codec,
            "max_records_per_file": self.max_records_per_file,
            "row_group_bytes": self.row_group_bytes,
        }


@dataclass(frozen=True)
class LandingFile:
    """A file to load: its path as listed, its name, its batch key, whether its batch is replaced,
    and its header line once read."""

    path: str
    file_name: str
    batch: str
    replace: bool = False
    header: str | None = None


def publish(spark: SparkSession, root: str, database: str, table: str, settings: LoadSettings = LoadSettings()) -> None:
    """Create the database and the external table at ``root`` if absent, then sync partitions with disk."""
    ensure_database(spark, database)
    ensure_table(spark, database, table, root, writer_options(**settings.writer()))
    sync_partitions(spark, database, table)


def select_files(spark: SparkSession, input_dir: str, ledger_path: str, reload: Iterable[str] = (),
                 reload_all: bool = False) -> list[LandingFile]:
    """Files a run loads: pending files plus files named for reload (or all files with ``reload_all``).

    Reload names match landing file names exactly; names that match no
    selected file do nothing. Only file metadata reaches the driver.
    """
    files = discover_files(list_landing(spark, input_dir, csv_children_only=True))
    records = finished_records(read_ledger(spark, ledger_path), read_ledger(spark, reload_notes(ledger_path)))
    pending = pending_files(files, records).withColumn("replace", F.lit(False))
    if reload_all:
        requested = files
    else:
        names = sorted(set(reload))
        requested = files.where(F.col("file_name").isin(names)) if names else files.limit(0)
    requested = requested.select("path", "file_name", "batch", F.lit(True).alias("replace"))
    chosen = (
        pending.unionByName(requested)
        .groupBy("path", "file_name", "batch")
        .agg(F.max("replace").alias("replace"))
    )
    found = [LandingFile(r["path"], r["file_name"], r["batch"], r["replace"]) for r in chosen.collect()]
    headers = _headers(spark, found)
    return [replace(f, header=headers[f.path]) for f in found]


def _headers(spark: SparkSession, files: list[LandingFile]) -> dict[str, str]:
    known = {f.path: f.header for f in files if f.header is not None}
    missing = [f.path for f in files if f.header is None]
    if missing:
        listed = spark.createDataFrame([(p,) for p in missing], "path string")
        known.update({r["path"]: r["header"] for r in collect_headers(spark, listed)})
    return known


def held_partitions(spark: SparkSession, root: str, batches: list[str]) -> dict[tuple[str, str | None], int]:
    """Rows of each (batch, date_partition) on disk, reading only the folders of these batches."""
    folders = ",".join(escape_glob(partition_folder("batch", b)).replace(",", "\\,") for b in batches)
    try:
        rows = spark.read.schema(TABLE_SCHEMA).option("basePath", root).parquet(f"{escape_glob(root.rstrip('/'))}/{{{folders}}}")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    counts = rows.groupBy(*PARTITION_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return {(r.batch, r.date_partition): r.n for r in counts.collect()}


def load_files(spark: SparkSession, files: list[LandingFile], root: str, ledger_path: str | None, database: str,
               table: str, settings: LoadSettings = LoadSettings()) -> DataFrame:
    """Load the given files (steps 3-7 of a run) and report file_name, batch, n_rows, n_days per file.

    All batches are written by one dynamic-overwrite job, which replaces
    exactly the (batch, day) partitions it writes. Days that a batch still has
    on disk but not in its new rows are then removed; no source file is read twice.
    With ``ledger_path`` None nothing is recorded (a stream keeps its own checkpoint).
    """
    options = writer_options(**settings.writer())
    if settings.partition_sync not in ("full", "written"):
        raise ValueError(f"partition_sync must be 'full' or 'written', not {settings.partition_sync!r}")
    if not files:
        return spark.createDataFrame([], LOAD_REPORT_SCHEMA)
    headers = _headers(spark, files)
    check_headers({p: header_names(h) for p, h in headers.items()})

    ensure_database(spark, database)
    ensure_table(spark, database, table, root, options)
    check_location(spark, database, table, root)
    finish_rewrite(spark, root, database, table, settings.max_records_per_file, settings.codec)

    def listed(chosen: list[LandingFile]) -> DataFrame:
        return spark.createDataFrame(
            [(f.path, f.file_name, f.batch) for f in chosen], "path string, file_name string, batch string"
        )

    replaced = [f for f in files if f.replace]
    if ledger_path is not None and replaced:
        record_completed(listed(replaced), reload_notes(ledger_path))
        # Days keyed by another pattern are sure to be left over, so those batches go as a whole first.
        # Should the run stop here, its note makes the next one load them.
        old_keys = registered_partitions(spark, database, table).where(~fits_day_format("date_partition", settings.fmt))
        stale = {r.batch for r in old_keys.select("batch").distinct().collect()}
        clear_batches(spark, database, table, sorted(stale & {f.batch for f in replaced}))

    # One write for every file of the run; the (batch, day) pairs it writes are collected on the way.
    written = Observation(f"written_partitions_{uuid.uuid4().hex}")
    raw = read_raw_events(spark, {f.path: headers[f.path] for f in files})
    rows = curate_events(raw, settings.zone, settings.fmt).observe(
        written, F.collect_set(F.struct(*PARTITION_COLUMNS)).alias("parts"), F.count(F.lit(1)).alias("n"))
    write_partitioned(rows, root, **settings.writer())
    now = {(p[0], p[1]) for p in written.get["parts"]}

    # A day on disk that the new rows lack is left over: from a file that lost it, or an interrupted run.
    held = held_partitions(spark, root, sorted({f.batch for f in files}))
    clear_partitions(spark, database, table, sorted(held.keys() - now, key=repr))
    if settings.partition_sync == "full":
        sync_partitions(spark, database, table)
    else:
        add_partitions(spark, database, table, list(now))
    # Files changed under the table's location by path, so drop its cached file listing.
    spark.catalog.refreshTable(table_name(database, table))

    held = {k: n for k, n in held.items() if k in now}
    if sum(held.values()) != written.get["n"]:
        raise RuntimeError(f"{sum(held.values())} rows lie below {root}, but {written.get['n']} were written")
    if ledger_path is not None:
        record_completed(listed(files), ledger_path)
    n_rows, days = Counter(), Counter()
    for (batch, day), n in held.items():
        n_rows[batch] += n
        days[batch] += day is not None
    return spark.createDataFrame([(f.file_name, f.batch, n_rows[f.batch], days[f.batch]) for f in files], LOAD_REPORT_SCHEMA)


def ingest(spark: SparkSession, input_dir: str, root: str, ledger_path: str, database: str, table: str,
           reload: Iterable[str] = (), reload_all: bool = False,
           settings: LoadSettings = LoadSettings()) -> DataFrame:
    """Run the load over ``input_dir``; return file_name, batch and n_rows of each file loaded by this run.

    With nothing pending and nothing to reload, the run reads, writes,
    publishes and records nothing and returns zero rows.
    """
    writer_options(**settings.writer())
    files = select_files(spark, input_dir, ledger_path, reload, reload_all)
    return load_files(spark, files, root, ledger_path, database, table, settings).drop("n_days")


def rebuild(spark: SparkSession, input_dir: str, root: str, ledger_path: str, database: str, table: str,
            settings: LoadSettings = LoadSettings()) -> DataFrame:
    """Backfill: load every current file again, recorded or not, replacing each of its batches whole."""
    return ingest(spark, input_dir, root, ledger_path, database, table, reload_all=True, settings=settings)


def reload_files(spark: SparkSession, input_dir: str, root: str, ledger_path: str, database: str, table: str,
                 requests: DataFrame, settings: LoadSettings = LoadSettings()) -> DataFrame:
    """Load the files named by operator requests again, replacing each of their batches whole.

    ``requests`` has a ``file_name`` column; names match selected landing
    files exactly, repeats count once and unmatched names do nothing.
    Returns file_name, batch, n_rows and n_days (distinct non-null days) per
    reloaded file, read back from the table.
    """
    names = [r.file_name for r in requests.select("file_name").where(F.col("file_name").isNotNull()).distinct().collect()]
    files = [f for f in select_files(spark, input_dir, ledger_path, names) if f.replace]
    return load_files(spark, files, root, ledger_path, database, table, settings)


def read_day(spark: SparkSession, database: str, table: str, day: str) -> DataFrame:
    """Rows of one local day from every batch; partition pruning limits the scan to that day's directories."""
    return spark.table(table_name(database, table)).where(F.col("date_partition") == F.lit(day))
