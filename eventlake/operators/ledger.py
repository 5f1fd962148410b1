"""The load ledger: an append-only Parquet table of finished files.

A file's identity is its name alone. The ledger is only ever appended to, so
earlier records (repeats, names of files that are gone) stay as they are.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.times import utc_now
from eventlake.schema import LEDGER_SCHEMA


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """The ledger's rows; a ledger that does not exist yet reads as empty.

    Only a missing path counts as empty: any other read error propagates, so
    an unreadable ledger never makes every file look pending.
    """
    try:
        return spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER_SCHEMA)


def pending_files(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Files whose name no ledger record holds (exact comparison): path, file_name, batch.

    Ledger names are deduplicated first (a map-side combine), so a name recorded
    many times weighs as one row in the join.
    """
    recorded = ledger.select("file_name").distinct()
    return files.join(recorded, "file_name", "left_anti").select("path", "file_name", "batch")


def reload_notes(ledger_path: str) -> str:
    """Where started reloads are noted, beside the ledger."""
    return ledger_path.rstrip("/") + "_reloads"


def finished_records(ledger: DataFrame, notes: DataFrame) -> DataFrame:
    """Ledger records without the files whose latest reload started after their latest record.

    Such a reload stopped on its way, so the files are pending again.
    """
    started = notes.groupBy("file_name").agg(F.max("finished_at").alias("started_at"))
    last = ledger.groupBy("file_name").agg(F.max("finished_at").alias("finished_at"))
    open_again = last.join(started, "file_name").where("started_at > finished_at")
    return ledger.join(open_again, "file_name", "left_anti")


def record_completed(files: DataFrame, ledger_path: str) -> None:
    """Append one ledger record per file: file_name, batch and the UTC time of recording.

    Call it only after the files' data is written and published; a run that
    stops before this point leaves the files pending, and the next run loads
    them again over their own earlier output.
    """
    (
        files.select("file_name", "batch", utc_now().alias("finished_at"))
        .coalesce(1)  # one small file per run: the rows are a run's file list, not event data
        .write.mode("append")
        .parquet(ledger_path)
    )


def ledger_records(ledger: DataFrame) -> DataFrame:
    """Distinct (file_name, batch) pairs with the number of ledger rows holding each: n_records."""
    return ledger.groupBy("file_name", "batch").agg(F.count(F.lit(1)).alias("n_records"))


def ledger_audit(ledger: DataFrame, listing: DataFrame, landing_dir: str) -> DataFrame:
    """Audit the ledger against a landing listing.

    One row per recorded name: n_records, last_finished_at, in_landing (a
    non-empty direct child of ``landing_dir`` has that name) and
    edited_after_finish (that file was modified after its last record).
    """
    records = ledger.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.max("finished_at").alias("last_finished_at"),
    )
    present = listing.where(
        (F.col("dir") == F.lit(landing_dir)) & (F.col("length") > 0)
    ).select(F.col("rel_path").alias("file_name"), "modified_at")
    joined = records.join(present, "file_name", "left")
    in_landing = F.col("modified_at").isNotNull()
    return joined.groupBy("file_name", "n_records", "last_finished_at").agg(
        F.max(in_landing).alias("in_landing"),
        F.coalesce(F.max(in_landing & (F.col("modified_at") > F.col("last_finished_at"))), F.lit(False)).alias(
            "edited_after_finish"
        ),
    )
