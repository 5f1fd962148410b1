"""Taking over the output of the earlier load, so that its history need not be loaded from CSV again.

The earlier load wrote one folder per landing file, named by the file's name up to its
first dot and partitioned by ``date_partition``. It kept no event time, ids as whole
numbers and prices as text, and left an empty marker ``<file name>_SUCCESS`` beside the
folders for every finished file. Files whose names agree up to the first dot wrote over
each other, so their folders can't be trusted and they stay for the next ordinary load.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.catalog import NULL_PARTITION, check_location, ensure_database, ensure_table, sync_partitions
from eventlake.functions.values import batch_key, blank_to_null, parse_price
from eventlake.operators.ledger import pending_files, read_ledger, record_completed
from eventlake.plans.ingest import LoadSettings
from eventlake.plans.rewrite import finish_rewrite
from eventlake.schema import TABLE_DATA_COLUMNS
from eventlake.sinks.parquet import write_partitioned, writer_options
from eventlake.sources.paths import decoded_file_path, escape_glob, folder_entries

OLD_SCHEMA = """timestamp_kst timestamp, event_type string, product_id long, category_id long, category_code string, brand string,
price string, user_id long, user_session string"""

MARKER = "_SUCCESS"


def _old_rows(spark: SparkSession, old_root: str, files: DataFrame, folders: list[str]) -> DataFrame:
    """Rows of the old folders in the published table's shape."""
    paths = [escape_glob(f"{old_root.rstrip('/')}/{f}") for f in folders]
    # Every folder is a partitioned table of its own, so the day is taken from the path.
    rows = spark.read.schema(OLD_SCHEMA).option("recursiveFileLookup", "true").parquet(*paths)
    steps = F.split(decoded_file_path(F.col("_metadata.file_path")), "/")
    day = F.substring_index(F.element_at(steps, -2), "=", -1)
    rows = rows.select("*", F.element_at(steps, -3).alias("folder"), F.when(day != NULL_PARTITION, decoded_file_path(day)).alias("date_partition"))
    own = {"event_time": F.lit(None).cast("string"), "timestamp_kst": F.col("timestamp_kst"), "price": parse_price(blank_to_null("price"))}
    columns = [own.get(c, F.col(c).cast("string")).alias(c) for c in TABLE_DATA_COLUMNS]
    # One row per file: sent to every task, so that no old row is shuffled and no large folder gathers in one task.
    return rows.join(F.broadcast(files.select("folder", "batch")), "folder").select(*columns, "batch", "date_partition")


def migrate_old_output(spark: SparkSession, old_root: str, root: str, ledger_path: str, database: str, table: str,
                       settings: LoadSettings = LoadSettings()) -> DataFrame:
    """Publish every old folder that exactly one finished file names, and record those files; return file_name and batch.

    Files that the ledger already names are left alone. The old output stays as it is, and
    a run that stops is completed by the next one.
    """
    entries = folder_entries(spark, old_root)
    finished = [name.removesuffix(MARKER) for name, is_folder in entries if not is_folder and name.endswith(MARKER) and name != MARKER]
    folder_of = {name: name.split(".", 1)[0] for name in finished}
    users = Counter(folder_of.values())
    own = [(folder, name) for name, folder in folder_of.items() if users[folder] == 1]
    found = spark.createDataFrame(own, "folder string, file_name string").select(
        "folder", F.col("folder").alias("path"), "file_name", batch_key("file_name").alias("batch"))
    pending = pending_files(found, read_ledger(spark, ledger_path)).withColumnRenamed("path", "folder").collect()
    if not pending:
        return found.select("file_name", "batch").limit(0)
    files = spark.createDataFrame(pending)
    ensure_database(spark, database)
    ensure_table(spark, database, table, root, writer_options(**settings.writer()))
    check_location(spark, database, table, root)
    finish_rewrite(spark, root, database, table, settings.max_records_per_file, settings.codec)
    # A file that had only a header has a marker, but no folder.
    folders = {name for name, is_folder in entries if is_folder} & {r["folder"] for r in pending}
    if folders:
        write_partitioned(_old_rows(spark, old_root, files, sorted(folders)), root, **settings.writer())
    sync_partitions(spark, database, table)
    record_completed(files, ledger_path)
    return files.select("file_name", "batch")
