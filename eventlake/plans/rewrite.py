"""Rewriting data files of the published table: compaction and the erasure of users.

A rewrite never risks a row. The rows that stay are first copied to a folder beside the
output root, and a note says that the copy is complete; only then do they replace their
partitions. A run that stops before the note has changed nothing. After one that stops
later, `finish_rewrite` puts the copy in place again; every load, compaction and erasure
does this first, so the table is whole before anything else changes it.

Only the partitions concerned are read and written. Rows reach their new files by their
place in the old ones, so a partition of any size is written by as many tasks as it needs files.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import batched

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from eventlake.catalog import NULL_PARTITION, check_location, clear_partitions, table_name
from eventlake.schema import DEFAULT_CODEC, DEFAULT_MAX_RECORDS_PER_FILE, PARTITION_COLUMNS, TABLE_SCHEMA
from eventlake.sinks.parquet import read_output, write_partitioned

#: Partitions rewritten at a time, which bounds the size of the copy.
PARTITIONS_AT_ONCE = 5_000

_COPY_SCHEMA = StructType([*TABLE_SCHEMA.fields, StructField("file_number", IntegerType())])

Partition = tuple[str, str | None]


def _copy_path(root: str) -> str:
    return root.rstrip("/") + "_rewrite"


def _notes_path(root: str) -> str:
    return root.rstrip("/") + "_rewrite_notes"


def _note(spark: SparkSession, root: str, step: str) -> None:
    spark.createDataFrame([(step,)], "step string").coalesce(1).write.mode("append").parquet(_notes_path(root))


def _put_in_place(spark: SparkSession, root: str, database: str, table: str, max_rows: int, codec: str) -> None:
    """Replace partitions with their copied rows; repeating it changes nothing."""
    copy = spark.read.schema(_COPY_SCHEMA).parquet(_copy_path(root))
    write_partitioned(copy.repartition(*PARTITION_COLUMNS, "file_number"), root, max_records_per_file=max_rows, codec=codec)
    _note(spark, root, "placed")
    spark.createDataFrame([], _COPY_SCHEMA).write.mode("overwrite").parquet(_copy_path(root))
    spark.catalog.refreshTable(table_name(database, table))


def finish_rewrite(spark: SparkSession, root: str, database: str, table: str,
                   max_rows: int = DEFAULT_MAX_RECORDS_PER_FILE, codec: str = DEFAULT_CODEC) -> bool:
    """Complete a rewrite that stopped after its copy was complete; return whether there was one."""
    try:
        steps = spark.read.schema("step string").parquet(_notes_path(root)).groupBy("step").count().collect()
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    counts = {r["step"]: r["count"] for r in steps}
    if counts.get("copied", 0) <= counts.get("placed", 0):
        return False
    _put_in_place(spark, root, database, table, max_rows, codec)
    return True


def _of_partitions(partitions: Iterable[Partition]) -> Column:
    """Whether a row lies in one of the partitions; other partitions' files are not opened."""
    key = F.concat_ws("/", "batch", F.coalesce("date_partition", F.lit(NULL_PARTITION)))
    return key.isin([f"{batch}/{NULL_PARTITION if day is None else day}" for batch, day in partitions])


def _located(rows: DataFrame) -> DataFrame:
    return rows.select("*", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))


def _files(rows: DataFrame, max_rows: int) -> DataFrame:
    """Each data file with its rows, the rows of its partition in files before it, and whether the partition needs a rewrite.

    Only row counts are read, which the file footers hold.
    """
    files = rows.select(*PARTITION_COLUMNS, F.col("_metadata.file_path").alias("file")).groupBy(*PARTITION_COLUMNS, "file").agg(F.count(F.lit(1)).alias("n"))
    together = Window.partitionBy(*PARTITION_COLUMNS)
    needed = F.ceil(F.sum("n").over(together) / max_rows)
    return files.select(
        *PARTITION_COLUMNS, "file", "n",
        (F.sum("n").over(together.orderBy("file")) - F.col("n")).alias("before"),
        ((F.count(F.lit(1)).over(together) > needed) | (F.max("n").over(together) > max_rows)).alias("scattered"),
    )


def _numbered(rows: DataFrame, files: DataFrame, max_rows: int) -> DataFrame:
    """Located rows with the number of their new file; the list of old files goes to every task, so no row is shuffled for it."""
    number = F.floor((F.col("before") + F.col("row")) / max_rows).cast("int").alias("file_number")
    return rows.join(F.broadcast(files.select("file", "before")), "file").select(*TABLE_SCHEMA.names, number)


def _rewrite(spark: SparkSession, output: DataFrame, root: str, database: str, table: str, partitions: list[Partition],
             max_rows: int, codec: str, stays: Column | None = None) -> None:
    """Write partitions anew, without the rows for which `stays` is false.

    `output` is the output root as it was read to find them, so its folders are not listed again.
    """
    for some in batched(partitions, PARTITIONS_AT_ONCE):
        rows = output.where(_of_partitions(some))
        kept = _located(rows) if stays is None else _located(rows).where(stays)
        _numbered(kept, _files(rows, max_rows), max_rows).write.mode("overwrite").parquet(_copy_path(root))
        _note(spark, root, "copied")
        _put_in_place(spark, root, database, table, max_rows, codec)


def compact_table(spark: SparkSession, root: str, database: str, table: str,
                  max_rows: int = DEFAULT_MAX_RECORDS_PER_FILE, codec: str = DEFAULT_CODEC) -> int:
    """Leave every partition with as few files of at most `max_rows` rows as it can have; return how many were rewritten.

    The rows stay the same, and so do ledger, partition list and the files of partitions that are compact already.
    """
    check_location(spark, database, table, root)
    finish_rewrite(spark, root, database, table, max_rows, codec)
    output = read_output(spark, root)
    scattered = _files(output, max_rows).where("scattered").select(*PARTITION_COLUMNS).distinct()
    partitions = [tuple(r) for r in scattered.collect()]
    _rewrite(spark, output, root, database, table, partitions, max_rows, codec)
    return len(partitions)


def find_user_rows(spark: SparkSession, database: str, table: str, user_ids: Iterable[str]) -> DataFrame:
    """All published rows of the given users, ids compared as exact text.

    The condition reaches the Parquet reader, which skips every row group whose dictionary
    or Bloom filter of `user_id` holds none of them.
    """
    return spark.table(table_name(database, table)).where(F.col("user_id").isin(sorted(set(user_ids))))


def erase_users(spark: SparkSession, root: str, database: str, table: str, user_ids: Iterable[str],
                max_rows: int = DEFAULT_MAX_RECORDS_PER_FILE, codec: str = DEFAULT_CODEC) -> int:
    """Remove all rows of the given users from the data files; return how many partitions held some.

    Rows without a user stay. Partitions that hold none of the users keep their files, and
    those left without rows go from disk and catalog. The ledger stays, so no later load
    brings the rows back, except one that is asked to load their file again.
    """
    check_location(spark, database, table, root)
    finish_rewrite(spark, root, database, table, max_rows, codec)
    ids = sorted(set(user_ids))
    erased = F.coalesce(F.col("user_id").isin(ids), F.lit(False))
    output = read_output(spark, root)
    partitions = [tuple(r) for r in output.where(erased).select(*PARTITION_COLUMNS).distinct().collect()]
    _rewrite(spark, output, root, database, table, partitions, max_rows, codec, ~erased)
    # What still holds such rows now held nothing else.
    left = [tuple(r) for r in read_output(spark, root).where(erased).select(*PARTITION_COLUMNS).distinct().collect()]
    clear_partitions(spark, database, table, left)
    if left:
        spark.catalog.refreshTable(table_name(database, table))
    return len(partitions)
