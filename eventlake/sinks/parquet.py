"""Partitioned Parquet output: one directory per batch, then per local day.

Writes never shuffle: rows go from the CSV scan through the projection into
the writer, which sorts within each task by partition. File size is bounded by
``maxRecordsPerFile`` and the Parquet row-group size by ``parquet.block.size``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.schema import (
    DEFAULT_CODEC,
    DEFAULT_MAX_RECORDS_PER_FILE,
    DEFAULT_ROW_GROUP_BYTES,
    PARTITION_COLUMNS,
    SUPPORTED_CODECS,
    TABLE_DATA_COLUMNS,
    TABLE_SCHEMA,
)


class UnsupportedCodecError(ValueError):
    """Raised before any write when the Parquet codec name is not supported."""


def writer_options(codec: str = DEFAULT_CODEC, max_records_per_file: int = DEFAULT_MAX_RECORDS_PER_FILE,
                   row_group_bytes: int = DEFAULT_ROW_GROUP_BYTES) -> dict[str, str]:
    """Parquet writer options for a codec, a per-file row cap and a row-group size."""
    if codec not in SUPPORTED_CODECS:
        raise UnsupportedCodecError(f"unsupported Parquet codec {codec!r}; use one of {', '.join(SUPPORTED_CODECS)}")
    if max_records_per_file <= 0 or row_group_bytes <= 0:
        raise ValueError("max_records_per_file and row_group_bytes must be positive")
    return {
        "compression": "uncompressed" if codec == "none" else codec,
        "maxRecordsPerFile": str(max_records_per_file),
        "parquet.block.size": str(row_group_bytes),
        # Lets a search for one user skip row groups; Parquet writes it only where a column's dictionary can't tell.
        "parquet.bloom.filter.enabled#user_id": "true",
        "parquet.bloom.filter.adaptive.enabled": "true",
        # Filters from 1 MB down to 2 KB are tried, so that a day with few users gets a small one.
        "parquet.bloom.filter.candidates.number#user_id": "10",
    }


def table_rows(curated: DataFrame) -> DataFrame:
    """Curated rows conformed to the published table: its column order, partition columns last, and
    its declared types (a value that does not fit its type becomes null rather than failing the load)."""
    types = {f.name: f.dataType for f in TABLE_SCHEMA.fields}
    return curated.select(
        *[
            (F.col(c) if curated.schema[c].dataType == types[c] else F.col(c).try_cast(types[c])).alias(c)
            for c in (*TABLE_DATA_COLUMNS, *PARTITION_COLUMNS)
        ]
    )


def write_partitioned(curated: DataFrame, root: str, **options) -> None:
    """Write curated rows under ``root`` as ``batch=<key>/date_partition=<day>/part-*.parquet``.

    Only the (batch, day) partitions present in ``curated`` are replaced
    (dynamic partition overwrite), so every other batch keeps its files, and
    re-running the same write after a failure replaces its own partial output
    instead of adding to it. Rows with no valid time go to the null day.
    """
    (
        table_rows(curated)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**writer_options(**options))
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(root)
    )


def read_output(spark: SparkSession, root: str) -> DataFrame:
    """Read an output root back by path, with partition values kept as text (no date inference)."""
    return spark.read.schema(TABLE_SCHEMA).option("basePath", root).parquet(root)


def output_file_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per (batch, date_partition) directory: n_rows, n_files and max_file_rows (rows of its largest file).

    Counts come from reading the files back; only the partition columns and
    the file path are needed, so no data column is decoded.
    """
    per_file = (
        read_output(spark, root)
        .select("batch", "date_partition", F.col("_metadata.file_path").alias("file"))
        .groupBy("batch", "date_partition", "file")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return per_file.groupBy("batch", "date_partition").agg(
        F.sum("rows").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_files"),
        F.max("rows").cast("bigint").alias("max_file_rows"),
    )
