"""Publishing the output root as an external partitioned Parquet table.

All statements quote identifiers and escape the location literal. Creating the
database and the table is idempotent and never alters an existing table.
Partition sync adds partitions found on disk and drops registered ones whose
directory is gone.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.schema import PARTITION_COLUMNS, TABLE_SCHEMA
from eventlake.sources.paths import decoded_file_path, same_location

# Directory name Spark and Hive use for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def quote_identifier(name: str) -> str:
    """Backtick-quote an identifier, doubling any backtick inside it."""
    return "`" + name.replace("`", "``") + "`"


def string_literal(text: str) -> str:
    """A SQL string literal holding ``text`` exactly."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def table_name(database: str, table: str) -> str:
    return f"{quote_identifier(database)}.{quote_identifier(table)}"


def ensure_database(spark: SparkSession, database: str) -> None:
    """Create the database if it does not exist."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)}")


def ensure_table(spark: SparkSession, database: str, table: str, location: str,
                 options: dict[str, str] | None = None) -> None:
    """Create the external Parquet table at ``location`` if it does not exist.

    Columns: event_time string, timestamp_kst timestamp, event_type,
    product_id, category_id, category_code, brand string, price double,
    user_id, user_session string; partitioned by batch, then date_partition.
    ``options`` (codec, row cap, row-group size) are stored with the table and
    apply to writes that go through it.
    """
    stored = ""
    if options:
        stored = "\nOPTIONS (" + ", ".join(
            f"{string_literal(k)} = {string_literal(v)}" for k, v in sorted(options.items())
        ) + ")"
    data = ",\n  ".join(
        f"{quote_identifier(f.name)} {f.dataType.simpleString().upper()}"
        for f in TABLE_SCHEMA.fields
    )
    spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {table_name(database, table)} (
  {data}
)
USING parquet
PARTITIONED BY ({", ".join(quote_identifier(c) for c in PARTITION_COLUMNS)})
LOCATION {string_literal(location)}{stored}"""
    )


def sync_partitions(spark: SparkSession, database: str, table: str) -> None:
    """Register every partition directory on disk and drop registered partitions whose directory is gone."""
    spark.sql(f"MSCK REPAIR TABLE {table_name(database, table)} SYNC PARTITIONS")


def registered_partitions(spark: SparkSession, database: str, table: str) -> DataFrame:
    """The table's registered partitions with decoded values: batch, date_partition (null for the null day)."""
    listed = spark.sql(f"SHOW PARTITIONS {table_name(database, table)}")
    spec = F.split(F.col("partition"), "/")

    def value(i: int, name: str):
        raw = F.substring_index(spec.getItem(i), "=", -1)
        return F.when(raw != F.lit(NULL_PARTITION), decoded_file_path(raw)).alias(name)

    return listed.select(*[value(i, name) for i, name in enumerate(PARTITION_COLUMNS)])


def _partition_value(value: str | None) -> str:
    return "NULL" if value is None else string_literal(value)


def _partition_specs(partitions: list[tuple[str, str | None]], per_statement: int) -> Iterator[tuple[str, ...]]:
    """PARTITION clauses of distinct partitions, as many at a time as one statement takes."""
    batch, day = map(quote_identifier, PARTITION_COLUMNS)
    distinct = sorted(set(partitions), key=repr)
    return batched((f"PARTITION ({batch} = {_partition_value(b)}, {day} = {_partition_value(d)})" for b, d in distinct), per_statement)


def add_partitions(spark: SparkSession, database: str, table: str, partitions: list[tuple[str, str | None]],
                   per_statement: int = 500) -> None:
    """Register the given (batch, date_partition) pairs if absent; a null day is the null partition.

    Only the named partitions are touched, so the cost does not grow with the
    size of the table, unlike a full ``sync_partitions``.
    """
    for chunk in _partition_specs(partitions, per_statement):
        spark.sql(f"ALTER TABLE {table_name(database, table)} ADD IF NOT EXISTS {' '.join(chunk)}")


class TableLocationError(ValueError):
    """Raised before any write when an existing table lies elsewhere than the load's output root."""


def check_location(spark: SparkSession, database: str, table: str, root: str) -> None:
    """Raise TableLocationError unless the table reads the files below ``root``."""
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {table_name(database, table)}")
    location = described.where("col_name = 'Location'").first()["data_type"]
    if not same_location(location, root):
        raise TableLocationError(f"{table_name(database, table)} lies at {location}, not at the output root {root}")


def _no_rows(columns: list[str]) -> str:
    """Select list of nulls typed like the table's columns."""
    return ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in TABLE_SCHEMA if f.name in columns)


def clear_batches(spark: SparkSession, database: str, table: str, batches: list[str]) -> None:
    """Remove all rows and partitions of the given batches, with one statement per batch however many days it has.

    Sessions that overwrite partitions dynamically by default keep the rows; `clear_partitions` removes them there.
    """
    batch, day = map(quote_identifier, PARTITION_COLUMNS)
    nothing = _no_rows([f.name for f in TABLE_SCHEMA if f.name != PARTITION_COLUMNS[0]])
    for value in batches:
        spark.sql(f"INSERT OVERWRITE TABLE {table_name(database, table)} PARTITION ({batch} = {_partition_value(value)}, {day}) "
                  f"SELECT {nothing} WHERE false")


def clear_partitions(spark: SparkSession, database: str, table: str, partitions: list[tuple[str, str | None]],
                     per_statement: int = 500) -> None:
    """Remove the given (batch, date_partition) pairs with their rows; no other partition is read or written.

    Rows go by one statement per partition, then the emptied partitions leave the catalog many at a time.
    """
    nothing = _no_rows([f.name for f in TABLE_SCHEMA if f.name not in PARTITION_COLUMNS])
    # Overwriting a partition that the catalog does not know would leave an empty folder behind.
    add_partitions(spark, database, table, partitions)
    for chunk in _partition_specs(partitions, per_statement):
        for spec in chunk:
            spark.sql(f"INSERT OVERWRITE TABLE {table_name(database, table)} {spec} SELECT {nothing} WHERE false")
        spark.sql(f"ALTER TABLE {table_name(database, table)} DROP IF EXISTS {', '.join(chunk)}")
