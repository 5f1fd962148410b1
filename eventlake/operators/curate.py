"""Curation of raw activity rows into the published row shape.

One output row per input row: nothing is filtered or deduplicated, and a bad
value nulls only its own column. All work is built-in Column expressions, so
the projection stays inside whole-stage codegen and never shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.functions.times import (
    day_key,
    day_of_seconds,
    epoch_seconds,
    local_seconds,
    stored_local_timestamp,
    stored_timestamp_text,
    utc_wall_time,
    wall_time_text,
)
from eventlake.functions.values import batch_key, blank_to_null, last_segment, parse_price
from eventlake.schema import DEFAULT_DAY_FORMAT, DEFAULT_ZONE, REQUIRED_COLUMNS, TABLE_DATA_COLUMNS


def convert_event_times(df: DataFrame, column: str = "event_time", zone: str = DEFAULT_ZONE,
                        fmt: str = DEFAULT_DAY_FORMAT) -> DataFrame:
    """Add epoch_seconds, utc_time, local_time, local_date and date_partition for an event-time text column.

    Texts that are not times give null in every added column.
    """
    with_epoch = df.withColumn("epoch_seconds", epoch_seconds(column))
    with_local = with_epoch.withColumn("_local_seconds", local_seconds("epoch_seconds", zone))
    return with_local.withColumns(
        {
            "utc_time": wall_time_text(utc_wall_time("epoch_seconds")),
            "local_time": wall_time_text(utc_wall_time("_local_seconds")),
            "local_date": day_of_seconds("_local_seconds"),
        }
    ).withColumn("date_partition", day_key(F.col("local_date").cast("string"), fmt)).drop("_local_seconds")


def curate_events(raw: DataFrame, zone: str = DEFAULT_ZONE, fmt: str = DEFAULT_DAY_FORMAT) -> DataFrame:
    """Type raw text rows into the published table's shape.

    ``raw`` holds ``path`` and the nine required columns as text (extra
    columns are ignored; a missing required column is an analysis error).
    The result has ``path``, the table's data columns (``timestamp_kst`` is
    stored as in ``stored_local_timestamp``), ``batch`` (the file name
    without its final '.csv') and ``date_partition`` (the local day by ``fmt``).
    Each step is its own projection, so every expensive value is computed
    once per row; the local day is integer arithmetic on the stored time.
    """
    typed = raw.select(
        F.col("path"),
        *[blank_to_null(c).alias(c) if c != "price" else parse_price(blank_to_null("price")).alias("price")
          for c in REQUIRED_COLUMNS],
    ).withColumn("_epoch", epoch_seconds("event_time"))
    local = typed.withColumn("timestamp_kst", stored_local_timestamp("_epoch", zone))
    day = day_of_seconds(F.unix_seconds("timestamp_kst")).cast("string")
    return local.select(
        "path",
        *TABLE_DATA_COLUMNS,
        batch_key(last_segment("path")).alias("batch"),
        day_key(day, fmt).alias("date_partition"),
    )


def published_view(table: DataFrame) -> DataFrame:
    """Rows of the published table with ``timestamp_kst`` shown as local wall-time text ``kst_time``."""
    return table.select(
        "event_time",
        stored_timestamp_text("timestamp_kst").alias("kst_time"),
        *[c for c in TABLE_DATA_COLUMNS if c not in ("event_time", "timestamp_kst")],
        "batch",
        "date_partition",
    )


def curated_view(curated: DataFrame) -> DataFrame:
    """Curated rows with ``path`` and the local wall-time text ``kst_time`` in place of ``timestamp_kst``."""
    return curated.select(
        "path",
        "event_time",
        stored_timestamp_text("timestamp_kst").alias("kst_time"),
        *[c for c in TABLE_DATA_COLUMNS if c not in ("event_time", "timestamp_kst")],
        "batch",
        "date_partition",
    )
