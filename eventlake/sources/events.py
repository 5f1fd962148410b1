"""Reading landing CSV files with a declared schema bound by header names.

Spark's CSV reader binds a user schema by position, so a file whose header
lists the columns in another order would silently swap values. Files are
therefore grouped by their header line; each group is read with an all-text
schema in that header's order (``enforceSchema=False`` re-checks the header),
and the groups are combined with ``unionByName``. Only file paths and header
lines reach the driver; event rows never do.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from eventlake.functions.times import event_instant
from eventlake.functions.values import parse_price
from eventlake.schema import REQUIRED_COLUMNS
from eventlake.sources.paths import decoded_file_path, escape_glob


class MissingColumnsError(ValueError):
    """Raised when a file's header lacks required columns; nothing has been written then."""

    def __init__(self, problems: dict[str, list[str]]):
        self.problems = problems
        detail = "; ".join(f"{path}: missing {', '.join(cols)}" for path, cols in sorted(problems.items()))
        super().__init__(f"landing files lack required columns: {detail}")


def header_names(header: str | None) -> list[str]:
    """Column names of a header line; names may be quoted, and a byte-order mark belongs to none."""
    if not header:
        return []
    return next(csv.reader([header.removeprefix("\ufeff")], escapechar="\\", doublequote=False))


def check_headers(headers: dict[str, list[str]]) -> None:
    """Raise MissingColumnsError if any header (path -> names) lacks a required column."""
    problems = {}
    for path, names in headers.items():
        missing = [c for c in REQUIRED_COLUMNS if c not in names]
        if missing:
            problems[path] = missing
    if problems:
        raise MissingColumnsError(problems)


def _unique_names(names: list[str]) -> list[str]:
    """Header names made unique, so a repeated name cannot make a column ambiguous; the first keeps its name."""
    seen: dict[str, int] = {}
    out = []
    for name in names:
        if name in seen:
            seen[name] += 1
            out.append(f"{name}__dup{seen[name]}")
        else:
            seen[name] = 0
            out.append(name)
    return out


def _text_frames(
    spark: SparkSession, files: dict[str, str], csv_options: dict[str, str]
) -> Iterator[tuple[list[str], DataFrame]]:
    """For each distinct header, its column names and its files' lines as text, with ``path`` in front."""
    by_header: dict[str, list[str]] = {}
    for path, header in files.items():
        by_header.setdefault(header, []).append(path)
    for header, paths in sorted(by_header.items()):
        original = header_names(header)
        names = _unique_names(original)
        frame = spark.read.options(**csv_options).csv(
            [escape_glob(p) for p in sorted(paths)],
            schema=StructType([StructField(n, StringType()) for n in names]),
            header=True,
            # Spark checks the names again, unless they were changed or stand behind a byte-order mark.
            enforceSchema=names != original or header.startswith("\ufeff"),
            mode="PERMISSIVE",
        )
        yield names, frame.select(decoded_file_path(F.col("_metadata.file_path")).alias("path"), *map(_quoted, names))


def _quoted(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def read_raw_events(spark: SparkSession, files: dict[str, str], **csv_options: str) -> DataFrame:
    """Read landing files as text: ``path`` plus the nine required columns, one row per data line.

    ``files`` maps each file path (as listed) to its header line. Every header
    must name all required columns (see ``check_headers``); extra columns are
    dropped. Fields keep their exact text, an empty field is null, and quoted
    fields use the reader's default backslash escape. Further reader options
    (for example ``encoding``) pass through ``csv_options``.
    """
    check_headers({p: header_names(h) for p, h in files.items()})
    parts = [
        frame.select("path", *[F.col(c) for c in REQUIRED_COLUMNS])
        for _, frame in _text_frames(spark, files, csv_options)
    ]
    if not parts:
        empty = StructType([StructField("path", StringType())] + [StructField(c, StringType()) for c in REQUIRED_COLUMNS])
        return spark.createDataFrame([], empty)
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def typed_events(raw: DataFrame) -> DataFrame:
    """Raw events with ``price`` typed as a double (null when the text is not a number)."""
    return raw.withColumn("price", parse_price("price"))


def read_inferred(spark: SparkSession, paths: list[str], **csv_options: str) -> DataFrame:
    """Read landing files with column types inferred from the whole data (an extra full pass).

    Kept for comparison with the declared-schema reader: inference turns ids
    such as '007' into integers and a column with one bad value into text, so
    loads use ``read_raw_events``. Times are inferred in UTC.
    """
    return spark.read.options(timeZone="UTC", **csv_options).csv(
        [escape_glob(p) for p in paths], header=True, inferSchema=True
    ).withColumn("path", decoded_file_path(F.col("_metadata.file_path")))


def inferred_types(spark: SparkSession, files: dict[str, str], **csv_options: str) -> DataFrame:
    """Per file and column: the narrowest type that fits all its values, and the ids this type would alter.

    Columns: path, column_name, data_type (int, bigint, double, timestamp or
    string), n_values (non-empty fields) and n_altered (fields of whole-number
    columns whose text is not the number's plain digits, such as '007'). It
    shows what type inference would do to a file before anyone relies on it.
    Each file becomes one row before anything is shuffled; a file without
    lines has string columns without values.
    """

    def measured(name: str) -> Column:
        text = F.nullif(_quoted(name), F.lit(""))
        whole = F.when(text.rlike(r"^[+-]?\d+\z"), text.try_cast("bigint"))
        trimmed = F.trim(text)
        times = [trimmed, F.concat(trimmed, F.lit(" 00:00:00")), F.concat(F.lit("2000-01-01 "), trimmed)]
        is_time = F.when(text.contains(":") | text.contains("-"), F.coalesce(*map(event_instant, times)))
        fits = lambda typed: F.count(typed) == F.count(text)
        kind = (
            F.when(F.count(text) == 0, "string")
            .when(fits(whole.try_cast("int")), "int")
            .when(fits(whole), "bigint")
            .when(fits(parse_price(text)), "double")
            .when(fits(is_time), "timestamp")
            .otherwise("string")
        )
        altered = F.when(kind.isin("int", "bigint"), F.count_if(whole.cast("string") != text)).otherwise(0)
        return F.struct(F.lit(name).alias("column_name"), kind.alias("data_type"),
                        F.count(text).alias("n_values"), altered.cast("bigint").alias("n_altered"))

    rows = [(path, name) for path, header in files.items() for name in _unique_names(header_names(header))]
    columns = spark.createDataFrame(rows, "path string, column_name string")
    found = [
        frame.groupBy("path").agg(F.array(*map(measured, names)).alias("found")).select("path", F.inline("found"))
        for names, frame in _text_frames(spark, files, csv_options)
    ]
    if not found:
        return columns.selectExpr("*", "'string' AS data_type", "0L AS n_values", "0L AS n_altered")
    return columns.join(reduce(DataFrame.unionByName, found), ["path", "column_name"], "left").select(
        "path",
        "column_name",
        F.coalesce("data_type", F.lit("string")).alias("data_type"),
        F.coalesce("n_values", F.lit(0)).cast("bigint").alias("n_values"),
        F.coalesce("n_altered", F.lit(0)).cast("bigint").alias("n_altered"),
    )
