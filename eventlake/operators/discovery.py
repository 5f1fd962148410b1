"""Which landing entries a load reads, and whether their headers can be loaded.

A listing is a DataFrame with one row per entry below a landing directory:
``path``, ``dir``, ``rel_path``, ``file_name``, ``length`` (and optionally
``modified_at`` and ``header``). The rules are Column expressions, so they run
the same on a live directory listing and on a stored snapshot of one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.functions.values import batch_key
from eventlake.schema import REQUIRED_COLUMNS


def skip_reason(rel_path: Column | str = "rel_path", file_name: Column | str = "file_name",
                length: Column | str = "length") -> Column:
    """Why a load skips an entry, or null when it reads it.

    The first rule that applies wins: 'subdirectory' (not a direct child),
    'extension' (the name does not end with '.csv' exactly, case-sensitive),
    'hidden' (the name starts with '_' or '.'), 'empty' (zero bytes).
    """
    rel = F.col(rel_path) if isinstance(rel_path, str) else rel_path
    name = F.col(file_name) if isinstance(file_name, str) else file_name
    size = F.col(length) if isinstance(length, str) else length
    return (
        F.when(rel.contains("/"), F.lit("subdirectory"))
        .when(~name.endswith(".csv"), F.lit("extension"))
        .when(name.startswith("_") | name.startswith("."), F.lit("hidden"))
        .when(~(size > 0), F.lit("empty"))
    )


def discover_files(listing: DataFrame) -> DataFrame:
    """Entries a load reads, with their batch key: path, dir, file_name, batch (plus header when listed)."""
    extra = [c for c in ("header",) if c in listing.columns]
    return listing.where(skip_reason().isNull()).select(
        "path", "dir", "file_name", batch_key("file_name").alias("batch"), *extra
    )


def skipped_entries(listing: DataFrame) -> DataFrame:
    """Entries a load does not read, each with its reason: path, dir, file_name, reason."""
    return (
        listing.withColumn("reason", skip_reason())
        .where(F.col("reason").isNotNull())
        .select("path", "dir", "file_name", "reason")
    )


def header_checks(header: Column | str = "header") -> dict[str, Column]:
    """missing, extra, reordered and loadable for a comma-separated header line."""
    h = F.col(header) if isinstance(header, str) else header
    names = F.coalesce(F.split(h, ",", -1), F.array().cast("array<string>"))
    required = F.array(*[F.lit(c) for c in REQUIRED_COLUMNS])
    missing = F.filter(required, lambda c: ~F.array_contains(names, c))
    extra = F.filter(names, lambda c: ~F.array_contains(required, c))
    present_in_order = F.filter(names, lambda c: F.array_contains(required, c))
    complete = F.size(missing) == 0
    return {
        "missing": missing,
        "extra": extra,
        "reordered": complete & (present_in_order != required),
        "loadable": complete,
    }


def header_validation(files: DataFrame) -> DataFrame:
    """One row per file with a ``header``: path, missing, extra, reordered, loadable."""
    checks = header_checks("header")
    return files.select("path", *[expr.alias(name) for name, expr in checks.items()])


def discover_directory(spark, landing_dir: str) -> DataFrame:
    """Files a load reads from a live landing directory: path, dir, file_name, batch."""
    from eventlake.sources.landing import list_landing

    return discover_files(list_landing(spark, landing_dir, csv_children_only=True))
