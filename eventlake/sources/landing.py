"""Listing a landing directory and reading the header line of each file."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from urllib.parse import quote, urlsplit

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from eventlake.functions.times import utc_wall_time
from eventlake.sources.paths import escape_glob, path_part

# Bytes read per step while looking for the end of a file's first line.
_HEADER_CHUNK = 64 * 1024


def listing_from_files(files: DataFrame, landing_dir: str) -> DataFrame:
    """Turn rows of a ``binaryFile`` scan (path, length, modificationTime) into a landing listing:
    path, dir, rel_path, file_name, length, modified_at (UTC wall time)."""
    root = path_part(landing_dir)
    prefix = root + "/" if root != "/" else "/"
    # Compared from the start of the path itself: a bucket may be named like the folder.
    listed = F.regexp_replace(F.regexp_replace("path", r"^[A-Za-z][A-Za-z0-9+.-]*:(?://[^/]*)?", ""), "/+", "/")
    rel_path = F.when(F.startswith(listed, F.lit(prefix)), F.substring(listed, F.lit(len(prefix) + 1), F.lit(1 << 30))).otherwise(listed)
    return files.select(
        "path",
        F.lit(landing_dir).alias("dir"),
        rel_path.alias("rel_path"),
        F.substring_index("path", "/", -1).alias("file_name"),
        "length",
        utc_wall_time(F.unix_seconds("modificationTime")).alias("modified_at"),
    )


def list_landing(spark: SparkSession, landing_dir: str, csv_children_only: bool = False) -> DataFrame:
    """One row per file below ``landing_dir``: path, dir, rel_path, file_name, length, modified_at.

    The listing is a ``binaryFile`` scan whose ``content`` column is never
    selected, so no file is opened; Spark distributes the directory walk when
    there are many directories. Hidden names (leading '_' or '.') and
    zero-byte files never appear in a Spark file scan, which matches the load
    rules that skip them anyway.

    With ``csv_children_only`` the scan is the glob ``<dir>/*.csv``: only direct
    children whose names end with '.csv' are listed, so subfolders such as an
    archive of old uploads are never walked. This is all a load needs.
    """
    if csv_children_only:
        try:
            files = spark.read.format("binaryFile").load(escape_glob(landing_dir.rstrip("/")) + "/*.csv")
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            # No entry matches the glob: the full listing tells an existing folder without CSV
            # children (no rows) from a missing folder (an error).
            listing = list_landing(spark, landing_dir)
            return listing.where(~F.col("rel_path").contains("/") & F.col("file_name").endswith(".csv"))
        return listing_from_files(files.select("path", "length", "modificationTime"), landing_dir)
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(escape_glob(landing_dir))
        .select("path", "length", "modificationTime")
    )
    return listing_from_files(files, landing_dir)


def _open_filesystem(uri: str):
    """A pyarrow file system and path for a file path as Spark lists it (not URL-encoded)."""
    import pyarrow.fs as pafs

    if uri.startswith("file:"):
        path = uri[len("file:"):]
        if path.startswith("//"):
            slash = path.find("/", 2)
            path = path[slash:] if slash >= 0 else "/"
        return pafs.LocalFileSystem(), path
    if urlsplit(uri).scheme == "":
        return pafs.LocalFileSystem(), uri
    return pafs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe=":/@"))


def _first_line(uri: str) -> str | None:
    fs, path = _open_filesystem(uri)
    data = b""
    with fs.open_input_stream(path) as stream:
        while True:
            chunk = stream.read(_HEADER_CHUNK)
            if not chunk:
                break
            data += chunk
            if b"\n" in chunk:
                break
    if not data:
        return None
    line = data.split(b"\n", 1)[0]
    if line.endswith(b"\r"):
        line = line[:-1]
    return line.decode("utf-8", errors="replace")


def read_headers(files: DataFrame) -> DataFrame:
    """Add ``header``, the first line of each file, and ``header_error`` to a DataFrame with ``path``.

    Runs as a distributed ``mapInPandas`` over the file list: each task opens
    only its own files and reads only up to the first line break, so the cost
    is one small read per file whatever the file size. A file the task cannot
    open through pyarrow gets a null header and the reason in ``header_error``;
    ``collect_headers`` reads those few through Spark instead.
    """

    def first_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch.copy()
            headers, errors = [], []
            for p in batch["path"]:
                try:
                    headers.append(_first_line(p))
                    errors.append(None)
                except Exception as err:
                    headers.append(None)
                    errors.append(f"{type(err).__name__}: {err}"[:500])
            batch["header"] = headers
            batch["header_error"] = errors
            yield batch

    source = files.drop(*[c for c in ("header", "header_error") if c in files.columns])
    schema = StructType(
        list(source.schema.fields) + [StructField("header", StringType()), StructField("header_error", StringType())]
    )
    # A listing comes in few partitions, however many files it names.
    return source.repartition(source.sparkSession.sparkContext.defaultParallelism, "path").mapInPandas(first_lines, schema)


def spark_first_lines(spark: SparkSession, paths: list[str], per_job: int = 200) -> dict[str, str]:
    """First lines read through Spark's own file system layer, many files to a job."""
    found = {}
    for k in range(0, len(paths), per_job):
        lines = [
            spark.read.text(escape_glob(p)).limit(1).select(F.lit(p).alias("path"), "value") for p in paths[k : k + per_job]
        ]
        found.update({r.path: r.value for r in reduce(DataFrame.unionAll, lines).collect()})
    return found


def collect_headers(spark: SparkSession, files: DataFrame) -> list[dict]:
    """Rows of ``files`` with their ``header``, read distributedly and collected as dicts.

    Files whose header the tasks could not read are read again through Spark.
    """
    rows = [r.asDict() for r in read_headers(files).collect()]
    missing = [r["path"] for r in rows if r.pop("header_error") is not None]
    again = spark_first_lines(spark, missing)
    for row in rows:
        row["header"] = again.get(row["path"], row["header"])
    return rows
