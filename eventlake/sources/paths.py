"""Path helpers shared by the readers and writers."""

from __future__ import annotations

import os
import re
from urllib.parse import urlsplit

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_GLOB_CHARS = re.compile(r"([\\{}\[\]*?])")


def escape_glob(path: str) -> str:
    """Escape Hadoop glob characters so that a file name such as 'a [1].csv' is read literally."""
    return _GLOB_CHARS.sub(r"\\\1", path)


def partition_folder(column: str, value: str) -> str:
    """Folder name of a partition value as Spark writes it, special characters as %XX."""
    return f"{column}=" + re.sub(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""", lambda m: f"%{ord(m[0]):02X}", value)


def folder_entries(spark: SparkSession, folder: str) -> list[tuple[str, bool]]:
    """Names directly below a folder, empty files included, each with whether it is a folder itself."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    entries = path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(path)
    return sorted((e.getPath().getName(), e.isDirectory()) for e in entries)


def same_location(a: str, b: str) -> bool:
    """Whether two locations name one folder; a location without a scheme fits any."""
    first, second = (urlsplit(re.sub(r"^(\w+):/(?!/)", r"\1:///", x)) for x in (a, b))
    both = first.scheme and second.scheme
    return path_part(a) == path_part(b) and not (both and first[:2] != second[:2])


def path_part(location: str) -> str:
    """The path component of a location, without scheme, authority or trailing '/'.

    A plain local path is made absolute, as Spark qualifies it.
    """
    parts = urlsplit(location)
    if parts.scheme and len(parts.scheme) > 1:
        path = parts.path
    else:
        path = os.path.abspath(location)
    return re.sub("/+", "/", path).rstrip("/") or "/"


def decoded_file_path(encoded: Column) -> Column:
    """Plain path text of a URL-encoded file URI such as ``_metadata.file_path``.

    '+' is literal in these URIs, so it is protected before decoding.
    """
    return F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))
