"""Helpers of the corpus operators: word and letter rules, stored intermediate tables, size-checked joins."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: ASCII white space separates words; everything else belongs to one.
SPACES = " \t\n\x0b\x0c\r"
SPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Tables up to this size are sent whole to every executor in a join; larger ones are shuffled.
BROADCAST_BYTES = 32 * 1024 * 1024


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def filled(text: Column | str) -> Column:
    """The text, with null as the empty string."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else. All-ASCII values take the built-in lower()."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def shared_folder(spark: SparkSession) -> str:
    """A new folder path below the session's checkpoint folder, which all executors share.

    Only a session without one, as on a single machine, gets a temporary folder.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured is None and not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(configured or tempfile.mkdtemp(prefix="corpus-"))
    return f"{context.getCheckpointDir()}/{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """Write a table to the shared folder and read it back, which cuts its lineage and survives lost executors."""
    folder = shared_folder(df.sparkSession)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def small_enough(rows: DataFrame, row_bytes: int) -> DataFrame:
    """Mark a stored table for broadcast if its counted size allows it; otherwise the join shuffles."""
    return F.broadcast(rows) if rows.count() * row_bytes <= BROADCAST_BYTES else rows


def same(left: DataFrame, right: DataFrame, columns: dict[str, str]) -> Column:
    """Join condition on columns of either side, with null equal to null."""
    return reduce(Column.__and__, [left[a].eqNullSafe(right[b]) for a, b in columns.items()])


def parts_by_size(batch: pa.RecordBatch, column: str, most: int) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about `most` bytes of text each; a longer text has one of its own."""
    before = np.cumsum(np.append(0, pc.binary_length(batch.column(column)).to_numpy(zero_copy_only=False))) // most
    cuts = np.flatnonzero(np.diff(before[:-1])) + 1
    for a, b in pairwise([0, *cuts.tolist(), batch.num_rows]):
        if b > a:
            yield batch.slice(a, b - a)
