"""Removal of lines that many documents share, such as licence notes and page furniture.

Lines are split out and normalised (outer ASCII white space off, A-Z lower-cased),
hashed, and counted by distinct document. Documents drop the lines whose key
reaches the threshold and are put together again by position. Only hashes and
positions are shuffled; texts move only where the positions to drop have outgrown
a broadcast.

Results for unusual rows: a null or empty text is one empty line and comes back
empty; blank lines never count as shared; rows with the same id are one document
in the counts, and each is cleaned by its own text; a null id is an id like any
other; further columns pass through, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.llm.shared import SPACES, ascii_lower, filled, same, small_enough, stored

#: A line stays unless at least this many documents have it.
LEAST_DOCUMENTS = 10
#: Keys shorter than this stay whatever their number.
LEAST_CHARS = 1


def line_key(line: Column) -> Column:
    return ascii_lower(F.btrim(line, F.lit(SPACES)))


def _hashed(key: Column) -> Column:
    """96 bits of hash: chance never makes two lines equal, even among 10^12."""
    return F.struct(F.xxhash64(key).alias("h"), F.hash(key).alias("g"))


def shared_lines(lines: DataFrame, least_documents: int) -> DataFrame:
    """Keys (h, g) found in at least so many documents, of rows (id, keys)."""
    each = lines.select("id", F.explode(F.array_distinct("keys")).alias("key")).where("key is not null")
    counted = each.select(F.struct("id").alias("id"), "key.*").groupBy("h", "g")
    return counted.agg(F.count_distinct("id").alias("n")).where(F.col("n") >= least_documents).select("h", "g")


def drop_shared_lines(
    docs: DataFrame,
    text: str = "text",
    doc_id: str = "doc_id",
    least_documents: int = LEAST_DOCUMENTS,
    least_chars: int = LEAST_CHARS,
) -> DataFrame:
    """Columns `doc` (the row as it came), `n_lines`, `n_dropped` and `kept_text`."""
    body = filled(docs[text])
    keys = F.transform(
        F.transform(F.split(body, "\n"), line_key),
        lambda k: F.when(F.length(k) >= max(least_chars, 1), _hashed(k)),
    )
    lines = stored(docs.select(docs[doc_id].alias("id"), F.xxhash64(body).alias("version"), keys.alias("keys")))
    at = lines.select("id", "version", F.posexplode("keys").alias("at", "key")).where("key is not null")
    at = at.select("id", "version", "at", "key.*")
    # Sent to where the lines are, if few enough: the places of a very common line then stay spread out.
    shared = small_enough(stored(shared_lines(lines, least_documents)), 12)
    found = at.join(shared, ["h", "g"], "left_semi")
    # sort_array: a retried task then writes the same rows.
    drops = stored(found.groupBy("id", "version").agg(F.sort_array(F.collect_set("at")).alias("drops")))

    rows = docs.select(F.struct("*").alias("doc"), docs[doc_id].alias("own_id"), body.alias("body"))
    rows = rows.withColumn("own_version", F.xxhash64("body"))
    rows = rows.join(small_enough(drops, 100), same(rows, drops, {"own_id": "id", "own_version": "version"}), "left")
    rows = rows.select("doc", "body", "drops", F.split("body", "\n").alias("lines"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("drops"))
    return rows.select(
        "doc",
        F.size("lines").cast("long").alias("n_lines"),
        F.when(F.col("drops").isNull(), 0).otherwise(F.size("drops")).cast("long").alias("n_dropped"),
        F.when(F.col("drops").isNull(), F.col("body"))
        .otherwise(F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "\n")).alias("kept_text"),
    )
