"""Document fingerprints by randomised edit embedding.

A random walk reads a piece of text character by character. At each step it writes
the character it stands on, and one shared random bit for this step and character
says whether it moves on. Two pieces that differ by few edits soon walk in step
again, so their written strings differ in few places: edit distance becomes Hamming
distance.

Walks start anew at every line and every `PIECE` characters of a line, which lets
numpy walk thousands of pieces at once and keeps far edits apart. The written strings
are read in blocks, and a fingerprint samples the blocks of the whole text: it has
`SLOTS` slots of one byte each, and the share of equal slots estimates the share of
equal blocks. `similar_documents` bands sampled bytes and verifies what they propose.

Results for unusual rows: null and empty texts have the fingerprint of zeros; equal
texts have equal fingerprints wherever they stand; further columns pass through.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from eventlake.llm.shared import filled, stored

SLOTS = 64
PIECE = 256
BLOCK = 16
SEED = 5
#: Texts are walked in runs of about this many characters.
RUN_CHARS = 1_000_000
#: Bands of two slots each for `similar_documents`.
BANDS = 32


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return (x ^ (x >> np.uint64(29))) * np.uint64(0xD1B54A32D192ED03) >> np.uint64(16)


def _pieces(points: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and text number of each piece of the texts that `points` holds one after another."""
    text_end = np.cumsum(lengths)
    breaks = np.flatnonzero(points == 10)
    start = np.unique(np.concatenate((text_end - lengths, breaks + 1)))
    start = start[start < len(points)]
    size = np.diff(np.append(start, len(points)))
    n = -(-size // PIECE)
    nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    first = np.repeat(start, n) + nth * PIECE
    return first, np.minimum(np.repeat(size, n) - nth * PIECE, PIECE), np.searchsorted(text_end, first, "right")


def fingerprint_texts(texts: list[str]) -> list[str]:
    """Hexadecimal fingerprints."""
    lengths = np.array([len(t) for t in texts])
    slots = np.full(len(texts) * SLOTS, np.iinfo(np.uint64).max)
    if lengths.sum():
        points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4")
        start, size, text = _pieces(points, lengths)
        # Each piece is followed by a 0, on which its walk stays.
        letters = np.zeros(len(points) + len(start), np.uint8)
        shift = np.repeat(np.arange(len(start)), size)
        letters[np.arange(len(points)) + shift] = 1 + (points * np.uint32(2654435761) >> np.uint32(9)) % 255
        at = start + np.arange(len(start))
        moves = np.random.default_rng(SEED).integers(0, 2, (3 * PIECE, 256))
        moves[:, 0] = 0
        for step in range(0, 3 * PIECE, BLOCK):
            going = letters[at] > 0
            at, text = at[going], text[going]
            if not len(at):
                break
            written = np.zeros(len(at), np.uint64)
            for move in moves[step : step + BLOCK]:
                letter = letters[at]
                written = written * np.uint64(0x5851F42D4C957F2D) + letter
                at = at + move[letter]
            written = _mixed(written)
            np.minimum.at(slots, text * SLOTS + (written % np.uint64(SLOTS)).astype(int), written // np.uint64(SLOTS))
    slots = slots.reshape(-1, SLOTS)
    empty = slots == np.iinfo(np.uint64).max
    slots[empty.all(1)] = 0
    # Short texts: an unused slot takes the value of the next used one.
    for _ in range(SLOTS):
        empty = slots == np.iinfo(np.uint64).max
        if not empty.any():
            break
        slots = np.where(empty, np.roll(slots, -1, 1), slots)
    return [row.tobytes().hex() for row in (slots % np.uint64(251)).astype(np.uint8)]


def with_fingerprints(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Replace text columns by their fingerprints: `columns` names the text column and the new one."""
    rows = docs.withColumns({c: filled(docs[c]) for c in columns})
    names = [columns.get(c, c) for c in docs.columns]
    schema = StructType()
    for field, name in zip(rows.schema, names, strict=True):
        schema.add(name, StringType() if field.name in columns else field.dataType)

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for name, column in zip(batch.schema.names, batch.columns, strict=True):
                if name in columns:
                    prints, run, chars = [], [], 0
                    for text in column:
                        run.append(text.as_py())
                        chars += len(run[-1])
                        if chars > RUN_CHARS:
                            prints += fingerprint_texts(run)
                            run, chars = [], 0
                    column = pa.array(prints + (fingerprint_texts(run) if run else []), pa.string())
                out.append(column)
            yield pa.RecordBatch.from_arrays(out, names=names)

    return rows.mapInArrow(read, schema)


def likeness(a: Column, b: Column) -> Column:
    """Share of equal slots, from 0 to 1."""
    equal = F.filter(F.sequence(F.lit(0), F.lit(SLOTS - 1)), lambda i: F.substring(a, 2 * i + 1, 2) == F.substring(b, 2 * i + 1, 2))
    return F.size(equal) / F.lit(float(SLOTS))


def similar_documents(prints: DataFrame, queries: DataFrame, least: float = 0.5) -> DataFrame:
    """Rows (query_print, found_print, likeness) for distinct fingerprints of (…, fingerprint) tables.

    Copies share a fingerprint, so a group of copies costs as much as one document;
    join both sides back on their fingerprints for document ids.
    """
    def bands(rows: DataFrame, name: str) -> DataFrame:
        order = np.random.default_rng(SEED).permutation(SLOTS).reshape(BANDS, -1)
        keys = [F.concat(F.lit(f"{k}:"), *(F.substring(name, int(2 * s + 1), 2) for s in band)) for k, band in enumerate(order)]
        return rows.select(F.col("fingerprint").alias(name)).distinct().select(name, F.explode(F.array(*keys)).alias("band"))

    pairs = bands(queries, "query_print").join(bands(prints, "found_print"), "band").drop("band").distinct()
    pairs = pairs.withColumn("likeness", likeness(F.col("query_print"), F.col("found_print")))
    return stored(pairs.where(F.col("likeness") >= least))
