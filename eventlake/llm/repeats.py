"""Periodic runs: stretches of a text whose words repeat again and again with one period.

Such stretches come from broken page templates, looping generators and copied table rows.
They are found with a dictionary of basic factors. Every sequence of 1, 2, 4, 8 ... words
gets a name, the longer ones from the names of their halves, so that equal names mean equal
words. Where a sequence occurs again no later than its own length, the distance is a
period, and neighbouring places with the same distance form one run. A period is read
only from the shortest sequences that hold it whole, so no run is found twice. Sequences
that occur once in their text drop out, which leaves little to name after the first lengths.

Texts are handled in groups of about `_BLOCK` bytes, longer ones alone; time grows with
their length, whatever they repeat.

Results for unusual rows: null, empty and blank texts have no words and no runs; repeated
rows and rows without an id are separate documents; further columns play no part.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from eventlake.llm.shared import filled, parts_by_size

#: A run has at least so many words and holds its period at least so many times.
LEAST_WORDS, LEAST_TIMES = 24, 3

_BLOCK = 1 << 20
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _chains(at: np.ndarray, period: np.ndarray, size: int) -> np.ndarray:
    """Runs from places whose sequence of `size` words occurs again `period` words later."""
    order = np.argsort(at)
    at, period = at[order], period[order]
    new = (np.diff(at) != 1) | (np.diff(period) != 0)
    first, last = np.flatnonzero(np.append(True, new)), np.flatnonzero(np.append(new, True))
    return np.stack((at[first], at[last] - at[first] + period[first] + size, period[first]), axis=1)


def runs_of(names: np.ndarray, least_words: int = LEAST_WORDS, least_times: int = LEAST_TIMES) -> np.ndarray:
    """Rows of start, length and smallest period of all runs in a sequence of numbered words, by start and period."""
    n, size, found = len(names), 1, [np.zeros((0, 3), np.int64)]
    at, key = np.arange(n), names.astype(np.int64)
    while len(at) > 1:
        order = np.argsort(key, kind="stable")
        at, key = at[order], key[order]
        same, distance = key[1:] == key[:-1], np.diff(at)
        near = same & (distance <= size) & (2 * distance > size)
        if near.any():
            found.append(_chains(at[:-1][near], distance[near], size))
        again = np.append(same, False) | np.append(False, same)
        named = np.zeros(n + size, np.int64)  # what would end behind the last word stays without a name
        named[at[again]] = np.cumsum(np.append(True, ~same))[again]
        at = np.flatnonzero(named)
        at = at[named[at + size] > 0]
        key = named[at] * (n + 1) + named[at + size]
        size *= 2
    runs = np.concatenate(found)
    runs = runs[runs[:, 1] >= np.maximum(least_words, least_times * runs[:, 2])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _numbered(texts: list[list[bytes]]) -> np.ndarray:
    """Words as numbers; texts share none, so that nothing repeats from one to the next."""
    parts, used = [np.zeros(0, np.int64)], 0
    for words in texts:
        known: dict[bytes, int] = {}
        parts.append(np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words)) + used)
        used += len(known)
    return np.concatenate(parts)


def _collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words that no run repeats, joined by one space."""
    if len(runs):
        edges = np.zeros(len(words) + 1, np.int64)
        np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
        np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
    return b" ".join(words)


def find_runs(docs: DataFrame) -> DataFrame:
    """Every document's runs and its text without their repetitions.

    Columns: doc_id, n_words, runs (start, length and smallest period in words, by start and
    period) and collapsed (the words left when each run keeps its first period, joined by one space).
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts_by_size(batch, "text", _BLOCK):
                # Bytes split at ASCII white space only.
                texts = [t.split() for t in part.column("text").cast(pa.binary()).to_pylist()]
                begin = np.cumsum([0] + [len(t) for t in texts])
                runs = runs_of(_numbered(texts))
                cut = np.searchsorted(runs[:, 0], begin)
                runs[:, 0] -= np.repeat(begin[:-1], np.diff(cut))
                kept = [_collapsed(t, runs[a:b]) for t, a, b in zip(texts, cut, cut[1:], strict=False)]
                columns = [pa.array(runs[:, k]) for k in range(3)]
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"),
                    pa.array(np.diff(begin), pa.int64()),
                    pa.ListArray.from_arrays(pa.array(cut, pa.int32()), pa.StructArray.from_arrays(columns, fields=list(_RUN))),
                    pa.array(kept, pa.binary()).cast(pa.string()),
                ], names=["doc_id", "n_words", "runs", "collapsed"])

    rows = docs.select("doc_id", filled("text").alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(
        read, f"doc_id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
