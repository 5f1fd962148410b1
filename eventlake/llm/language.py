"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A three-letter run is the product of
its letters' vectors, each rotated by its place (binding); a text is the sum of its
runs (bundling), and so is a language's prototype, over all training texts of that
language. A text gets the language whose prototype has the highest cosine.

Sums of run vectors need only run counts. So documents are counted run by run inside
Spark tasks, training counts are added up by Spark, and what reaches the Spark driver
is one table of `RUNS` counts for each language. The dot product with a prototype is
then one weight per run. The length of a text's own vector is that of its counts,
since bound random vectors are all but orthogonal; it scales all languages alike.

Letters are told apart by `LETTER_CLASSES` hash classes and case is ignored, so any
alphabet works. Results for unusual rows: texts that are null, empty or without a
letter get `und` with score 0, as does every text if nothing could be learned; rows
without a language are not learned from; repeated rows count as often as they stand
in the table; further columns play no part.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.shared import filled

UNKNOWN = "und"
LETTER_CLASSES = 32
RUNS = LETTER_CLASSES**3
DIMENSIONS = 2048
SEED = 20
#: Sharpness with which cosines become a score between 0 and 1.
SHARPNESS = 20.0


class LetterRuns:
    """Counts of three-letter runs; 0 stands for the space around words."""

    def __init__(self):
        self.classes = np.full(0x110000, 255, np.uint8)  # 255: not seen yet

    def _letters(self, text: str) -> np.ndarray:
        points = np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")
        letters = self.classes[points]
        if (letters == 255).any():
            for point in np.unique(points[letters == 255]):
                char = chr(point).lower()[0]
                self.classes[point] = 1 + ord(char) * 2654435761 % 2**32 % (LETTER_CLASSES - 1) if char.isalpha() else 0
            letters = self.classes[points]
        return letters

    def counts(self, text: str) -> np.ndarray | None:
        """None for a text without letters."""
        letters = self._letters(text)
        if not letters.any():
            return None
        letters = np.concatenate(([0], letters, [0])).astype(np.int32)
        letters = letters[np.concatenate(([True], (letters[1:] != 0) | (letters[:-1] != 0)))]
        runs = letters[:-2] * LETTER_CLASSES**2 + letters[1:-1] * LETTER_CLASSES + letters[2:]
        return np.bincount(runs, minlength=RUNS)


def run_vectors() -> np.ndarray:
    """RUNS x DIMENSIONS: each run's letters, rotated by place and bound."""
    letters = np.random.default_rng(SEED).choice(np.array([-1, 1], np.int8), (LETTER_CLASSES, DIMENSIONS))
    first, second = np.roll(letters, 2, 1), np.roll(letters, 1, 1)
    return (first[:, None, None] * second[None, :, None] * letters[None, None, :]).reshape(RUNS, DIMENSIONS)


def learn_profiles(docs: DataFrame, text: str = "text", lang: str = "lang") -> tuple[list[str], np.ndarray]:
    """Languages, and for each run its share in the cosine with each language's prototype."""
    rows = docs.select(filled(docs[text]).alias("text"), docs[lang].alias("lang")).where("lang is not null")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, totals = LetterRuns(), {}
        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                if (counts := runs.counts(text.as_py())) is not None:
                    totals[lang] = totals.get(lang, 0) + counts
        for lang, counts in totals.items():
            seen = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(seen), pa.string()), pa.array(seen, pa.int32()), pa.array(counts[seen], pa.int64())],
                names=["lang", "run", "n"],
            )

    found = rows.mapInArrow(count, "lang string, run int, n long").groupBy("lang", "run").agg(F.sum("n").alias("n"))
    found = found.toPandas()
    languages = sorted(found["lang"].unique())
    counts = np.zeros((len(languages), RUNS))
    counts[found["lang"].map({x: k for k, x in enumerate(languages)}).to_numpy(int), found["run"].to_numpy(int)] = found["n"]
    vectors = run_vectors()
    # Block by block: the whole table of run vectors as floats would take more memory than its use is worth.
    blocks = [slice(k, k + 4096) for k in range(0, RUNS, 4096)]
    counts /= np.maximum(counts.sum(1, keepdims=True), 1)
    shared = counts.mean(0) if len(languages) > 1 else 0  # what all languages have in common tells none from another
    prototypes = sum((((counts - shared)[:, b] @ vectors[b].astype(np.float32)) for b in blocks), np.zeros((len(languages), DIMENSIONS)))
    prototypes /= np.maximum(np.linalg.norm(prototypes, axis=1, keepdims=True), 1e-12)
    weights = np.concatenate([vectors[b].astype(np.float32) @ prototypes.T for b in blocks])
    return languages, (weights / np.sqrt(DIMENSIONS)).astype(np.float32)


def identify_language(docs: DataFrame, profiles: tuple[list[str], np.ndarray], text="text", doc_id="doc_id") -> DataFrame:
    """Rows (doc_id, lang_pred, score)."""
    languages, weights = profiles
    rows = docs.select(docs[doc_id].alias("doc_id"), filled(docs[text]).alias("text"))

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = LetterRuns()
        for batch in batches:
            names, scores = [], []
            for text in batch.column(1):
                counts = runs.counts(text.as_py()) if languages else None
                if counts is None:
                    names.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                counts = counts.astype(np.float32)
                cosines = counts @ weights / np.linalg.norm(counts)
                best = int(cosines.argmax())
                names.append(languages[best])
                scores.append(float(1 / np.exp(SHARPNESS * (cosines - cosines[best])).sum()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                names=["doc_id", "lang_pred", "score"],
            )

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")
