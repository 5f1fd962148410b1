"""Toxicity scores by weak supervision.

1. Terms (words and word beginnings) that stand out in documents labelled toxic are
   split into many lexicons. Each lexicon is a voter, as is each writing pattern.
2. A generative label model looks at the votes alone: by expectation-maximisation it
   estimates how often each voter fires on toxic and on clean documents, and which
   voters err together; correlated voters share one voice.
3. A logistic regression on the voters' hit counts learns the model's posterior
   labels. Its scale is then set on the sample's own labels, and it scores every document.

Terms, votes and labels come from a sample of at most `most_rows` labelled documents,
chosen by a hash of the id. Spark counts terms and votes; only terms over the
thresholds and the sample's votes reach the Spark driver.

Results for unusual rows: null, empty and wordless texts get the score of a text
without any hit; documents without a label are not learned from; unless some term is in
`LEAST_TOXIC` toxic examples, every score is 0; repeated rows are scored alike; further
columns play no part. Of more than `MOST_TERMS` terms those in most toxic examples count.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.shared import filled

MOST_ROWS = 20_000
#: A lexicon term is in at least so many toxic sample documents, and they are at least this share of its documents.
LEAST_TOXIC, LEAST_SHARE = 3, 0.8
MOST_TERMS = 20_000
LEXICONS = 6
BEGINNINGS = (4, 5)
LETTERS = re.compile(r"[^\W\d_]+")
#: Patterns of heated writing, each a voter.
PATTERNS = (r"!{3,}", r"\?{3,}|[?!]*(?:\?!|!\?)[?!]*", r"\b[A-Z]{5,}(?: [A-Z]{3,}){3,}", r"[@#$%&*]{4,}")


class Model(NamedTuple):
    terms: dict[str, int]  # term to voter
    weights: np.ndarray  # of each voter's hits, then of the constant

    def score(self, hits: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(_features(hits) @ self.weights)))


def terms_of(text: str) -> set[str]:
    """Distinct lower-case words, and with a `^` the beginnings of the longer ones."""
    found = set()
    for word in set(text.lower().split()):
        for part in (word,) if word.isalpha() else LETTERS.findall(word):
            if len(part) > 2:
                found.add(part)
                found.update("^" + part[:n] for n in BEGINNINGS if len(part) > n)
    return found


def count_hits(text: str, terms: dict[str, int], n_voters: int) -> np.ndarray:
    hits = np.zeros(n_voters, np.float32)
    for term in terms_of(text) & terms.keys():
        hits[terms[term]] += 1
    for k, pattern in enumerate(_PATTERNS, n_voters - len(PATTERNS)):
        hits[k] = pattern.search(text) is not None
    return hits


_PATTERNS = [re.compile(p) for p in PATTERNS]


def _features(hits: np.ndarray) -> np.ndarray:
    return np.hstack([np.log1p(hits), np.ones((len(hits), 1))])


def label_model(votes: np.ndarray, start: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Posterior probability of the toxic class for each row of 0/1 votes, from agreement between voters."""
    posterior, voice = start.astype(float), np.ones(votes.shape[1])
    for _ in range(rounds):
        toxic = posterior.sum()
        clean = len(votes) - toxic
        fires = (posterior @ votes + 0.1) / (toxic + 0.2), ((1 - posterior) @ votes + 0.1) / (clean + 0.2)
        # What a voter says beyond its class's habit; voters that stray together count once between them.
        stray = votes - np.outer(posterior, fires[0]) - np.outer(1 - posterior, fires[1])
        spread = np.maximum(np.sqrt((stray**2).mean(0)), 1e-6)
        together = np.clip((stray.T @ stray) / len(votes) / np.outer(spread, spread), 0, 1)
        voice = 1 / np.maximum(together.sum(1), 1)
        odds = np.log((toxic + 1) / (clean + 1))
        odds = odds + votes @ (voice * np.log(fires[0] / fires[1])) + (1 - votes) @ (voice * np.log((1 - fires[0]) / (1 - fires[1])))
        posterior = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return posterior


def fit_logistic(features: np.ndarray, target: np.ndarray, ridge: float = 0.1, rounds: int = 30) -> np.ndarray:
    """Newton steps for logistic regression on probabilities."""
    weights = np.zeros(features.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (target - p) - ridge * weights
        curve = (features.T * (p * (1 - p) + 1e-9)) @ features + ridge * np.eye(len(weights))
        weights = weights + np.clip(np.linalg.solve(curve, slope), -5, 5)
    return weights


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, text="text", doc_id="doc_id", label="toxic", most_rows: int = MOST_ROWS
) -> Model | None:
    """A model from the labelled documents; None if no term stands out in toxic ones. `labels` has one row per document."""
    known = labels.select(labels[doc_id].alias("doc_id"), labels[label].cast("int").alias("toxic"))
    known = known.where("doc_id is not null and toxic is not null")
    share = most_rows / max(known.count(), 1)
    known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(950_000 * min(share, 2)))
    rows = docs.select(docs[doc_id].alias("doc_id"), filled(docs[text]).alias("text"))
    # The sample is bounded by most_rows.
    rows = rows.join(F.broadcast(known), "doc_id").select("text", "toxic")

    def count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                seen[toxic > 0].update(terms_of(text.as_py()))
        for toxic, counts in enumerate(seen):
            yield pa.RecordBatch.from_arrays(
                [pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64()), pa.array([toxic] * len(counts), pa.int32())],
                names=["term", "n", "toxic"],
            )

    counted = rows.mapInArrow(count_terms, "term string, n long, toxic int").groupBy("term")
    counted = counted.agg(F.sum(F.col("n") * F.col("toxic")).alias("bad"), F.sum("n").alias("n"))
    strong = counted.where((F.col("bad") >= LEAST_TOXIC) & (F.col("bad") >= LEAST_SHARE * F.col("n")))
    strong = strong.orderBy(F.desc("bad"), "term").limit(MOST_TERMS).collect()
    if not strong:
        return None
    # Neighbours in rank go to different lexicons, which makes these equally strong.
    terms = {r["term"]: k % LEXICONS + LEXICONS * r["term"].startswith("^") for k, r in enumerate(strong)}
    n_voters = 2 * LEXICONS + len(PATTERNS)

    def vote(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits = [count_hits(text.as_py(), terms, n_voters).tolist() for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(hits, pa.list_(pa.float32())), batch.column(1)], names=["hits", "toxic"])

    voted = rows.mapInArrow(vote, "hits array<float>, toxic int").toPandas()
    hits = np.array(voted["hits"].tolist())
    votes = (hits > 0).astype(float)
    start = np.clip(votes[:, : 2 * LEXICONS].mean(1) * 3, 0.02, 0.98)
    weights = fit_logistic(_features(hits), label_model(votes, start))
    scale, shift = fit_logistic(np.column_stack([_features(hits) @ weights, np.ones(len(hits))]), voted["toxic"].to_numpy(float))
    weights = weights * scale
    weights[-1] += shift
    return Model(terms, weights)


def score_toxicity(docs: DataFrame, model: Model | None, text="text", doc_id="doc_id") -> DataFrame:
    """Rows (doc_id, score)."""
    rows = docs.select(docs[doc_id].alias("doc_id"), filled(docs[text]).alias("text"))
    if model is None:
        return rows.select("doc_id", F.lit(0.0).alias("score"))
    n_voters = len(model.weights) - 1

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits = np.array([count_hits(text.as_py(), model.terms, n_voters) for text in batch.column(1)])
            scores = model.score(hits.reshape(-1, n_voters)).astype(float)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], names=["doc_id", "score"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(score, f"doc_id {kind}, score double")
