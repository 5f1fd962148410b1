"""Preparation of a document table for training: clean, deduplicate, mix and pack it.

`run(spark, sf_dir)` takes `documents` of a folder through all `STAGES`. Each stage
gets what the one before it kept, written as Parquet and read again, so a lost
executor costs at most one stage's work. All but the last return documents.

`run` returns where each piece of a document goes in training sequences of 2048 tokens;
`training_sequences` returns the sequences themselves, with their token ids. An empty
table gives an empty result; null texts go with the quality rules; of rows that share an
id or have none, equal ones count once; columns other than doc_id, text and source may
be missing, and further ones are carried along until packing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm import jaccard, line_dedup, mixing, packing, quality
from eventlake.llm.shared import stored, table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return quality.quality_filter(docs)


def without_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that ten or more of them share."""
    cleaned = line_dedup.drop_shared_lines(docs)
    new = {"text": F.col("kept_text"), "n_chars": F.length("kept_text")}
    return cleaned.select(*(new.get(f.name, F.col("doc")[f.name]).cast(f.dataType).alias(f.name) for f in docs.schema))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-equal ones."""
    return jaccard.first_of_each(docs)


def mixed_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as their source's weight asks for."""
    return mixing.mixed_documents(docs)


def _tokenizer() -> str:
    return packing.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all documents in training sequences."""
    return packing.pack_documents(docs, _tokenizer())


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", without_shared_lines),
    ("near duplicates", without_near_duplicates),
    ("source mix", mixed_by_source),
    ("packing", packed),
]


def prepared(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents that all stages before packing keep, as often as the mix takes them."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    return STAGES[-1][1](spark, prepared(spark, sf_dir), sf_dir)


def training_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training data: rows (sequence_id, ids), ids being little-endian numbers of 32 bits."""
    return packing.token_sequences(packing.pack_documents(prepared(spark, sf_dir), _tokenizer(), with_ids=True))
