"""Corpus jobs over the tables of one folder: each applies an operator to a whole table and returns a digest row per record."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm import jaccard, language, line_dedup, main_text, mixing, packing, pii, quality, toxicity
from eventlake.llm.shared import table


def _fold(doc_id: Column, folds: int) -> Column:
    """A document's fold by the checksum of its id as text."""
    return F.crc32(doc_id.cast("string")) % folds


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 2048 tokens."""
    tokenizer = packing.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return packing.pack_documents(table(spark, sf_dir, "documents"), tokenizer)


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is good enough to train on."""
    judged = quality.judge_quality(table(spark, sf_dir, "documents"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc.doc_id", *counts, "base_failed", "kept")


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them; the others show the accuracy."""
    docs = table(spark, sf_dir, "documents")
    profiles = language.learn_profiles(docs.where(_fold(F.col("doc_id"), 4) != 2))
    found = language.identify_language(docs, profiles)
    return found.select("doc_id", (_fold(F.col("doc_id"), 4) == 2).alias("held_out"), "lang_pred", "score")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix of one and a half times the corpus takes."""
    mixed = mixing.mix_sources(table(spark, sf_dir, "documents"))
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return mixed.select("doc.doc_id", "size", "source_size", "target", taken)


def cleaned_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the lines that ten or more documents share."""
    cleaned = line_dedup.drop_shared_lines(table(spark, sf_dir, "documents"))
    return cleaned.select("doc.doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels; the others show the accuracy."""
    docs, labels = table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")
    model = toxicity.learn_toxicity(docs, labels.where(_fold(F.col("doc_id"), 5) != 0))
    scored = toxicity.score_toxicity(docs, model)
    held_out = (_fold(F.col("doc_id"), 5) == 0).alias("held_out")
    return scored.select("doc_id", held_out, "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every document holds e-mail addresses, IP addresses, card and phone numbers."""
    found = pii.find_personal_data(table(spark, sf_dir, "documents").select("doc_id", "text"))
    count = lambda k: F.size(F.filter("base", lambda s: s["kind"] == k)).cast("long")
    return found.select(
        "doc.doc_id", *(count(k).alias(f"n_{kind}") for k, kind in enumerate(pii.KINDS)),
        F.sha2(pii.written(F.col("base")), 256).alias("base_sha256"), pii.written(F.col("spans")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the smallest id among those that it is linked with by near-equal texts."""
    return jaccard.link_documents(table(spark, sf_dir, "documents"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every web page."""
    return main_text.extract_main_text(table(spark, sf_dir, "pages"))
