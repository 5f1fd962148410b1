"""The whole preparation, stage by stage."""

import os
import random
import struct

from pyspark.sql import functions as F

import corpus_pipeline
from eventlake.llm.shared import stored


def test_stages_keep_clean_documents(spark, data_root):
    folder = str(data_root / "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, folder))
        kept[name] = docs.select("doc_id").distinct().count()
        assert name == "packing" or docs.columns == columns
    assert kept["quality rules"] == kept["line dedup"] >= kept["near duplicates"] >= kept["source mix"] == kept["packing"] > 50
    assert docs.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0


def test_copies_count_once_and_sequences_hold_their_tokens(spark, scratch):
    from tokenizers import Tokenizer

    # Made-up prose from common words; the same rows with one id, with none and with ids of their own.
    rng = random.Random(3)
    prose = [" ".join(rng.choices("the river and its old town of boats that wait for a tide with people on".split(), k=80)) for _ in range(12)]
    rows = [(i, t, "s") for i, t in enumerate(prose)] + [(0, prose[0], "s")] * 2 + [(None, prose[0], "s")] * 2 + [(None, prose[1][:-5], "s")]
    rows += [(None, " ".join(rng.choices(prose[0].split(), k=90)), "s")] * 2 + [(20, prose[2], "s"), (21, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = corpus_pipeline.without_near_duplicates(spark, docs.where("text IS NOT NULL"), "")
    assert sorted(r.doc_id if r.doc_id is not None else 99 for r in kept.collect()) == [*range(12), 99]

    for k, table in enumerate((docs, docs.limit(0))):
        table.write.parquet(f"{scratch}/{k}/documents.parquet")
        mixed = corpus_pipeline.prepared(spark, f"{scratch}/{k}")
        tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
        want = sorted([*tokenizer.encode(r.text).ids, 0] for r in mixed.collect())
        found = []
        for r in corpus_pipeline.training_sequences(spark, f"{scratch}/{k}").collect():
            ids = struct.unpack(f"<{len(r.ids) // 4}I", r.ids)
            assert len(ids) <= 2048
            ends = [k + 1 for k, x in enumerate(ids) if x == 0]
            found += [list(ids[a:b]) for a, b in zip([0, *ends], ends, strict=False)]
        assert sorted(found) == want and (len(want) > 12 or not table.count())
