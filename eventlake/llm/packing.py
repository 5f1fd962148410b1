"""Best-fit packing of tokenised documents into training sequences of fixed length.

The plan is made for lengths, not for documents: a histogram of piece lengths,
which has at most `capacity` rows, goes through best-fit decreasing, whole runs of
equal pieces at a time. Its slots are runs too: "pieces of this length with ranks
a to b fill these sequences". Documents then take their slots by joining on their
rank within their length. Ranks are counted in small groups whose starts come from
their sizes, so a length that a third of all documents share is no hot spot.

A document's tokens are its ids and then `END_ID`. Only documents longer than the
capacity are cut; their first piece takes the odd rest, all others are full.

Results for unusual rows: null and empty texts are one piece that holds only
`END_ID`; repeated rows and ids are packed once per row; columns other than id and
text play no part.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventlake.llm.shared import filled, stored

CAPACITY = 2048
END_ID = 0
#: Pieces of one length are ranked in groups of about this many.
RANK_GROUP = 50_000
#: Token bytes that a worker gathers before it hands them on.
MOST_BYTES = 16_000_000


#: What a byte-level vocabulary never joins: contractions, words, numbers, other signs, white space.
SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}


def byte_ranks(tokenizer: dict) -> dict[bytes, int] | None:
    """The vocabulary as bytes with ranks, or None where merges do not follow the order of ids."""
    model = tokenizer["model"]
    if tokenizer["pre_tokenizer"] != BYTE_LEVEL or tokenizer["normalizer"] or model["type"] != "BPE":
        return None
    merges = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
    special = {t["content"] for t in tokenizer["added_tokens"]}
    vocab = {token: n for token, n in model["vocab"].items() if token not in special}
    if [vocab.get(m) for m in merges] != list(range(256, len(vocab))):
        return None
    # Printable bytes stand for themselves in such files, the others for the signs from U+0100 on.
    plain = [b for b in range(256) if chr(b).isprintable() and b != 32]
    others = [b for b in range(256) if b not in plain]
    byte = {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}
    return {bytes(byte[sign] for sign in token): n for token, n in vocab.items()}


class TokenIds:
    """Token ids of texts as little-endian unsigned 32-bit values.

    Byte-level files are encoded by tiktoken, which gives the same ids as tokenizers
    in a fraction of the time. All other files, texts with special tokens and very
    long white space go to tokenizers itself.
    """

    LONG_SPACE = re.compile(r"\s{10000}")

    def __init__(self, tokenizer_json: str):
        self.json = tokenizer_json
        tokenizer = json.loads(tokenizer_json)
        self.special = [t["content"] for t in tokenizer["added_tokens"]]
        ranks = byte_ranks(tokenizer)
        self.fast = ranks and tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    @cached_property
    def tokenizer(self) -> Tokenizer:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        return Tokenizer.from_str(self.json)

    def __call__(self, text: str) -> bytes:
        if not self.fast or any(s in text for s in self.special) or self.LONG_SPACE.search(text):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        return self.fast.encode_to_numpy(text, disallowed_special=()).tobytes()


@lru_cache(maxsize=1)
def token_ids(tokenizer_json: str) -> TokenIds:
    """The worker's own encoder, read once: Python workers outlive tasks."""
    return TokenIds(tokenizer_json)


def cut_points(length: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces."""
    first = length if length <= capacity else length % capacity or capacity
    return [(0, first), *((at, capacity) for at in range(first, length, capacity))]


def tokenized_pieces(
    docs: DataFrame, tokenizer_json: str, capacity: int, text="text", doc_id="doc_id", with_ids: bool = False
) -> DataFrame:
    """Rows (doc_id, piece, start, length, ids_crc32): a document's tokens, cut into pieces.

    With `with_ids`, the token ids follow; otherwise they never leave the Python worker.
    """
    rows = docs.select(docs[doc_id].alias("doc_id"), filled(docs[text]).alias("text"))
    end = array("I", [END_ID]).tobytes()

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = token_ids(tokenizer_json)

        def table(found: list[tuple]) -> pa.RecordBatch:
            row, piece, start, length, ids = zip(*found, strict=True)
            columns = {
                "doc_id": batch.column(0).take(pa.array(row)), "piece": pa.array(piece, pa.int32()), "start": pa.array(start, pa.int64()),
                "length": pa.array(length, pa.int64()), "ids_crc32": pa.array(map(zlib.crc32, ids), pa.int64()),
            }
            return pa.RecordBatch.from_pydict(columns | ({"ids": pa.array(ids, pa.binary())} if with_ids else {}))

        for batch in batches:
            found, size = [], 0
            for k, text_of_row in enumerate(batch.column(1)):
                tokens = encode(text_of_row.as_py()) + end
                for n, (a, count) in enumerate(cut_points(len(tokens) // 4, capacity)):
                    found.append((k, n, a, count, bytes(tokens[4 * a : 4 * (a + count)])))
                size += len(tokens)
                if size > MOST_BYTES:
                    yield table(found)
                    found, size = [], 0
            if found:
                yield table(found)

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(cut, f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids)


def plan_slots(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit decreasing over counts: rows (length, first rank, end rank, first sequence, offset, pieces in each).

    `room` has runs of sequences by the space they have left. A run of equal pieces
    fills the tightest run of sequences first, each with as many as fit.
    """
    slots, sequences = [], 0
    room: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
    for length in sorted(histogram, reverse=True):
        rank, end = 0, histogram[length]
        while rank < end:
            space = next((r for r in range(length, capacity + 1) if room[r]), None)
            if space is None:
                space = capacity
                first, count = sequences, -(-(end - rank) // (capacity // length))
                sequences += count
            else:
                first, count = room[space].pop()
            each = min(space // length, end - rank)
            used = min(count, (end - rank) // each)
            slots.append((length, rank, rank + used * each, first, capacity - space, each))
            rank += used * each
            room[space - each * length].append((first, used))
            if used < count:
                room[space].append((first + used, count - used))
    return slots


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add `sequence_id` and `offset` to a stored table of pieces (doc_id, piece, length, ...)."""
    spark = pieces.sparkSession
    histogram = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    slots = spark.createDataFrame(
        plan_slots(histogram, capacity),
        "of long, first_rank long, end_rank long, first_sequence long, base long, each long",
    )
    groups = spark.createDataFrame(
        [(length, -(-n // RANK_GROUP)) for length, n in histogram.items()], "of long, n_groups long"
    )
    # Both tables are bounded by the capacity, not by the corpus.
    rows = pieces.join(F.broadcast(groups), pieces["length"] == groups["of"]).drop("of")
    rows = rows.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), "n_groups")).drop("n_groups")
    sizes = rows.groupBy(F.col("length").alias("of"), F.col("part").alias("of_part")).agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("of").orderBy("of_part")) - F.col("n")
    starts = sizes.select("of", "of_part", before.alias("before"))
    place = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "start", "ids_crc32")
    ranked = rows.withColumn("place", F.row_number().over(place) - 1)
    ranked = ranked.join(starts, (F.col("length") == F.col("of")) & (F.col("part") == F.col("of_part")))
    ranked = ranked.withColumn("rank", F.col("before") + F.col("place")).drop("of", "of_part", "part", "place", "before")
    taken = ranked.join(
        F.broadcast(slots),
        (F.col("length") == F.col("of")) & (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank")),
    )
    nth = F.col("rank") - F.col("first_rank")
    return taken.select(
        *pieces.columns,
        (F.col("first_sequence") + F.floor(nth / F.col("each"))).cast("long").alias("sequence_id"),
        (F.col("base") + nth % F.col("each") * F.col("length")).cast("long").alias("offset"),
    )


def read_tokenizer(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def pack_documents(
    docs: DataFrame, tokenizer_json: str, capacity: int = CAPACITY, text: str = "text", doc_id: str = "doc_id", with_ids: bool = False
) -> DataFrame:
    """Where every piece of every document goes: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    With `with_ids`, each piece also carries its token ids, little-endian numbers of 32 bits: the training data.
    """
    return pack_pieces(stored(tokenized_pieces(docs, tokenizer_json, capacity, text, doc_id, with_ids)), capacity)


def token_sequences(packed: DataFrame) -> DataFrame:
    """Whole sequences (sequence_id, ids) from pieces packed with their ids."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda ids, part: F.concat(ids, part["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))
