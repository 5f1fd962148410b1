"""Near-duplicate documents by a grouped prefix join on word shingles, exact to the last link.

Two documents link when their sets of five-word shingles have a Jaccard similarity of
at least `PERCENT`; linked documents form components.

The join follows from one order of all shingles, common ones last. Documents that
link share shingles among the first quarter of each set, its prefix, and the more so
the closer their sizes are. So

1. documents with equal size and prefix collapse into one group;
2. every shared prefix shingle has one group as its hub, and each group is compared
   with the few hubs it shares most with, which joins large families of copies;
3. shingles whose groups still lie in different components give pairs of groups,
   pairs that share too few prefix shingles for their sizes drop out, and the members
   of the others are verified by their full sets, the likeliest pairs first, until
   all pairs left have been compared or lie in one component.

The last step misses no link, whatever the hubs found. Only prefixes and the sets of
documents under comparison are shuffled. Which shingles are common is counted over all
documents, by the first bits of their hashes; that decides how much work is done, never the result.

Results for unusual rows: a text with one to four words has its whole word sequence
as its only shingle; null, empty and blank texts have none and link with nothing, nor
do rows without an id; rows that share an id are one document for linking; further
columns play no part. Shingles are compared by 63-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlake.llm.shared import filled, small_enough, stored

WORDS = 5
PERCENT = 75
#: Hubs that a group is compared with.
HUBS = 3
#: Shingles are counted by so many first bits of their 63-bit hashes.
BITS = 22
#: Shingles in at least `COMMON` documents come last in the order, at most `MOST_COMMON` of them.
COMMON, MOST_COMMON = 128, 100_000
_COUNTS_A_ROW = 4096

_random = np.random.default_rng(9)
_BYTES = _random.integers(0, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BYTES[[9, 10, 11, 12, 13, 32]] = 0
_PLACES = _random.integers(0, 2**63, WORDS, np.uint64) * np.uint64(2) + np.uint64(1)
_BLOCK = 1_000_000


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _blocks(data: bytes) -> Iterator[tuple[int, bytes]]:
    """Cut after white space, so that no word is split."""
    at = 0
    while at < len(data):
        end = at + _BLOCK
        while end < len(data) and data[end - 1] not in b" \t\n\x0b\x0c\r":
            end += 1
        yield at, data[at:end]
        at = end


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each word of a byte string."""
    starts, hashes = [], []
    for at, block in _blocks(data):
        codes = _BYTES[np.frombuffer(block, np.uint8)]
        inside = codes != 0
        first = np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1])))
        if not len(first):
            continue
        size = np.diff(np.append(first, len(codes)))
        place = np.arange(first[0], len(codes)) - np.repeat(first, size)
        powers = np.cumprod(np.full(size.max(), 0x5851F42D4C957F2D, np.uint64))
        starts.append(first + at)
        hashes.append(_mixed(np.add.reduceat(codes[first[0] :] * powers[place], first - first[0])))
    none = np.zeros(0, np.int64)
    return (np.concatenate(starts), np.concatenate(hashes)) if starts else (none, none.astype(np.uint64))


def _first_bits(shingles: np.ndarray) -> np.ndarray:
    return shingles >> np.uint64(63 - BITS)


def shingle_sets(texts: list[bytes], common: np.ndarray | None = None) -> Iterator[np.ndarray]:
    """For each text its distinct shingles in the global order: common ones, by a table of their first bits, last."""
    begin = np.cumsum([0] + [len(t) + 1 for t in texts])
    starts, words = word_hashes(b"\n".join(texts).lower())
    bounds = np.searchsorted(starts, begin)
    padded = np.concatenate((words, np.zeros(WORDS, np.uint64)))
    runs = sum((padded[k : k + len(words)] * _PLACES[k] for k in range(WORDS)), np.zeros(len(words), np.uint64))
    runs = _mixed(runs) >> np.uint64(1)
    if common is not None:
        runs |= common[_first_bits(runs)].astype(np.uint64) << np.uint64(63)
    for a, b in zip(bounds, bounds[1:], strict=False):
        if a == b:
            yield runs[:0]
        elif b - a < WORDS:
            few = (words[a:b] * _PLACES[: b - a]).sum(keepdims=True) + np.uint64(b - a)
            yield _mixed(few) >> np.uint64(1)
        else:
            found = np.sort(runs[a : b - WORDS + 1])
            yield found[np.concatenate(([True], found[1:] != found[:-1]))]


def _batches_of_texts(column: pa.Array) -> Iterator[list[bytes]]:
    run, size = [], 0
    for text in column:
        run.append(text.as_py().encode("utf-8", "surrogatepass"))
        size += len(run[-1])
        if size > _BLOCK:
            yield run
            run, size = [], 0
    if run:
        yield run


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0] + [len(a) for a in arrays])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.uint64), *arrays]).view(np.int64)))


def prefix_size(n):
    """Number of first shingles among which any linked document has one too."""
    return n - (PERCENT * n + 99) // 100 + 1


def common_shingles(rows: DataFrame) -> np.ndarray:
    """A table of the first bits of the most frequent shingles.

    Every task counts its own documents in one array and sends it on in parts, which are added up.
    """
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << BITS, np.int32)
        for batch in batches:
            for texts in _batches_of_texts(batch.column(0)):
                np.add.at(counts, _first_bits(np.concatenate(list(shingle_sets(texts)))), 1)
        parts = counts.reshape(-1, _COUNTS_A_ROW)
        filled_parts = np.flatnonzero(parts.any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(filled_parts, pa.int32()), pa.array([p.tobytes() for p in parts[filled_parts]], pa.binary())], names=["part", "counts"])

    def add(key: tuple[pa.Scalar, ...], parts: pa.Table) -> pa.Table:
        total = sum((np.frombuffer(p.as_py(), np.int32) for p in parts.column("counts")), np.zeros(_COUNTS_A_ROW, np.int64))
        often = np.flatnonzero(total >= COMMON)
        return pa.table({"bits": pa.array(often + key[0].as_py() * _COUNTS_A_ROW, pa.int64()), "n": pa.array(total[often], pa.int64())})

    counts = rows.select("text").mapInArrow(read, "part int, counts binary").groupBy("part").applyInArrow(add, "bits long, n long")
    table = np.zeros(1 << BITS, bool)
    table[[r["bits"] for r in counts.orderBy(F.desc("n"), "bits").limit(MOST_COMMON).collect()]] = True
    return table


def _read_sets(rows: DataFrame, common: np.ndarray) -> DataFrame:
    """Rows (doc_id, n, a, b, p, prefix): set size, two hashes of the set, a hash of the prefix, and the prefix."""
    bits = np.flatnonzero(common)

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << BITS, bool)
        table[bits] = True
        for batch in batches:
            at = 0
            for texts in _batches_of_texts(batch.column(1)):
                n, a, b, p, prefixes = [], [], [], [], []
                for found in shingle_sets(texts, table):
                    prefix = found[: prefix_size(len(found))] if len(found) else found
                    n.append(len(found))
                    a.append(_mixed(found).sum())
                    b.append(_mixed(found ^ np.uint64(0x9E3779B97F4A7C15)).sum())
                    p.append(_mixed(prefix).sum())
                    prefixes.append(prefix)
                keys = [pa.array(np.array(x, np.uint64).view(np.int64)) for x in (a, b, p)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), pa.array(n, pa.int64()), *keys, _lists(prefixes)],
                    names=["doc_id", "n", "a", "b", "p", "prefix"],
                )
                at += len(texts)

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(read, f"doc_id {kind}, n long, a long, b long, p long, prefix array<long>")


def full_sets(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """Rows (id, shingles) for the documents of a stored table's pairs (x, y)."""
    ids = stored(pairs.select(F.explode(F.array("x", "y")).alias("id")).distinct())

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in _batches_of_texts(batch.column(1)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), _lists(list(shingle_sets(texts)))], names=["id", "shingles"])
                at += len(texts)

    texts = rows.join(small_enough(ids, 16), rows["doc_id"] == ids["id"], "left_semi")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return stored(texts.mapInArrow(read, f"id {kind}, shingles array<long>"))


def verified(sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """Those of the pairs (x, y) whose documents link, by their full sets."""
    one, two = (sets.select(F.col("id").alias(k), F.col("shingles").alias(f"of_{k}")) for k in ("x", "y"))
    both = pairs.join(one, "x").join(two, "y")
    shared = F.size(F.array_intersect("of_x", "of_y"))
    both = both.select("x", "y", shared.alias("shared"), (F.size("of_x") + F.size("of_y") - shared).alias("all"))
    return both.where(100 * F.col("shared") >= PERCENT * F.col("all")).select("x", "y").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (id, component) for all ends of edges (x, y); a component is named by its smallest id.

    Large-star and small-star steps in turn: each links a document's neighbours to the
    smallest of them, until every document is linked to the smallest id of all.
    """
    edges = stored(edges.select(F.greatest("x", "y").alias("x"), F.least("x", "y").alias("y")).where("x != y").distinct())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("y").alias("x"), F.col("x").alias("y")))
        least = both.groupBy("x").agg(F.min("y").alias("m")).select("x", F.least("x", "m").alias("m"))
        large = both.where("y > x").join(least, "x").select(F.col("y").alias("x"), F.col("m").alias("y"))
        large = large.unionByName(both.where("y < x").join(least, "x").where("m = y").select("x", "y")).distinct()
        least = large.groupBy("x").agg(F.min("y").alias("m"))
        small = large.join(least, "x").where("y != m").select(F.col("y").alias("x"), F.col("m").alias("y"))
        edges = stored(least.select("x", F.col("m").alias("y")).unionByName(small).distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("x", "y").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("x").alias("id"), F.col("y").alias("component")).unionByName(
                edges.select(F.col("y").alias("id"), F.col("y").alias("component"))).distinct()
        state = now


def _labelled(members: DataFrame, components: DataFrame) -> DataFrame:
    """Add each member's component, itself where it has no link."""
    named = components.select(F.col("id").alias("rep"), "component")
    return members.join(named, "rep", "left").withColumn("component", F.coalesce("component", "rep"))


def _sizes_allow(a: str, b: str) -> Column:
    return 100 * F.least(a, b) >= PERCENT * F.greatest(a, b)


def _overlap(a: str, b: str) -> Column:
    """Shingles that two linked sets of these sizes share at least."""
    return F.ceil(PERCENT * (F.col(a) + F.col(b)) / (100 + PERCENT))


def _at_the_front(a: str, b: str) -> Column:
    """As many of those lie in both prefixes."""
    return _overlap(a, b) - F.ceil(PERCENT * F.greatest(a, b) / 100) + 1


def _in_order(token: Column) -> Column:
    """A value that sorts as the global order does: common shingles have the sign bit, and come last."""
    return F.struct((token < 0).alias("common"), token.alias("token"))


def _shared_tokens(tokens: DataFrame) -> DataFrame:
    """Prefix shingles of two or more groups, with `alone`: how many others of its prefix a group has for itself."""
    shared = tokens.groupBy("token").agg(F.min("lead").alias("a"), F.max("lead").alias("b")).where("a != b")
    shared = stored(shared.select("token"))
    kept = stored(tokens.join(small_enough(shared, 16), "token", "left_semi"))
    own = kept.groupBy("lead", "size").agg(F.count("*").alias("n"))
    prefix = F.col("size") - F.ceil(PERCENT * F.col("size") / 100) + 1
    own = stored(own.select("lead", (prefix - F.col("n")).alias("alone")))
    return kept.join(small_enough(own, 24), "lead")


def _hub_pairs(tokens: DataFrame) -> DataFrame:
    """Each group with the hubs that it shares most with.

    A shingle's hub is the group that has the fewest rarer shingles: of a family of
    edited copies, the one closest to the original.
    """
    hubs = tokens.groupBy("token").agg(F.min(F.struct("place", "lead", "size")).alias("hub"))
    hubs = hubs.select("token", F.col("hub.lead").alias("y"), F.col("hub.size").alias("y_size"))
    met = tokens.join(hubs, "token").where(F.col("lead") != F.col("y")).where(_sizes_allow("size", "y_size"))
    met = met.groupBy("lead", "size", "y", "y_size").agg(F.count("*").alias("shared"))
    met = met.where(F.col("shared") >= _at_the_front("size", "y_size"))
    best = F.row_number().over(Window.partitionBy("lead").orderBy(F.desc("shared"), "y"))
    return met.withColumn("nth", best).where(F.col("nth") <= HUBS).select(F.col("lead").alias("x"), "y")


def _missed_pairs(tokens: DataFrame, members: DataFrame) -> DataFrame:
    """Pairs (x, y, nth) of members in different components that share enough of their prefixes to link.

    `nth` is the pair's place among those of x or of y, whichever is better, by the share that both prefixes have.
    """
    in_groups = stored(members.select("lead", "component").distinct())
    spread = tokens.join(small_enough(in_groups, 24), "lead")
    mixed = spread.groupBy("token").agg(F.min("component").alias("least"), F.max("component").alias("most"))
    mixed = stored(mixed.where("least != most").select("token"))
    left = stored(spread.join(small_enough(mixed, 16), "token", "left_semi"))
    side = lambda s: left.select("token", *(F.col(c).alias(f"{s}_{c}") for c in ("lead", "size", "last", "alone", "component")))
    pairs = side("x").join(side("y"), "token").where("x_component < y_component").where(_sizes_allow("x_size", "y_size"))
    # What a group has alone is missing from the other if the other's prefix reaches as far; behind it, it may be there.
    overlap = _overlap("x_size", "y_size")
    pairs = pairs.where(
        ((F.col("x_last") > F.col("y_last")) | (F.col("x_size") - F.col("x_alone") >= overlap))
        & ((F.col("y_last") > F.col("x_last")) | (F.col("y_size") - F.col("y_alone") >= overlap)))
    pairs = pairs.groupBy("x_lead", "y_lead", "x_size", "y_size", "x_component", "y_component").agg(F.count("*").alias("shared"))
    pairs = pairs.where(F.col("shared") >= _at_the_front("x_size", "y_size"))
    for s in ("x", "y"):
        named = members.select(F.col("lead").alias(f"{s}_lead"), F.col("component").alias(f"{s}_component"), F.col("rep").alias(s))
        pairs = pairs.join(named, [f"{s}_lead", f"{s}_component"])
    alike = F.col("shared") / F.greatest("x_size", "y_size")
    place = lambda one, other: F.row_number().over(Window.partitionBy(one).orderBy(alike.desc(), other))
    return pairs.select("x", "y", F.least(place("x", "y"), place("y", "x")).alias("nth"))


def _still_apart(pairs: DataFrame, components: DataFrame) -> DataFrame:
    """Those of the pairs (x, y, nth) whose documents lie in different components."""
    for s in ("x", "y"):
        pairs = pairs.join(components.select(F.col("id").alias(s), F.col("component").alias(f"{s}_component")), s, "left")
    return pairs.where(F.coalesce("x_component", "x") != F.coalesce("y_component", "y")).select("x", "y", "nth")


def link_documents(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Rows (doc_id, n_shingles, component_id)."""
    rows = docs.select(docs[doc_id].alias("doc_id"), filled(docs[text]).alias("text"))
    sets = stored(_read_sets(rows, common_shingles(rows)))
    distinct = stored(sets.where("n > 0 and doc_id is not null").groupBy("n", "p", "a", "b").agg(F.min("doc_id").alias("rep")))
    groups = distinct.groupBy("n", "p").agg(F.min("rep").alias("lead"))
    members = stored(distinct.join(groups, ["n", "p"]).select("rep", "lead"))
    leads = stored(members.select("lead").distinct())
    tokens = sets.join(small_enough(leads, 16), sets["doc_id"] == leads["lead"], "left_semi")
    tokens = _shared_tokens(tokens.select(
        F.col("doc_id").alias("lead"), F.col("n").alias("size"), _in_order(F.element_at("prefix", -1)).alias("last"),
        F.posexplode("prefix").alias("place", "token")))

    inside = members.where("rep != lead").select(F.col("rep").alias("x"), F.col("lead").alias("y"))
    pairs = stored(_hub_pairs(tokens).unionByName(inside).distinct())
    links = stored(verified(full_sets(rows, pairs), pairs))
    members = stored(_labelled(members, connected_components(links)))
    # Members of one group that did not link with its lead are compared with each other.
    other = members.select("lead", F.col("rep").alias("y"), F.col("component").alias("c"))
    strays = members.join(other, "lead").where("component < c").select(F.col("rep").alias("x"), "y", F.lit(1).alias("nth"))
    missed = stored(_missed_pairs(tokens, members).unionByName(strays))
    shingles = full_sets(rows, missed)
    # The likeliest pairs go first: they join large families, and pairs within a component need no comparison.
    turn = HUBS
    while not missed.isEmpty():
        links = stored(links.unionByName(verified(shingles, missed.where(F.col("nth") <= turn))))
        missed = missed.where(F.col("nth") > turn)
        if not missed.isEmpty():
            missed = stored(_still_apart(missed, connected_components(links)))
        turn *= 10

    # Copies of one set, and rows that share an id, follow their first document.
    copies = sets.where("n > 0 and doc_id is not null").join(distinct, ["n", "p", "a", "b"]).select("doc_id", "rep")
    copies = copies.where("doc_id != rep").select(F.col("doc_id").alias("x"), F.col("rep").alias("y"))
    components = connected_components(links.unionByName(copies))
    found = sets.select("doc_id", F.col("n").alias("n_shingles")).join(
        components.withColumnRenamed("id", "doc_id"), "doc_id", "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def first_of_each(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One document of each component, the one with the smallest id; its repeated rows count as one.

    Rows without an id take part too, behind all others, and stay only without a link to them.
    Rows with one id and different texts are one document, of which each text stays once.
    """
    body = filled(docs[text])
    unnamed = F.lit(1 << 62) + F.shiftrightunsigned(F.xxhash64(body), 2)
    rows = docs.select(F.struct("*").alias("doc"), F.coalesce(docs[doc_id].cast("long"), unnamed).alias("id"), body.alias("text"))
    found = stored(link_documents(rows, "text", "id"))
    later = stored(found.where("component_id < doc_id").select(F.col("doc_id").alias("id")).distinct())
    first = rows.join(small_enough(later, 16), "id", "left_anti")
    # Only rows that share an id are compared; no other text is shuffled.
    several = stored(found.groupBy(F.col("doc_id").alias("id")).agg(F.count("*").alias("n")).where("n > 1").select("id"))
    several = small_enough(several, 16)
    once = first.join(several, "id", "left_semi").dropDuplicates(["id", "text"])
    return first.join(several, "id", "left_anti").unionByName(once).select("doc.*")
