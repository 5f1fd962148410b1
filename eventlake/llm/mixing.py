"""Mixing of sources to target weights by Pareto order sampling.

Every source gets a target number of words: a weighted share of the mix, at most
`most_copies` times its own size, with the excess going to the others by weight.
Within a source, longer documents are taken more often than short ones: each
doubling of length multiplies the copies that are expected by 2 ** `lean`, up to
`most_copies`. One factor per source makes the expected words meet its target.

The whole part of the expected copies is certain. The rest is an inclusion
probability: documents are ranked by their random odds divided by their inclusion
odds, and the first ones that fill the source's remaining words are taken once more.

The cut in a source's ranking is found from sums over fine slices of the ranking;
only the slice that holds the cut is ordered, so no task ever sorts a whole source.
One row per source then decides for each document by itself: texts are never
shuffled. Random numbers are hashes of id and text, so reruns agree.

Results for unusual rows: a null text has size 0; a source without words has
target 0 and its documents are taken 0 times; a null source is a source of its
own, the last in order; rows that repeat are chosen or left together; further
columns pass through, whatever their names.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlake.llm.shared import SPACE_PATTERN, filled, small_enough, stored

#: Sources in order of their names weigh this much, repeating.
CYCLE = (3.0, 1.0, 2.0)
#: Words of the mix, as a share of all words.
MIX_SHARE = 1.5
MOST_COPIES = 2.0
#: Exponent by which longer documents are preferred; 0 takes all lengths alike.
LEAN = 0.25
SLICES = 4096


def word_count(text: Column) -> Column:
    return F.size(F.array_remove(F.split(text, SPACE_PATTERN + "+"), "")).cast("long")


def _luck(doc_id: Column, text: Column, seed: int) -> Column:
    """A uniform number above 0 and below 1 that belongs to the document."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id, text), 12) + 0.5) / float(1 << 52)


def _level(amount: Column, cap: str, weight: str, within: list[str], order: list[Column]) -> Column:
    """The level at which parts that hold `weight` times the level, but at most `cap`, hold `amount` together.

    With parts in order of how soon their cap binds, the level at which the rest
    fills up is largest where the first uncapped part stands.
    """
    by_cap = Window.partitionBy(*within).orderBy(F.col(cap) / F.col(weight), *order)
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return (amount - F.coalesce(F.sum(cap).over(before), F.lit(0.0))) / F.sum(weight).over(onward)


def source_targets(sizes: DataFrame, cycle=CYCLE, share=MIX_SHARE, most_copies=MOST_COPIES) -> DataFrame:
    """Rows (source, source_size, target) from rows (source, source_size)."""
    in_order = F.col("source").asc_nulls_last()
    turn = (F.row_number().over(Window.orderBy(in_order)) - 1) % len(cycle)
    weight = reduce(lambda other, k: F.when(turn == k, cycle[k]).otherwise(other), range(len(cycle)), F.lit(0.0))
    rows = sizes.withColumns({"weight": weight, "cap": most_copies * F.col("source_size")})
    everything = Window.partitionBy()
    total = share * F.sum("source_size").over(everything)
    rows = rows.withColumn("level", _level(total, "cap", "weight", [], [in_order]))
    target = F.least("cap", F.col("weight") * F.max("level").over(everything))
    return rows.select("source", "source_size", target.alias("target"))


def _pull(size: Column, lean: float) -> Column:
    """How strongly a document of this length is preferred, the same for all lengths between two powers of two."""
    return F.pow(F.lit(2.0), F.floor(F.log2(F.greatest(size, F.lit(1)))) * lean)


def _chances(rows: DataFrame, lean: float, most_copies: float) -> DataFrame:
    """Add `certain` copies and the document's `place` in its source's ranking, from 0 to 1, null where no further copy can be drawn.

    The place is the ratio r of random odds to inclusion odds, as r / (1 + r). The cut lies
    near r = 1, where no slice of places holds more than its even share of documents.
    """
    expected = F.least(F.lit(most_copies), F.coalesce("level", F.lit(0.0)) * _pull(F.col("size"), lean))
    # Rounding must not turn a whole copy into one that is almost certain.
    rows = rows.withColumn("expected", expected).withColumn("certain", F.floor(F.col("expected") + 1e-9))
    inclusion, luck = F.col("expected") - F.col("certain"), F.col("luck")
    misses, hits = luck * (1 - inclusion), inclusion * (1 - luck)
    return rows.withColumn("place", F.when(inclusion > 1e-9, misses / (misses + hits))).drop("expected")


def mixing_plan(
    docs: DataFrame, text="text", doc_id="doc_id", source="source", seed=0, lean=LEAN, most_copies=MOST_COPIES, **targets
) -> DataFrame:
    """One row per source: source_size, target, the level of its expected copies and the cut in its ranking."""
    body = filled(docs[text])
    sizes = stored(docs.select(
        docs[source].alias("source"), word_count(body).alias("size"), _luck(docs[doc_id], body, seed).alias("luck"),
    ))
    lengths = stored(sizes.groupBy("source", _pull(F.col("size"), lean).alias("pull")).agg(F.sum("size").alias("words")))
    goals = source_targets(lengths.groupBy("source").agg(F.sum("words").alias("source_size")), most_copies=most_copies, **targets)
    parts = lengths.where("words > 0").withColumnRenamed("source", "of")
    parts = parts.withColumns({"cap": most_copies * F.col("words"), "weight": F.col("pull") * F.col("words")})
    parts = parts.join(goals, goals["source"].eqNullSafe(parts["of"]))
    levels = parts.select("of", _level(F.col("target"), "cap", "weight", ["of"], []).alias("level"))
    levels = levels.groupBy("of").agg(F.max("level").alias("level"))
    goals = stored(goals.join(levels, goals["source"].eqNullSafe(levels["of"]), "left").drop("of"))

    placed = sizes.withColumnRenamed("source", "of").join(small_enough(goals, 200), F.col("of").eqNullSafe(goals["source"]))
    placed = _chances(placed, lean, most_copies).withColumn("slice", F.floor(F.col("place") * SLICES))
    sums = stored(placed.groupBy("of", "slice").agg(
        F.sum("size").alias("words"), F.sum(F.col("certain") * F.col("size")).alias("sure"), F.first("target").alias("target")))
    quota = F.col("target") - F.sum("sure").over(Window.partitionBy("of"))
    upto = F.sum(F.when(F.col("slice").isNotNull(), F.col("words"))).over(Window.partitionBy("of").orderBy("slice"))
    held = sums.withColumns({"quota": quota, "before": upto - F.col("words")}).where("slice IS NOT NULL AND before < quota")
    edges = held.groupBy("of").agg(F.max_by(F.struct("slice", "before", "quota"), "slice").alias("edge"))
    edges = stored(edges.select(F.col("of").alias("edge_of"), F.col("edge.slice").alias("edge"), "edge.before", "edge.quota"))
    inside = placed.join(small_enough(edges, 100), F.col("of").eqNullSafe(F.col("edge_of")) & (F.col("slice") == F.col("edge")))
    filled_to = F.col("before") + F.sum("size").over(Window.partitionBy("of").orderBy("place"))
    inside = inside.withColumn("taken", filled_to - F.col("size") / 2 <= F.col("quota"))
    cuts = inside.groupBy("of").agg(
        F.coalesce(F.max(F.when(F.col("taken"), F.col("place"))), F.min("edge") / SLICES).alias("cut")
    )
    plan = goals.join(cuts, goals["source"].eqNullSafe(cuts["of"]), "left")
    return plan.select("source", "source_size", "target", "level", F.coalesce("cut", F.lit(0.0)).alias("cut"))


def mix_sources(
    docs: DataFrame, text="text", doc_id="doc_id", source="source", seed=0, lean=LEAN, most_copies=MOST_COPIES, **targets
) -> DataFrame:
    """Columns `doc` (the row as it came), `size`, `source_size`, `target` and `copies`.

    `targets` may set `cycle` and `share`.
    """
    plan = stored(mixing_plan(docs, text, doc_id, source, seed, lean, most_copies, **targets))
    body = filled(docs[text])
    rows = docs.select(
        F.struct("*").alias("doc"), docs[source].alias("own_source"),
        word_count(body).alias("size"), _luck(docs[doc_id], body, seed).alias("luck"),
    )
    rows = rows.join(small_enough(plan, 200), rows["own_source"].eqNullSafe(plan["source"]), "left")
    chosen = F.coalesce(F.col("place") <= F.col("cut"), F.lit(False))
    copies = (F.col("certain") + chosen.cast("int")).cast("int")
    return _chances(rows, lean, most_copies).select("doc", "size", "source_size", "target", copies.alias("copies"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each document as often as it is taken."""
    mixed = mix_sources(docs, **options)
    return mixed.select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("doc.*")
