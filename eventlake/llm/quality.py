"""Quality rules: a table of thresholds, compiled into one projection that no user function takes part in.

Every measure is a built-in expression over one document's words and lines, so a
filter run is a scan without a shuffle. Results for unusual rows:

* null and empty text: no words, every count 0, not kept;
* repeated rows, null ids and ties: each row is judged by its own text alone;
* further columns pass through `quality_filter` untouched, whatever their names.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.llm.shared import SPACE_PATTERN, filled


class Rule(NamedTuple):
    """Share `part / whole` that a document must have; a null bound is open.

    The rule leaves alone texts of which the measure `unless` makes up `EXEMPT_SHARE` of the characters.
    """

    name: str
    part: str
    whole: str
    least: float | None
    most: float | None
    unless: str | None = None


#: Frequent function words of English, French, German and Spanish; then of further languages in the same letters:
#: Italian, Portuguese, Dutch, the Scandinavian ones, Indonesian and Swahili.
STOP_WORDS = (
    "the of and to a in that is was for it with as be on by at are this or from "
    "de la le et les des en un une que est dans pour du au par sur "
    "der die das und ist von zu den mit ein im für nicht "
    "el y los las del se por con para su es no lo "
    "di che il non da do em uma van het een dat och att det som er og til yang dan ini itu untuk dengan ya wa kwa katika"
).split()

RULES = (
    Rule("word length", "word_chars", "n_words", 2.5, 12.0),
    Rule("symbols per character", "n_symbols", "word_chars", None, 0.05),
    Rule("exclamation marks per word", "n_shouts", "n_words", None, 0.3),
    Rule("capitals per character", "n_capitals", "word_chars", None, 0.4),
    Rule("stop words per word", "n_stop_words", "n_words", 0.04, None, unless="n_other_letters"),
    Rule("repeated lines per line", "n_dup_lines", "n_lines", None, 0.5),
)

#: Letters of the languages whose function words are known. Texts with others, as in Polish or Russian, are not judged by them.
KNOWN_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿŒœªº"
EXEMPT_SHARE = 0.01

#: A document needs this many words, and at most half of them may lie in repeated three-word windows.
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50


def _removed(text: Column, pattern: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def with_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Columns `doc` (the row as it came) and one column per measure."""
    base = docs.select(F.struct("*").alias("doc"), filled(docs[text]).alias("body"))
    words = base.select(
        "doc", "body",
        F.array_remove(F.split("body", SPACE_PATTERN + "+"), "").alias("words"),
        F.filter(F.split("body", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    )
    window = F.when(
        F.size("words") >= 3,
        F.transform(
            F.sequence(F.lit(0), F.size("words") - 3),
            lambda i: F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)),
        ),
    )
    windows = words.select(
        "doc",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        _removed(F.col("body"), "[#*$%&|<>]").cast("long").alias("n_symbols"),
        _removed(F.col("body"), "!").cast("long").alias("n_shouts"),
        _removed(F.col("body"), r"\p{Lu}").cast("long").alias("n_capitals"),
        F.size(F.filter("words", lambda w: F.lower(w).isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
        _removed(F.col("body"), rf"[\p{{L}}\p{{M}}&&[^{KNOWN_LETTERS}]]").cast("long").alias("n_other_letters"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        window.alias("windows"),
    )
    # Only texts that repeat a window pay for the sort that finds its places.
    placed = windows.withColumn(
        "placed",
        F.when(
            F.size(F.array_distinct("windows")) < F.size("windows"),
            F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ),
    ).drop("windows")
    repeated = F.filter(
        "placed",
        lambda x, k: (x["h"] == F.get("placed", k - 1)["h"]) | (x["h"] == F.get("placed", k + 1)["h"]),
    )
    covered = F.array_distinct(F.flatten(F.transform(repeated, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2))))
    return placed.withColumn(
        "n_repeat_words", F.coalesce(F.when(F.col("placed").isNotNull(), F.size(covered)), F.lit(0)).cast("long")
    ).drop("placed")


def base_failed() -> Column:
    few = F.col("n_words") < LEAST_WORDS
    return few | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))


def verdict(rules: tuple[Rule, ...] = RULES) -> Column:
    """One Boolean expression for the whole threshold table; a share of nothing is 0."""
    tests = []
    for rule in rules:
        share = F.when(F.col(rule.whole) > 0, F.col(rule.part) / F.col(rule.whole)).otherwise(0.0)
        exempt = F.lit(False) if rule.unless is None else F.col(rule.unless) >= F.greatest(F.lit(1), EXEMPT_SHARE * F.col("word_chars"))
        if rule.least is not None:
            tests.append(exempt | (share >= rule.least))
        if rule.most is not None:
            tests.append(exempt | (share <= rule.most))
    return reduce(Column.__and__, tests, ~base_failed())


def judge_quality(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """`with_measures` plus `base_failed` and `kept`."""
    return with_measures(docs, text).withColumns({"base_failed": base_failed(), "kept": verdict(rules)})


def quality_filter(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents that pass every rule, with their own columns.

    The numbers of documents read and kept are observed. That also keeps the optimizer
    from moving the filter below the projection, where it would repeat every measure
    for each rule that uses it.
    """
    judged = judge_quality(docs, text, rules)
    judged = judged.observe(f"quality_{uuid4().hex}", F.count("*").alias("read"), F.count_if("kept").alias("kept"))
    return judged.where("kept").select("doc.*")
