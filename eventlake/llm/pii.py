"""Personal data in texts, by candidate gradient boosting in SQL expressions.

1. Generators with high recall propose overlapping spans: strict patterns, whose
   matches are checked (Luhn sum, digit counts, address parts), and loose ones.
2. Each candidate is described by its format (digits, groups, separators), its context
   (cue words before it, characters that touch it) and whether its parts are valid, all
   in small whole numbers.
3. Boosted trees learn from labelled examples (`EXAMPLES`): sentences with personal data
   and with numbers that only look like it. Spark describes their candidates as it does
   those of any text and counts them by description. Half of the examples train; on the
   other half a threshold per kind is calibrated. The examples are always the same, so a
   text has the same spans alone as in any table.
4. The trees become one SQL expression, which selects further spans. Checked spans
   always stay.

Positions count code points, ends are exclusive. Results for unusual rows: null and
empty texts have no spans; repeated rows and ids are judged row by row; further
columns pass through, whatever their names. No user function takes part.
"""

from __future__ import annotations

import math
import random
import re
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm.shared import filled, stored

KINDS = ("email", "ip", "card", "phone")

#: No letter or digit touches a loose span, nor does a digit by a point or hyphen.
_FREE, _END = r"(?<![A-Za-z0-9]|[0-9][.-])", r"(?![A-Za-z0-9]|[.-][0-9])"
_AREA = r"(?:\([0-9]{3}\)[\x20.-]?|[0-9]{3}[\x20.-])"

#: Kind, strict or loose, pattern. A pattern starts where a run of its first characters
#: starts or the last match ended; that is the leftmost match, found in linear time.
#: Loose patterns have their borders in themselves, and their matches may overlap.
GENERATORS = (
    ("email", True, r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    ("ip", True, r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    ("card", True, r"[0-9](?:[\x20-]?[0-9])++"),
    ("phone", True, r"\+[0-9][\x20().0-9-]+[0-9]"),
    ("phone", False, rf"(?:{_FREE}(?:\+[0-9]{{1,3}}[\x20.-]?|1[\x20.-]){_AREA}|{_FREE}{_AREA}|\([0-9]{{3}}\)[\x20.-]?)[0-9]{{3}}[\x20.-][0-9]{{4}}{_END}"),
    # One card number, also in a longer run of digits: whole groups only.
    ("card", False, rf"(?<![A-Za-z0-9])(?:[0-9]{{14,19}}|[0-9]{{4}}(?:[\x20-][0-9]{{4}}){{3}}(?:[\x20-][0-9]{{3}})?|[0-9]{{4}}[\x20-][0-9]{{6}}[\x20-][0-9]{{4,5}})(?![A-Za-z0-9])"),
    # Addresses written so that programs do not link them: 10[.]0[.]0[.]1, name [at] host.org.
    ("ip", False, rf"{_FREE}[0-9]{{1,3}}(?:(?:\.|\[\.\]|\(\.\))[0-9]{{1,3}}){{3}}(?![A-Za-z0-9]|[.-][0-9]|\[\.)"),
    ("email", False, r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++(?:@|\x20?[\[(](?:at|AT|@)[\])]\x20?)[A-Za-z0-9-]++(?:(?:\.|\x20?[\[(](?:dot|DOT|\.)[\])]\x20?)[A-Za-z0-9-]++)++"),
)

CUES = r"(?i)(?:phone|call|tel|mobile|fax|card|visa|mail|contact|ip|host)[^A-Za-z0-9]{0,3}(?:\w+[^A-Za-z0-9]{1,3})?$"

#: Chars of text before a span that may hold a cue.
CONTEXT = 24

ROUNDS, SHRINK = 20, 0.3
#: From a kind's threshold on, at least this share of the held-out candidates of each score is personal data.
#: Of card numbers in a row, one candidate in ten between them passes the check by chance; redacting it does no harm.
PRECISION = 0.8

#: Made-up sentences: kind, whether it is personal data, and how it is written. # is a digit, ~ a digit from 2 on,
#: V a valid card number in groups of four, v the same without spaces, X and x card numbers with a wrong check digit.
EXAMPLES = (
    ("phone", True, "call (~##) ~##-####|at (~##) ~##-#### or|is ~##-~##-#### now|+1 (~##) ~##-#### 10.0.0.1|so 1-~##-~##-#### it|"
                    "phone ~##.~##.####|Tel. +1 ~##.~##.####|fax: ~## ~## ####|mobile 1 ~## ~## ####|+44 ~## ~##-#### or"),
    ("phone", False, "sold ~##.~##.#### units|part 0##-~##-#### fits|lot ~##-1##-#### of|sum 1##.###.#### so|row (0##) ###-#### has|call 1##-0##-####|"
                     "about ~##.~##.#### in all|call 0##.1##.####"),
    ("card", True, "paid V V today|card v v|no. 12## V so|visa V V|so v v it|#### V then"),
    ("card", False, "order X X shipped|serial x x|card X X|so #### X it|id x x end|visa x x"),
    ("ip", True, "host 10[.]0[.]#[.]##|from 1##[.]2#[.]#[.]# on|ip 10(.)1#(.)##(.)#|so ~#.~#.#.# it"),
    ("ip", False, "build 3~#[.]4##[.]#[.]# of|ratio 9##(.)#(.)#(.)# or|ip 7##[.]8##[.]9##[.]#"),
    ("email", True, "ask a.b [at] example.org now|mail team(at)example(dot)com|write x_y [AT] mail.example.net|so info [at] example [dot] org it"),
)
#: Sentences made of each form.
VARIANTS = 40

FEATURES = ("kind", "loose", "digits", "groups", "mark", "cue", "touched", "sound")


class Trees(NamedTuple):
    """Splits (feature, bound) with the values (below, from the bound on) for each of two further splits."""

    bias: float
    trees: list
    thresholds: dict[int, float]


def luhn_valid(digits: Column) -> Column:
    """Whether a string of digits has a Luhn check sum of 0."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.try_to_number(d, F.lit("9")).cast("int") * (1 + i % 2))
    return F.aggregate(values, F.lit(0), lambda total, v: total + v - F.when(v > 9, 9).otherwise(0)) % 10 == 0


def _valid(kind: str, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        parts = F.transform(F.split(found, r"\."), lambda p: F.regexp_replace(p, "^0+(?=[0-9])", ""))
        return F.forall(parts, lambda p: (F.length(p) < 3) | ((F.length(p) == 3) & (p <= "255")))
    if kind == "card":
        return F.when(F.length(digits).between(14, 19), luhn_valid(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _sound(kind: str, found: Column) -> Column:
    """Whether the parts of a loose match are valid. Area and exchange codes start with 2 to 9."""
    if kind != "phone":
        return _valid(kind, F.regexp_replace(found, r"[\[\]()]", ""))
    local = F.right(F.regexp_replace(found, "[^0-9]", ""), F.lit(10))
    return _valid(kind, found) & (found.startswith("+") | local.rlike("^[2-9][0-9]{2}[2-9]"))


def _spans(docs: DataFrame, name: str, kind: str, strict: bool, pattern: str) -> DataFrame:
    """Add a column of candidate structs. The texts between the matches give their places and contexts."""
    if not strict:  # takes one character only, so that the next match may start inside this one
        pattern = f"(?=({pattern}))."
    docs = docs.withColumn("found", F.regexp_extract_all("body", F.lit(pattern), F.lit(int(not strict))))
    docs = docs.withColumn("between", F.when(F.size("found") > 0, F.split("body", pattern, -1)))
    step = F.transform("found", lambda m, i: F.struct(
        F.length(F.get("between", i)).alias("gap"), (F.length(m) if strict else F.lit(1)).alias("size"), m.alias("m"),
        F.right(F.get("between", i), F.lit(CONTEXT)).alias("before"), F.left(F.get("between", i + 1), F.lit(1)).alias("after"),
    ))
    docs = docs.withColumn("steps", F.when(F.col("between").isNotNull(), step)).drop("between", "found")
    none = F.lit(None).cast("struct<starts:array<int>,at:int>")
    placed = F.when(F.col("steps").isNotNull(), F.aggregate(
        "steps", F.struct(F.array().cast("array<int>").alias("starts"), F.lit(0).alias("at")),
        lambda a, s: F.struct(
            F.concat(a["starts"], F.array(a["at"] + s["gap"])).alias("starts"), (a["at"] + s["gap"] + s["size"]).alias("at")),
    )).otherwise(none)
    docs = docs.withColumn("placed", placed["starts"])
    k = F.lit(KINDS.index(kind))

    def describe(s: Column, i: Column) -> Column:
        digits = F.length(F.regexp_replace(s["m"], "[^0-9]", ""))
        touched = s["before"].rlike(r"[A-Za-z0-9+]\x20?$") & ~s["before"].rlike(r"[A-Za-z]\x20$") | s["after"].rlike("[A-Za-z0-9]")
        return F.struct(
            F.get("placed", i).alias("start"), (F.get("placed", i) + F.length(s["m"])).alias("end"), k.alias("kind"),
            F.lit(int(not strict)).alias("loose"), F.least(digits, F.lit(20)).alias("digits"),
            F.least(F.size(F.split(s["m"], "[^0-9]+")), F.lit(6)).alias("groups"),
            F.when(s["m"].rlike(r"[(\[]"), 3).when(s["m"].contains("."), 2).when(s["m"].rlike(r"[\x20-]"), 1).otherwise(0).alias("mark"),
            s["before"].rlike(CUES).cast("int").alias("cue"),
            (F.lit(strict) & touched).cast("int").alias("touched"),
            (_valid(kind, s["m"]) if strict else _sound(kind, s["m"])).cast("int").alias("sound"),
        )

    return docs.withColumn(name, F.coalesce(F.transform("steps", describe), F.array())).drop("steps", "placed")


def candidates(docs: DataFrame, text: str = "text") -> DataFrame:
    """Columns `doc` (the row without its text), `spans`, an array of described candidates, and `sure`, the checked ones."""
    rest = [docs[c] for c in docs.columns if c != text]
    body = filled(docs[text])
    rows = docs.select(F.struct(*rest).alias("doc"), body.alias("body"))
    names = [f"spans{k}" for k in range(len(GENERATORS))]
    for name, generator in zip(names, GENERATORS, strict=True):
        rows = _spans(rows, name, *generator)
    rows = rows.select("doc", F.concat(*names).alias("spans"))
    return rows.withColumn("sure", F.filter("spans", lambda s: (s["sound"] == 1) & (s["loose"] == 0)))


def _best_split(rows: list[tuple[tuple, float, float]]) -> tuple[int, int] | None:
    """Feature and bound with the largest gain over rows (description, gradient, curvature)."""
    total_g, total_h = sum(r[1] for r in rows), sum(r[2] for r in rows)
    best, found = 1e-6, None
    for f in range(len(rows[0][0]) if rows else 0):
        sums: dict[int, list[float]] = {}
        for x, g, h in rows:
            entry = sums.setdefault(x[f], [0.0, 0.0])
            entry[0] += g
            entry[1] += h
        left_g = left_h = 0.0
        for value in sorted(sums)[:-1]:
            left_g, left_h = left_g + sums[value][0], left_h + sums[value][1]
            right_g, right_h = total_g - left_g, total_h - left_h
            gain = left_g**2 / (left_h + 1) + right_g**2 / (right_h + 1) - total_g**2 / (total_h + 1)
            if gain > best:
                best, found = gain, (f, value + 1)
    return found


def _grow(rows: list, depth: int):
    """A tree: a number, or (feature, bound, tree below the bound, tree from it on)."""
    split = _best_split(rows) if depth else None
    if split is None:
        return SHRINK * sum(r[1] for r in rows) / (sum(r[2] for r in rows) + 1)
    f, bound = split
    return f, bound, _grow([r for r in rows if r[0][f] < bound], depth - 1), _grow([r for r in rows if r[0][f] >= bound], depth - 1)


def _value(tree, x: tuple) -> float:
    while isinstance(tree, tuple):
        tree = tree[2] if x[tree[0]] < tree[1] else tree[3]
    return tree


def boost(counts: list[tuple[tuple, int, int]]) -> tuple[float, list]:
    """Bias and trees for the log odds of personal data, from rows (description, number, number of them positive)."""
    positive, everything = sum(c[2] for c in counts), sum(c[1] for c in counts)
    bias = math.log((positive + 1) / (everything - positive + 1))
    trees, odds = [], [bias] * len(counts)
    for _ in range(ROUNDS):
        share = [1 / (1 + math.exp(-o)) for o in odds]
        rows = [(x, y - n * p, n * p * (1 - p)) for (x, n, y), p in zip(counts, share, strict=True)]
        trees.append(_grow(rows, 3))
        odds = [o + _value(trees[-1], x) for o, (x, _, _) in zip(odds, counts, strict=True)]
    return bias, trees


def calibrate(model: tuple[float, list], counts: list[tuple[tuple, int, int]]) -> dict[int, float]:
    """Per kind, the score down to which candidates of each score keep to the precision, by further counts."""
    thresholds = {}
    for kind in range(len(KINDS)):
        scored = sorted(((model[0] + sum(_value(t, x) for t in model[1]), n, y) for x, n, y in counts if x[0] == kind), reverse=True)
        for score, same in groupby(scored, key=lambda row: row[0]):
            _, all_of_it, personal = map(sum, zip(*same, strict=True))
            if personal < PRECISION * all_of_it:
                break
            thresholds[kind] = score
    return thresholds


def _card(rng: random.Random, valid: bool, gap: str) -> str:
    digits = [rng.choice((4, 5)), *(rng.randrange(10) for _ in range(14))]
    total = sum(d if k % 2 else d * 2 - 9 * (d > 4) for k, d in enumerate(digits))
    text = "".join(map(str, [*digits, (-total + (0 if valid else rng.randint(1, 9))) % 10]))
    return gap.join(text[k : k + 4] for k in range(0, 16, 4))


def example_texts() -> list[tuple[str, int, list[int] | None]]:
    """Sentences (text, kind, where personal data starts) made of `EXAMPLES`, the same in every run.

    Where it is None, every candidate of the kind is personal data. Card numbers in a row have
    further candidates between them, which aren't.
    """
    rng, rows = random.Random(1), []
    write = {
        "#": lambda: str(rng.randrange(10)), "~": lambda: str(rng.randint(2, 9)), "V": lambda: _card(rng, True, " "),
        "v": lambda: _card(rng, True, ""), "X": lambda: _card(rng, False, " "), "x": lambda: _card(rng, False, ""),
    }
    for kind, personal, forms in EXAMPLES:
        marks = r"([#~]|\b[VvXx]\b)" if kind == "card" else "([#~])"
        for form in forms.split("|") * VARIANTS:
            text, starts = "", []
            for part in re.split(marks, form):
                starts += [len(text)] * (kind == "card" and part in ("V", "v"))
                text += write[part]() if part in write else part
            rows.append((text, KINDS.index(kind), None if personal and kind != "card" else starts))
    return rows


def learn_trees(spark: SparkSession) -> Trees:
    """Boosted trees from the loose candidates of the examples; what is collected is one row per description."""
    rows = [(i // 2 % 2, *row) for i, row in enumerate(sorted(example_texts(), key=repr))]
    found = candidates(spark.createDataFrame(rows, "part int, text string, of int, starts array<int>"))
    each = found.select("doc.*", F.explode("spans").alias("s")).where("s.loose = 1 AND s.kind = of")
    personal = F.coalesce(F.array_contains("starts", F.col("s.start")), F.lit(True)).cast("int")
    counts = each.groupBy("part", *(f"s.{f}" for f in FEATURES)).agg(F.count("*").alias("n"), F.sum(personal).alias("positive")).collect()
    halves: tuple[list, list] = ([], [])
    for r in sorted(counts):
        halves[r["part"]].append((tuple(r[f] for f in FEATURES), r["n"], r["positive"]))
    model = boost(halves[0])
    return Trees(*model, calibrate(model, halves[1]))


def _compiled(tree, s: Column) -> Column:
    if not isinstance(tree, tuple):
        return F.lit(float(tree))
    f, bound, below, above = tree
    return F.when(s[FEATURES[f]] < bound, _compiled(below, s)).otherwise(_compiled(above, s))


def _selected(model: Trees, s: Column) -> Column:
    score = F.lit(model.bias)
    for tree in model.trees:
        score = score + _compiled(tree, s)
    chosen = F.lit(False)
    for kind, least in model.thresholds.items():
        chosen = chosen | ((s["kind"] == kind) & (score >= least - 1e-9))
    return chosen


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Columns `doc` (the row without its text), `base` and `spans`: arrays of (start, kind, end) in order.

    `base` has the checked spans; `spans` also those that the trees select and no checked
    span overlaps. Of selected spans that overlap each other the first stays.
    """
    found = stored(candidates(docs, text))
    model = learn_trees(docs.sparkSession)
    slim = lambda s: F.struct(s["start"], s["kind"], s["end"])
    extra = F.filter("spans", lambda s: (s["loose"] == 1) & _selected(model, s) & ~F.exists(
        "sure", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    apart = F.aggregate(
        F.sort_array(F.transform(extra, slim)), F.array().cast("array<struct<start:int,kind:int,end:int>>"),
        lambda kept, s: F.when(F.exists(kept, lambda k: s["start"] < k["end"]), kept).otherwise(F.concat(kept, F.array(s))))
    return found.select(
        "doc", F.sort_array(F.transform("sure", slim)).alias("base"),
        F.sort_array(F.concat(F.transform("sure", slim), apart)).alias("spans"),
    )


def written(spans: Column) -> Column:
    """`kind:start:end` of each span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; of overlapping spans the first decides."""
    names = F.array(*map(F.lit, KINDS))
    done = F.aggregate(
        spans, F.struct(F.lit("").alias("out"), F.lit(0).alias("at")),
        lambda a, s: F.when(s["start"] < a["at"], a).otherwise(F.struct(
            F.concat(a["out"], F.substring(text, a["at"] + 1, s["start"] - a["at"]), F.lit("["), F.get(names, s["kind"]), F.lit("]")).alias("out"),
            s["end"].alias("at"))),
    )
    return F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))
