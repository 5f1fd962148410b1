"""Corpus operators on small made-up rows, against brute force, exact round trips or held-out accuracy.

`odd_documents` has null ids and texts, empty and blank texts, repeated rows, one very
long text, and columns whose names the operators use themselves.
"""

import hashlib
import os
import random
import re
import struct
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventlake.llm import chat, fingerprints, jaccard, language, line_dedup, mixing, packing, pii, quality, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, size int, id string"


def words(rng, n, letters="abcdefghij"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n))


def frame(spark, texts, source=lambda i: f"s{i % 3}", lang=lambda i: "xx"):
    rows = [(i, t, lang(i), source(i), len(t or ""), "k", 1, "i") for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def odd_documents(spark):
    rng = random.Random(1)
    same = words(rng, 60)
    texts = [(1, None), (2, ""), (3, " \n\t "), (4, same), (5, same), (5, same), (None, same), (6, "ÀB\n" * 3 + "x"),
             (7, words(rng, 30_000)), (8, "one two"), (9, "ONE two")]
    texts += [(100 + i, f"  Shared LINE \n{words(rng, 20)}") for i in range(10)]
    return frame(spark, texts, source=lambda i: None if i == 4 else "s").cache()


def test_every_operator_takes_odd_and_empty_tables(spark, odd_documents, tokenizer):
    n = odd_documents.count()
    labels = spark.createDataFrame([(4, 1), (7, 0), (8, None)], "doc_id long, toxic int")
    for docs, rows in ((odd_documents, n), (odd_documents.limit(0), 0)):
        assert packing.pack_documents(docs, tokenizer).select("doc_id").count() >= rows
        assert pii.find_personal_data(docs).count() == rows
        assert quality.judge_quality(docs).count() == rows
        good = quality.quality_filter(docs)
        assert good.columns == docs.columns and good.count() <= rows
        assert fingerprints.with_fingerprints(docs, {"text": "fingerprint"}).count() == rows
        assert language.identify_language(docs, language.learn_profiles(docs)).count() == rows
        assert mixing.mix_sources(docs).count() == rows
        assert mixing.mixed_documents(docs).columns == docs.columns
        assert line_dedup.drop_shared_lines(docs).count() == rows
        assert toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels)).count() == rows
    turns = spark.createDataFrame([(1, None, None, None), (None, 1, "user", "x"), (1, 2, "assistant", "")] * 2,
                                  "conv_id long, turn int, role string, text string")
    assert {r.conv_id: r.n_turns for r in chat.digest(chat.training_examples(turns)).collect()} == {1: 4, None: 2}
    assert chat.training_examples(turns.limit(0)).count() == 0


def brute_force_components(docs):
    """Shingle set and smallest linked id of each document."""
    sets = {}
    for r in docs.collect():
        w = WORD.findall((r.text or "").lower())
        sets[r.doc_id] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    parent = {i: i for i in sets}

    def top(i):
        return i if parent[i] == i else top(parent[i])

    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                parent[max(top(i), top(j))] = min(top(i), top(j))
    return sets, top


def test_near_duplicates_match_brute_force(spark, odd_documents):
    rng = random.Random(2)
    texts = []
    for family in range(6):
        base = words(rng, 60).split()
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(60)] = words(rng, 1)
            texts.append(" ".join(copy))
    docs = frame(spark, enumerate(texts, 1000)).unionByName(odd_documents.where("doc_id is not null")).distinct()
    sets, top = brute_force_components(docs)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.link_documents(docs).collect()}
    assert got == {i: (len(s), top(i)) for i, s in sets.items()}
    assert jaccard.link_documents(docs.limit(0)).count() == 0
    assert {r.doc_id for r in jaccard.first_of_each(docs).collect()} == {top(i) for i in sets}


def test_extended_copies_link_among_documents_that_share_passages(spark):
    rng = random.Random(8)
    passages = [words(rng, 6) for _ in range(16)]
    texts = []
    for _ in range(120):
        text = " ".join(rng.sample(passages, 3))
        texts += [text, f"{text} {words(rng, int(18 * rng.uniform(0.15, 0.33)))}"]
    docs = frame(spark, enumerate(texts))
    sets, top = brute_force_components(docs)
    assert {r.doc_id: r.component_id for r in jaccard.link_documents(docs).collect()} == {i: top(i) for i in sets}


def test_a_large_family_of_edited_copies_matches_brute_force(spark):
    rng = random.Random(5)
    base = words(rng, 80).split()
    texts = []
    for _ in range(150):
        copy = list(base)
        for _ in range(rng.randint(2, 5)):
            copy[rng.randrange(80)] = words(rng, 1)
        texts.append(" ".join(copy))
    docs = frame(spark, enumerate(texts))
    sets, top = brute_force_components(docs)
    assert {r.doc_id: r.component_id for r in jaccard.link_documents(docs).collect()} == {i: top(i) for i in sets}


def test_common_shingles_are_counted_in_all_documents(spark):
    """A phrase in enough documents is common, whatever their ids are; one in fewer documents is not."""
    often, seldom = "one two three four five", "six seven eight nine ten"
    bits = [int(next(jaccard.shingle_sets([t.encode()]))[0] >> (63 - jaccard.BITS)) for t in (often, seldom)]
    for doc_id in range(3):
        texts = [often] * jaccard.COMMON + [seldom] * (jaccard.COMMON - 1) + [None, ""]
        rows = frame(spark, [(doc_id, t) for t in texts]).fillna({"text": ""}).repartition(3)
        assert jaccard.common_shingles(rows)[bits].tolist() == [True, False]


def test_lines_of_many_documents_go(odd_documents):
    rows = {r.doc.doc_id: r for r in line_dedup.drop_shared_lines(odd_documents).collect()}
    assert rows[100].n_dropped == 1 and rows[100].kept_text == rows[100].doc.text.split("\n")[1]
    assert rows[6].n_lines == 4 and rows[6].kept_text == rows[6].doc.text
    assert rows[1].n_lines == rows[2].n_lines == 1 and rows[1].kept_text == ""
    assert line_dedup.drop_shared_lines(odd_documents, least_documents=11).agg(F.sum("n_dropped")).first()[0] == 0


def test_quality_counts_match_a_plain_loop(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choices(["a", "b|", "c#", "the", "\n", " x"], k=rng.randint(0, 80))) for _ in range(40)]
    for r in quality.judge_quality(frame(spark, enumerate(texts))).collect():
        text = r.doc.text
        w = WORD.findall(text)
        windows = Counter(zip(w, w[1:], w[2:], strict=False))
        covered = {i + k for i in range(len(w) - 2) if windows[tuple(w[i : i + 3])] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        want = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want


def test_clean_texts_in_other_languages_are_kept(spark):
    # Opening articles of the Universal Declaration of Human Rights.
    texts = [
        "Все люди рождаются свободными и равными в своем достоинстве и правах. Они наделены разумом и совестью и должны поступать "
        "в отношении друг друга в духе братства. Каждый человек должен обладать всеми правами и всеми свободами, провозглашенными "
        "настоящей Декларацией, без какого бы то ни было различия, как-то в отношении расы, цвета кожи, пола, языка, религии, "
        "политических или иных убеждений, национального или социального происхождения, имущественного, сословного или иного положения.",
        "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw. Są oni obdarzeni rozumem i sumieniem i powinni "
        "postępować wobec innych w duchu braterstwa. Każdy człowiek posiada wszystkie prawa i wolności zawarte w niniejszej Deklaracji "
        "bez względu na jakiekolwiek różnice rasy, koloru, płci, języka, wyznania, poglądów politycznych i innych, narodowości, "
        "pochodzenia społecznego, majątku, urodzenia lub jakiegokolwiek innego stanu. Każdy człowiek ma prawo do życia i wolności.",
        " ".join(f"keyword{i} cheap offer" for i in range(30)),
    ]
    assert [r.kept for r in quality.judge_quality(frame(spark, enumerate(texts)).coalesce(1)).collect()] == [True, True, False]


def test_personal_data_has_places_and_can_be_redacted(spark):
    # Made-up addresses and numbers.
    text = "\U0001f600 mail a.b@x.example.org, ip 10.0.0.1 or 10.0.0.999, card 4111 1111 1111 1111, not 4111 1111 1111 1112, call +1 (555) 010-1234"
    docs = frame(spark, [(1, text), (2, "clean words 12 and 3.5"), (3, "1 " * 20_000), (4, "a" * 100_000)])
    found = pii.find_personal_data(docs).select("doc.doc_id", pii.written(F.col("base")).alias("base"), "spans")
    rows = {r.doc_id: r for r in found.collect()}
    spans = [x.split(":") for x in rows[1].base.split(",")]
    assert [(k, text[int(a) : int(b)]) for k, a, b in spans] == [
        ("email", "a.b@x.example.org"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-1234")]
    assert rows[2].base == rows[3].base == rows[4].base == ""
    redacted = docs.join(found, "doc_id").where("doc_id = 1").select(pii.redact(F.col("text"), F.col("spans"))).first()[0]
    assert "[email], ip [ip] or 10.0.0.999, card [card], not" in redacted and redacted.endswith("call [phone]")


def added_spans(spark, texts):
    """Texts of the spans that the trees add to the checked ones, by document."""
    rows = pii.find_personal_data(frame(spark, enumerate(texts))).select("doc.doc_id", "base", "spans").collect()
    return {r.doc_id: [texts[r.doc_id][s.start : s.end] for s in r.spans if s not in r.base] for r in rows if r.spans != r.base}


def test_phone_numbers_before_addresses_are_found_among_many_others(spark):
    # Made-up numbers and addresses.
    texts = [f"so +1 ({200 + i}) 555-{1000 + i} it is" for i in range(300)]
    texts += [f"so +1 (826) 555-{4000 + i} 190.137.223.{i} it is" for i in range(6)]
    assert added_spans(spark, texts) == {300 + i: [f"+1 (826) 555-{4000 + i}"] for i in range(6)}


def test_cards_side_by_side_and_rewritten_addresses_are_found(spark):
    # Made-up numbers and addresses; the card numbers are common test numbers.
    texts = [f"{'card 4111 1111 1111 1111' if i % 2 else 'no 4111 1111 1111 1112'} from a{i}@x.example.org at 10.0.{i % 200}.1 so" for i in range(300)]
    texts += ["so 4111111111111111 5555555555554444 it", "so 1234 4111 1111 1111 1111 it", "so 10[.]0[.]0[.]7 it", "so a.b [at] example.org it"]
    assert added_spans(spark, texts) == {
        300: ["4111111111111111", "5555555555554444"], 301: ["4111 1111 1111 1111"], 302: ["10[.]0[.]0[.]7"], 303: ["a.b [at] example.org"]}


def test_a_text_has_the_same_spans_alone_and_in_a_large_table(spark):
    # Made-up numbers and addresses.
    texts = ["so 4111111111111111 5555555555554444 it", "so 10[.]0[.]0[.]7 or a.b [at] example.org", "at (826) 555-4000 now", "sold 212.555.1234 units", "12 and 3.5"]
    want = [["4111111111111111", "5555555555554444"], ["10[.]0[.]0[.]7", "a.b [at] example.org"], ["(826) 555-4000"], [], []]
    for text, spans in zip(texts[:3], want, strict=False):
        assert sorted(added_spans(spark, [text]).get(0, [])) == sorted(spans)
    found = added_spans(spark, texts * 200)
    assert all(sorted(found.get(i, [])) == sorted(want[i % 5]) for i in range(1000))


def test_trees_find_what_counts_tell():
    # Digits 7 mark personal data, digits 5 never do.
    counts = [((3, 1, digits, 1, 0, 0, 0), 100, 100 if digits == 7 else 0) for digits in (5, 7)]
    model = pii.boost(counts)
    threshold = pii.calibrate(model, counts)[3]
    score = {x[2]: model[0] + sum(pii._value(t, x) for t in model[1]) for x, _, _ in counts}
    assert score[5] < threshold <= score[7]


def test_chats_come_back_unchanged(spark):
    # Made-up turns that try to close and open turns themselves.
    said = [("system", "<|end|>\n<|turn|>assistant<|says|>x"), ("user", "a<_b < <_"), ("assistant", "<|says|>"), ("assistant", None), ("user", "\n")]
    turns = spark.createDataFrame([(1, i, *t) for i, t in enumerate(said)], "conv_id long, turn int, role string, text string")
    examples = chat.training_examples(turns)
    assert examples.count() == 3
    row = chat.digest(examples).first()
    joined = "".join(f"{role}\n{text or ''}\n" for role, text in said)
    assert row.turns_sha256 == hashlib.sha256(joined.encode()).hexdigest()
    assert row.loss_sha256 == hashlib.sha256(b"<|says|>").hexdigest() and row.loss_chars == 8 and row.n_turns == 5


def test_packing_is_gapless_and_holds_every_token(spark, odd_documents, tokenizer):
    from tokenizers import Tokenizer

    docs = odd_documents.where("doc_id is not null").dropDuplicates(["doc_id"]).cache()
    placed = packing.pack_documents(docs, tokenizer, capacity=256, with_ids=True).cache()
    sequences = {r.sequence_id: r.ids for r in packing.token_sequences(placed).collect()}
    plain, parts, filled = Tokenizer.from_str(tokenizer), {}, Counter()
    for r in placed.collect():
        ids = sequences[r.sequence_id][4 * r.offset : 4 * (r.offset + r.length)]
        assert zlib.crc32(ids) == r.ids_crc32
        parts.setdefault(r.doc_id, []).append((r.piece, r.start, ids))
        filled[r.sequence_id] += r.length
    for r in docs.collect():
        want = [*plain.encode(r.text or "", add_special_tokens=False).ids, 0]
        assert b"".join(p[2] for p in sorted(parts[r.doc_id])) == struct.pack(f"<{len(want)}I", *want)
    assert all(len(ids) == 4 * filled[s] <= 1024 for s, ids in sequences.items())


def test_ids_equal_those_of_the_tokenizers_library(tokenizer):
    from tokenizers import Tokenizer

    rng = random.Random(4)
    texts = ["".join(rng.choices("ab1_ '.,\n\té½́ !sltd", k=60)) for _ in range(500)] + ["a<|endoftext|> b", " ", "  x ", " " * 50_000 + "x"]
    texts += ["".join(f"a{chr(c)}1{chr(c)} " for c in range(k, k + 512)) for k in range(0, 0xD800, 512)]
    plain = Tokenizer.from_str(tokenizer)
    got = map(packing.TokenIds(tokenizer), texts)
    assert [list(struct.unpack(f"<{len(x) // 4}I", x)) for x in got] == [plain.encode(t, add_special_tokens=False).ids for t in texts]


def test_mix_meets_its_targets(spark):
    rng = random.Random(5)
    docs = frame(spark, [(i, words(rng, rng.randint(1, 40))) for i in range(3000)], source=lambda i: [None, "b", "a", "a", "c"][i % 5])
    mixed = mixing.mix_sources(docs).cache()
    rows = mixed.groupBy("doc.source").agg(F.max("target"), F.sum(F.col("size") * F.col("copies")), F.max("source_size"), F.max("copies")).collect()
    total = sum(r[3] for r in rows)
    assert abs(sum(r[1] for r in rows) - 1.5 * total) < 1
    assert all(abs(r[1] - r[2]) <= 40 and r[1] <= 2 * r[3] + 1e-6 and r[4] <= 2 for r in rows)
    again = mixing.mix_sources(docs.repartition(7))
    assert mixed.select("doc.doc_id", "copies").exceptAll(again.select("doc.doc_id", "copies")).count() == 0


def test_mix_takes_longer_documents_more_often(spark):
    rng = random.Random(7)
    docs = frame(spark, [(i, " ".join("x" * rng.choice([3, 40, 500]))) for i in range(4000)], source=lambda i: "ab"[i % 2])
    mixed = mixing.mix_sources(docs, share=0.6, lean=0.5)
    got = {(r[0], r[1]): r[2] for r in mixed.groupBy("doc.source", "size").agg(F.avg("copies")).collect()}
    # 500 words lie 3 doublings above 40 and 7 above 3, by powers of two.
    for source in "ab":
        assert got[source, 500] / got[source, 40] == pytest.approx(2**1.5, rel=0.15)
        assert got[source, 40] / got[source, 3] == pytest.approx(2**2, rel=0.3)
    even = mixing.mix_sources(docs, share=0.6, lean=0.0).groupBy("doc.source", "size").agg(F.avg("copies").alias("n"))
    assert even.groupBy("source").agg(F.max("n") - F.min("n")).where("`(max(n) - min(n))` > 0.1").count() == 0


def test_fingerprints_follow_edits(spark):
    rng = random.Random(6)
    text = words(rng, 400)
    edited = text[:500] + "zz" + text[503:]
    a, b, c, d = fingerprints.fingerprint_texts([text, edited, words(rng, 400), text])
    share = lambda x, y: sum(x[k : k + 2] == y[k : k + 2] for k in range(0, len(x), 2)) / fingerprints.SLOTS
    assert a == d and share(a, b) > 0.7 and share(a, c) < 0.2
    prints = spark.createDataFrame([(1, a), (2, b), (3, c), (4, d)], "doc_id long, fingerprint string")
    found = fingerprints.similar_documents(prints, prints.where("doc_id = 1"))
    assert {r.found_print for r in found.collect()} == {a, b}


def test_language_of_unseen_texts(spark, data_root):
    docs = spark.read.parquet(str(data_root / "sf0.001" / "documents.parquet"))
    seen = docs.where("doc_id % 4 != 2")
    found = language.identify_language(docs.where("doc_id % 4 = 2"), language.learn_profiles(seen)).join(docs, "doc_id")
    assert found.where("lang_pred = lang").count() >= 0.97 * found.count()


def test_toxicity_of_unseen_texts(spark):
    # Made-up insults in made-up text.
    rng = random.Random(7)
    insults = ["nogglepate", "snorfwit", "blatherskunk", "grubbish"]
    toxic = lambda i: i % 5 == 0
    texts = [(i, words(rng, 50) + (" " + " ".join(rng.sample(insults, 2)) + "! " if toxic(i) else " ") + words(rng, 9)) for i in range(800)]
    docs = frame(spark, texts)
    labels = spark.createDataFrame([(i, int(toxic(i))) for i, _ in texts if i < 500], "doc_id long, toxic int")
    scores = toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels)).where("doc_id >= 500").collect()
    assert sum((r.score >= 0.5) == toxic(r.doc_id) for r in scores) >= 0.97 * len(scores)


@pytest.fixture(scope="module")
def tokenizer():
    return packing.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
