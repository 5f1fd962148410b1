"""Periodic runs against a search over all periods."""

import random

import numpy as np

from eventlake.llm.repeats import find_runs, runs_of


def all_runs(words, least_words, least_times):
    """Every maximal stretch in which words `period` apart are equal and no shorter period holds."""
    found = []
    for period in range(1, len(words) // least_times + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(least_words, least_times * period):
                if not any(all(words[i] == words[i + p] for i in range(start, start + length - p)) for p in range(1, period)):
                    found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_a_search_over_all_periods():
    rng = random.Random(3)
    for _ in range(1500):
        n, letters, least = rng.randint(0, 60), rng.randint(1, 4), rng.choice([1, 6, 24])
        words = [rng.randrange(letters) for _ in range(n)]
        start, period = rng.randrange(n + 1), rng.randint(1, 9)
        for i in range(start + period, n):
            words[i] = words[i - period]
        assert [tuple(r) for r in runs_of(np.array(words, np.int64), least).tolist()] == all_runs(words, least, 3)


def test_documents_keep_the_first_period_of_each_run(spark):
    rows = [
        (1, "Intro " + "buy now\tor never " * 6 + "end", "x"),
        (2, "a b c " * 7, "x"),
        (2, "a b c " * 7, "x"),  # a repeated row
        (None, "é é " * 30, "x"),  # a no-break space belongs to its word
        (3, None, "x"), (4, "", "x"), (5, " \n ", "x"),
        (6, " ".join(map(str, range(300_000))) + " z" * 50, "x"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = sorted(((r.doc_id or 0, r.n_words, [tuple(x) for x in r.runs], r.collapsed[-20:]) for r in find_runs(docs).collect()), key=repr)
    assert got == sorted([
        (1, 26, [(1, 24, 4)], "buy now or never end"),
        (2, 21, [], ("a b c " * 7)[-21:-1]), (2, 21, [], ("a b c " * 7)[-21:-1]),
        (0, 30, [(0, 30, 1)], "é é"),
        (3, 0, [], ""), (4, 0, [], ""), (5, 0, [], ""),
        (6, 300_050, [(300_000, 50, 1)], "299997 299998 299999 z"[-20:]),
    ], key=repr)
    assert find_runs(docs.limit(0)).count() == 0
