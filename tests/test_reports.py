"""Reports over made-up landing files, with results worked out by hand."""

from datetime import datetime

import pytest

from eventlake.operators import ledger

FILES = [("/l/a.csv", "a.csv", "a"), ("/l/a (1).csv", "a (1).csv", "a (1)"), ("/l/c.csv", "c.csv", "c")]
LINES = [  # path, event_time, price, user_id, user_session; 16:00 in UTC is the next day in Seoul
    ("/l/a.csv", "2024-01-01 10:00:00", "5.5", "u1", "s1"),
    ("/l/a.csv", "2024-01-01 10:00:00", "5.5", "u1", "s1"),
    ("/l/a.csv", "2024-01-01 16:00:00", "abc", "u2", "s1"),
    ("/l/a.csv", "soon", "1", "u1", None),
    ("/l/a.csv", None, None, "u3", " "),
    ("/l/a (1).csv", "2024-01-01 10:00:00", "5.5", "u1", "s1"),
    ("/l/a (1).csv", "2024-01-01 10:00:01", "5.5", "u1", "s2"),
    ("/l/not selected", "soon", "abc", "u9", "s2"),
]
T1, T2, T3 = (datetime(2024, 1, day) for day in (1, 2, 3))


@pytest.fixture(scope="module")
def files(spark):
    return spark.createDataFrame(FILES, "path string, file_name string, batch string")


@pytest.fixture(scope="module")
def raw(spark):
    rows = [(path, at, "view", "1", "2", None, None, price, user, session, None) for path, at, price, user, session in LINES]
    names = "path event_time event_type product_id category_id category_code brand price user_id user_session ingest_host"
    return spark.createDataFrame(rows, ", ".join(f"{name} string" for name in names.split()))


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_ledger_audit(spark):
    records = spark.createDataFrame(
        [("a.csv", T1), ("a.csv", T3), ("b.csv", T1), ("empty.csv", T1), ("gone.csv", T1)], "file_name string, finished_at timestamp")
    listing = spark.createDataFrame(
        [("/l", "a.csv", 9, T2), ("/l", "b.csv", 9, T2), ("/l", "empty.csv", 0, T2), ("/other", "gone.csv", 9, T2)],
        "dir string, rel_path string, length long, modified_at timestamp")
    got = rows(ledger.ledger_audit(records, listing, "/l"), "file_name", "n_records", "last_finished_at", "in_landing", "edited_after_finish")
    assert got == [("a.csv", 2, T3, True, False), ("b.csv", 1, T1, True, True),
                   ("empty.csv", 1, T1, False, False), ("gone.csv", 1, T1, False, False)]
