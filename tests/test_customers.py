"""Reports on returning users and crawlers, on small made-up events."""

from datetime import date

from pyspark.sql import functions as F

from eventlake.operators.customers import find_crawlers, weekly_retention
from eventlake.schema import TABLE_SCHEMA


def table(spark, rows, columns):
    given = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))
    return given.select(*(F.col(f.name) if f.name in columns else F.lit(None).cast(f.dataType).alias(f.name) for f in TABLE_SCHEMA))


def test_users_who_come_back(spark):
    days = [
        ("a", "2024/01/07"), ("a", "2024/01/08"), ("a", "2024/01/08"),  # a Sunday, then the Monday after it
        ("b", "2024/01/01"), ("b", "2024/01/22"), ("c", "2024/01/03"),
        ("A", "2024/01/14"), (None, "2024/01/01"), ("d", None),
        ("c", "2023/12/31"), ("c", "2024/02/01"), ("c", "10000/01/01"),  # outside the report
    ]
    got = {tuple(r) for r in weekly_retention(table(spark, days, ["user_id", "date_partition"]), "2024/01/03", "2024/01/31").collect()}
    # The week begins before the report does; b's first day lies outside it.
    assert got == {(date(2024, 1, 1), 0, 2, 1.0), (date(2024, 1, 1), 1, 1, 0.5), (date(2024, 1, 8), 0, 1, 1.0), (date(2024, 1, 22), 0, 1, 1.0)}


def test_crawlers_are_fast_sleepless_or_never_cart(spark):
    event = lambda user, kind, hour, minute, second, batch="x": (user, kind, f"2024-01-01 {hour:02}:{minute:02}:{second:02}", batch)
    rows = [event("fast", "view", 3, 5, s) for s in range(5)] + [event("fast", "cart", 4, 0, 0)]
    rows += [event("slow", "View ", 3, 5, s) for s in range(4)] + [event("slow", "cart", 3, 6, 0)]
    rows += [event("slow", "view", 3, 5, s, "again") for s in range(4)]  # the same lines in a second file
    # Hours of one Korean day, which begins at 15:00 UTC.
    rows += [event("awake", "cart", h, 0, 0) for h in range(3, 7)] + [event("two_days", "cart", h, 0, 0) for h in range(13, 17)]
    rows += [event("looks", "view", h, m, 0) for h in (3, 4) for m in range(4)]
    rows += [(None, "view", "2024-01-01 00:00:00", "x"), ("junk", "view", "junk", "x")]
    published = table(spark, rows, ["user_id", "event_type", "event_time", "batch"])
    got = {r.user_id: r for r in find_crawlers(published, per_minute=5, hours_a_day=4, views_without_cart=8).collect()}
    assert {u: r.signs for u, r in got.items()} == {"fast": ["fast"], "awake": ["sleepless"], "looks": ["never_carts"]}
    assert (got["fast"].n_events, got["fast"].n_views, got["fast"].n_carts, got["fast"].most_in_minute, got["fast"].most_hours_in_day) == (6, 5, 1, 5, 2)
