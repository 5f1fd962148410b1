"""Event-time conversion cases, identical under three session time zones."""

import pytest

from eventlake.operators.curate import convert_event_times

# (text, epoch seconds, Seoul wall time, day key); None where the text is not a time.
CASES = [
    ("2024-01-31 14:59:59", 1706713199, "2024-01-31 23:59:59", "2024/01/31"),  # last second of the day
    ("2024-01-31 15:00:00", 1706713200, "2024-02-01 00:00:00", "2024/02/01"),  # month rollover
    ("2023-12-31 15:00:00", 1704034800, "2024-01-01 00:00:00", "2024/01/01"),  # year rollover
    ("2024-02-28 15:00:00", 1709132400, "2024-02-29 00:00:00", "2024/02/29"),  # leap day
    ("2024-01-31 15:00:00 UTC", 1706713200, "2024-02-01 00:00:00", "2024/02/01"),  # zone suffix
    ("2024-02-01T00:00:00+09:00", 1706713200, "2024-02-01 00:00:00", "2024/02/01"),  # offset honoured
    ("2024-01-31T15:00:00Z", 1706713200, "2024-02-01 00:00:00", "2024/02/01"),  # ISO with Z
    ("2024-01-31 14:59:59.999", 1706713199, "2024-01-31 23:59:59", "2024/01/31"),  # fraction dropped
    ("2024-01-31 14:59:59.123456789", 1706713199, "2024-01-31 23:59:59", "2024/01/31"),  # nine digits
    ("1969-12-31 23:59:59.5", -1, "1970-01-01 08:59:59", "1970/01/01"),  # fraction dropped before 1970
    ("1988-07-01 14:30:00", 583770600, "1988-07-02 00:30:00", "1988/07/02"),  # Korean summer time
    ("2024-03-10 02:30:00", 1710037800, "2024-03-10 11:30:00", "2024/03/10"),  # hour missing in New York
    ("2040-01-01 00:00:00", 2208988800, "2040-01-01 09:00:00", "2040/01/01"),  # beyond 32-bit seconds
    ("2024-01-01 00:00:00-05:00", 1704085200, "2024-01-01 14:00:00", "2024/01/01"),  # negative offset
    ("9999-12-31 23:59:59", 253402300799, "10000-01-01 08:59:59", "10000/01/01"),  # sentinel past year 9999
    ("0999-06-01 12:00:00", -30628670400, "0999-06-01 20:27:52", "0999/06/01"),  # local mean time before 1908
    ("2024-02-30 00:00:00", None, None, None),  # impossible date
    ("2024-13-01 00:00:00", None, None, None),  # impossible month
    ("2024-01-01 24:00:00", None, None, None),  # impossible hour
    ("12:30:00", None, None, None),  # must not take today's date
    ("2024-01-05", None, None, None),  # a date alone
    (" 2024-01-05 10:00:00", None, None, None),  # leading space
    ("2024-01-05 10:00:00 ", None, None, None),  # trailing space
    ("2024/01/05 10:00:00", None, None, None),  # slashes
    ("1706713200", None, None, None),  # epoch digits
    ("2024-01-05 10:00:00.", None, None, None),  # dot without digits
    ("2024-01-05 10:00:00.1234567890", None, None, None),  # ten fraction digits
    ("junk", None, None, None),
    ("N/A", None, None, None),
    ("", None, None, None),
]


@pytest.mark.parametrize("zone", ["UTC", "Asia/Seoul", "America/New_York"])
def test_conversion_independent_of_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(c[0],) for c in CASES], "event_time string")
        got = {
            r.event_time: (r.epoch_seconds, r.local_time, r.date_partition)
            for r in convert_event_times(df).drop("local_date").collect()
        }
    finally:
        spark.conf.unset("spark.sql.session.timeZone")
    for text, epoch, wall, day in CASES:
        assert got[text] == (epoch, wall, day), text


def test_day_key_patterns(spark):
    df = spark.createDataFrame([("2024-01-16 00:30:00",)], "event_time string")
    rows = {}
    for fmt in ["yyyy/MM/dd", "yyyy-MM-dd", "dd.MM.yyyy", "yyyyMMdd", "day yyyy"]:
        rows[fmt] = convert_event_times(df, fmt=fmt).select("date_partition").first()[0]
    assert rows == {
        "yyyy/MM/dd": "2024/01/16",
        "yyyy-MM-dd": "2024-01-16",
        "dd.MM.yyyy": "16.01.2024",
        "yyyyMMdd": "20240116",
        "day yyyy": "day 2024",
    }


def test_other_zone(spark):
    df = spark.createDataFrame([("2024-01-16 03:00:00",)], "event_time string")
    row = convert_event_times(df, zone="America/New_York").select("local_time", "date_partition").first()
    assert tuple(row) == ("2024-01-15 22:00:00", "2024/01/15")


def test_null_text(spark):
    df = spark.createDataFrame([(None,)], "event_time string")
    row = convert_event_times(df).first()
    assert row.epoch_seconds is None and row.date_partition is None and row.local_date is None
