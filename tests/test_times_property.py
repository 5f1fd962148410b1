"""Event-time conversion against a plain-Python computation on generated texts."""

import datetime as dt
import re
from zoneinfo import ZoneInfo

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from eventlake.operators.curate import convert_event_times

PATTERN = re.compile(r"(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})(\.\d{1,9})?( UTC|Z|[+-]\d{2}:\d{2})?")


def expected(text: str, zone: str):
    """Epoch seconds, local wall text and day key, computed with the standard library."""
    m = PATTERN.fullmatch(text)
    if not m:
        return None, None, None
    y, mo, d, h, mi, s = (int(g) for g in m.groups()[:6])
    suffix = m.group(8) or ""
    try:
        wall = dt.datetime(y, mo, d, h, mi, s)
    except ValueError:
        return None, None, None
    if suffix in ("", " UTC", "Z"):
        offset = dt.timedelta(0)
    else:
        hours, minutes = int(suffix[1:3]), int(suffix[4:6])
        if minutes > 59 or hours * 60 + minutes > 18 * 60:
            return None, None, None
        offset = dt.timedelta(hours=hours, minutes=minutes) * (-1 if suffix[0] == "-" else 1)
    instant = (wall - offset).replace(tzinfo=dt.timezone.utc)
    local = instant.astimezone(ZoneInfo(zone)).replace(tzinfo=None)
    day = f"{local.year:04d}/{local.month:02d}/{local.day:02d}"
    return int(instant.timestamp()), f"{local.year:04d}-{local:%m-%d %H:%M:%S}", day


def texts():
    moment = st.datetimes(min_value=dt.datetime(1970, 1, 2), max_value=dt.datetime(2037, 12, 30))
    fraction = st.one_of(st.just(""), st.integers(1, 9).map(lambda n: "." + "7" * n), st.just("."),
                         st.just(".1234567890"))
    zone = st.one_of(
        st.sampled_from(["", " UTC", "Z", " utc", "UTC", " Z"]),
        st.tuples(st.sampled_from("+-"), st.integers(0, 19), st.integers(0, 75)).map(
            lambda t: f"{t[0]}{t[1]:02d}:{t[2]:02d}"),
    )
    sep = st.sampled_from([" ", "T", "  ", "/"])
    built = st.tuples(moment, sep, fraction, zone).map(
        lambda t: t[0].strftime("%Y-%m-%d") + t[1] + t[0].strftime("%H:%M:%S") + t[2] + t[3])
    # Made-up dirty texts: impossible fields, stray spaces and arbitrary short strings.
    broken = st.one_of(
        st.tuples(st.integers(1900, 2100), st.integers(0, 19), st.integers(0, 39), st.integers(0, 29),
                  st.integers(0, 69), st.integers(0, 69)).map(
            lambda t: "%04d-%02d-%02d %02d:%02d:%02d" % t),
        built.map(lambda s: " " + s),
        built.map(lambda s: s + " "),
        st.text(max_size=24),
    )
    return st.lists(st.one_of(built, broken), min_size=40, max_size=120)


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck), phases=[Phase.generate])
@given(texts(), st.sampled_from(["Asia/Seoul", "America/New_York"]))
def test_matches_standard_library(spark, values, zone):
    df = spark.createDataFrame([(v,) for v in values], "event_time string")
    got = {
        r.event_time: (r.epoch_seconds, r.local_time, r.date_partition)
        for r in convert_event_times(df, zone=zone).collect()
    }
    # Years are drawn from 1900-2100, where the standard library and Spark share the zone data.
    for value in values:
        assert got[value] == expected(value, zone), value
