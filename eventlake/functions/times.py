"""Event-time parsing and time-zone conversion as JVM-side Column expressions.

Every function here gives the same result under any session time zone: the
instant is parsed from text that carries an explicit offset, and local wall
times are computed as TIMESTAMP_NTZ values with ``convert_timezone``, which
applies the target zone's historical rules (for Seoul, +10 h during the
1987-1988 summer time, else +9 h).
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventlake.schema import DEFAULT_DAY_FORMAT, DEFAULT_ZONE

# yyyy-MM-dd, a space or 'T', HH:mm:ss, an optional fraction of 1-9 digits,
# then optionally ' UTC', 'Z' or an offset +HH:MM / -HH:MM. Nothing else may
# surround it: leading or trailing spaces make the text "not a time".
EVENT_TIME_PATTERN = r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2})(?:\.\d{1,9})?( UTC|Z|[+-]\d{2}:\d{2})?\z"

# Midnight of 1970-01-01 as a zoneless timestamp; adding epoch seconds to it
# gives the UTC wall time of an instant without consulting the session zone.
def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_instant(text: Column | str) -> Column:
    """TIMESTAMP of an event-time text, or null when the text is not a time.

    One regular expression validates the whole text; Spark's string-to-timestamp
    cast then reads it, with 'Z' appended when it names no zone. The cast
    accepts ' UTC', 'Z' and offsets, rejects impossible dates and clock times
    (2024-02-30, 24:00:00), and keeps at most microseconds of a fraction, so
    whole seconds taken from it drop the fraction without rounding.
    """
    t = _col(text)
    has_zone = t.endswith("Z") | t.endswith(" UTC") | F.substring(t, -6, 1).isin("+", "-")
    with_zone = F.when(has_zone, t).otherwise(F.concat(t, F.lit("Z")))
    return F.when(t.rlike(EVENT_TIME_PATTERN), with_zone.try_cast("timestamp"))


def epoch_seconds(text: Column | str) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 UTC of an event-time text (bigint)."""
    return F.unix_seconds(event_instant(text))


def utc_wall_time(epoch: Column | str) -> Column:
    """UTC wall time of epoch seconds as TIMESTAMP_NTZ."""
    return F.timestamp_add("SECOND", _col(epoch), _epoch_ntz())


def local_seconds(epoch: Column | str, zone: str = DEFAULT_ZONE) -> Column:
    """Seconds since 1970-01-01 00:00:00 of the instant's wall time in ``zone`` (bigint).

    ``from_utc_timestamp`` applies the zone's offset at that instant, so the
    zone's historical rules hold; everything else is integer arithmetic.
    """
    return F.unix_seconds(stored_local_timestamp(epoch, zone))


def local_wall_time(epoch: Column | str, zone: str = DEFAULT_ZONE) -> Column:
    """Wall time of epoch seconds in ``zone`` as TIMESTAMP_NTZ, by the zone's historical rules."""
    return F.timestamp_add("SECOND", local_seconds(epoch, zone), _epoch_ntz())


def day_of_seconds(seconds: Column | str) -> Column:
    """Calendar date of a wall time given as seconds since 1970-01-01 00:00:00."""
    return F.date_from_unix_date(F.floor(_col(seconds) / F.lit(86400)).cast("int"))


def _unsigned(text: Column) -> Column:
    """Spark writes years past 9999 with a leading '+'; drop it so such years read like any other."""
    return F.when(F.substring(text, 1, 1) == F.lit("+"), F.substring(text, 2, 1 << 30)).otherwise(text)


def wall_time_text(wall: Column | str) -> Column:
    """'yyyy-MM-dd HH:mm:ss' text of a whole-second TIMESTAMP_NTZ (five-digit years past 9999)."""
    return _unsigned(_col(wall).cast("string"))


def local_date(wall: Column | str) -> Column:
    """Calendar date of a local wall time."""
    return _col(wall).cast("date")


def day_key(wall_text: Column | str, fmt: str = DEFAULT_DAY_FORMAT) -> Column:
    """Render the day of a 'yyyy-MM-dd...' text by ``fmt``: yyyy, MM and dd are the
    padded year, month and day; every other character is literal. Null gives null.

    The text is a local wall time (``wall_time_text``) or a date cast to text,
    so no time zone is consulted while rendering.
    """
    w = _unsigned(_col(wall_text))
    year = F.substring_index(w, "-", 1)
    after_year = F.length(year) + F.lit(2)
    fields = {
        "yyyy": year,
        "MM": F.substring(w, after_year, F.lit(2)),
        "dd": F.substring(w, after_year + F.lit(3), F.lit(2)),
    }
    parts: list[Column] = []
    literal = ""
    i = 0
    while i < len(fmt):
        token = next((k for k in ("yyyy", "MM", "dd") if fmt.startswith(k, i)), None)
        if token is None:
            literal += fmt[i]
            i += 1
            continue
        if literal:
            parts.append(F.lit(literal))
            literal = ""
        parts.append(fields[token])
        i += len(token)
    if literal:
        parts.append(F.lit(literal))
    rendered = F.concat(*parts) if parts else F.lit("")
    return F.when(w.isNotNull(), rendered)


def fits_day_format(key: Column | str, fmt: str = DEFAULT_DAY_FORMAT) -> Column:
    """Whether a day key can come from ``day_key`` with this pattern."""
    fields = {"yyyy": r"\d{4,}", "MM": r"\d{2}", "dd": r"\d{2}"}
    pattern = "".join(fields.get(part, re.escape(part)) for part in re.split("(yyyy|MM|dd)", fmt))
    return _col(key).rlike(rf"^{pattern}\z")


def stored_local_timestamp(epoch: Column | str, zone: str = DEFAULT_ZONE) -> Column:
    """TIMESTAMP stored in the published table's ``timestamp_kst`` column.

    As in classic Hive tables, the value is the UTC instant shifted by the
    zone's offset, so a reader in a UTC session sees the local wall time.
    """
    return F.from_utc_timestamp(F.timestamp_seconds(_col(epoch)), zone)


def stored_timestamp_text(ts: Column | str) -> Column:
    """'yyyy-MM-dd HH:mm:ss' wall-time text of a stored ``timestamp_kst``, independent of the session zone."""
    return wall_time_text(utc_wall_time(F.unix_seconds(_col(ts))))


def utc_now() -> Column:
    """Current time as UTC wall time (TIMESTAMP_NTZ)."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(F.current_timestamp()), _epoch_ntz())
