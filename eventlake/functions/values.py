"""Typing of raw CSV text: prices, empty fields and batch keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number written by the whole text: optional sign, digits with an
# optional fraction (or a bare fraction), optional exponent. Thousands
# separators, words and surrounding spaces are not numbers.
NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_price(text: Column | str) -> Column:
    """Double of a price text, or null when the text is not a decimal number."""
    t = _col(text)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def blank_to_null(text: Column | str) -> Column:
    """Source text with an empty string read as null, as an empty CSV field is."""
    return F.nullif(_col(text), F.lit(""))


def batch_key(file_name: Column | str) -> Column:
    """Batch key of a landing file: its name without one final '.csv'."""
    return F.regexp_replace(_col(file_name), r"\.csv\z", "")


def last_segment(path: Column | str) -> Column:
    """Last '/'-separated segment of a path."""
    return F.substring_index(_col(path), "/", -1)
