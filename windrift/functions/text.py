"""The text forms the jobs print.  A null key is written as ``null``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _text(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.cast("string"), F.lit("null"))


def tuple_text(key: Column | str, value: Column | str) -> Column:
    """A pair as a tuple prints: ``(<key>,<value>)``."""
    return F.concat(F.lit("("), _text(key), F.lit(","), _text(value), F.lit(")"))


def record_text(key: Column | str, value: Column | str) -> Column:
    """A keyed value as a record prints: ``<key> : <value>``."""
    return F.concat(_text(key), F.lit(" : "), _text(value))


def transition_message(device: Column | str, count: Column | str) -> Column:
    """The transition report line of a device window."""
    return F.concat(F.lit("Device ID = "), _text(device), F.lit(" Total pattern count = "), _text(count))


def pattern_message(device: Column | str) -> Column:
    """The alert line of a pattern match."""
    return F.concat(F.lit("Pattern found for "), _text(device))
