"""Boolean tests and derived keys on single rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two sensor states; the tests are exact and case-sensitive.
CONNECTED = "CONNECTED"
DISCONNECTED = "DISCONNECTED"

# Keys handed out in turn by the keyed counter jobs.
ROUND_ROBIN_KEYS = ("id-1", "id-2", "id-3")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_connected(state: Column | str = "type") -> Column:
    """True exactly when the state is CONNECTED; null or any other text is false."""
    return _col(state).eqNullSafe(CONNECTED)


def is_disconnected(state: Column | str = "type") -> Column:
    """True exactly when the state is DISCONNECTED; null or any other text is false."""
    return _col(state).eqNullSafe(DISCONNECTED)


def is_client_error(status: Column | str = "response") -> Column:
    """True for an HTTP status of 400 to 499; a null status is false."""
    return F.coalesce(_col(status).between(400, 499), F.lit(False))


def round_robin_key(value: Column | str = "value", keys: Sequence[str] = ROUND_ROBIN_KEYS) -> Column:
    """``keys[value mod len(keys)]`` with a never-negative modulo; null for a null value."""
    choices = F.array(*[F.lit(k) for k in keys])
    v = _col(value)
    return F.when(v.isNotNull(), F.element_at(choices, (F.pmod(v, F.lit(len(keys))) + 1).cast("int")))


def above_threshold(count: Column | str, threshold: int = 2) -> Column:
    """True when a count is strictly above the threshold."""
    return _col(count) > F.lit(threshold)
