"""Timestamp text in and out, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO local date-time: 'T' between date and time; seconds and a fraction of up to
# nine digits are optional.  The text carries no offset and means UTC, so the
# parser is handed an explicit '+00:00' and never consults the session zone
# (a zone-free cast would still pass through the session zone, and shift the
# hour that a daylight-saving change skips).
ISO_LOCAL_PATTERN = "yyyy-MM-dd'T'HH:mm[:ss[.SSSSSSSSS]]XXX"
# The parser alone would also take a lower-case 't' and a signed year.
ISO_LOCAL_SHAPE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?\z"

# Access-log time, e.g. 05/Mar/2024:10:11:12 +0000 (English month, numeric offset).
LOG_TIME_PATTERN = "dd/MMM/yyyy:HH:mm:ss Z"
LOG_TIME_SHAPE = r"^[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_local(text: Column | str) -> Column:
    """Instant of an ISO local date-time text read as UTC; null when unreadable."""
    t = _col(text)
    return F.when(t.rlike(ISO_LOCAL_SHAPE),
                  F.try_to_timestamp(F.concat(t, F.lit("+00:00")), F.lit(ISO_LOCAL_PATTERN)))


def parse_log_time(text: Column | str) -> Column:
    """Instant of an access-log time text after applying its offset; null when malformed."""
    t = _col(text)
    return F.when(t.rlike(LOG_TIME_SHAPE), F.try_to_timestamp(t, F.lit(LOG_TIME_PATTERN)))


_DAY_US = 86_400_000_000


def utc_wall_time(ts: Column | str) -> Column:
    """The UTC wall-clock reading of an instant, as a zone-free timestamp.

    Built from the day number and the time of day of the epoch microseconds,
    so no step passes through the session zone.
    """
    micros = F.unix_micros(_col(ts))
    day = F.floor(micros / F.lit(_DAY_US))
    date = F.date_add(F.lit("1970-01-01").cast("date"), day.cast("int"))
    in_day = micros - day * F.lit(_DAY_US)
    hour = F.floor(in_day / F.lit(3_600_000_000)).cast("int")
    minute = F.floor(F.pmod(in_day, F.lit(3_600_000_000)) / F.lit(60_000_000)).cast("int")
    second = (F.pmod(in_day, F.lit(60_000_000)) / F.lit(1_000_000)).cast("decimal(8,6)")
    return F.make_timestamp_ntz(F.year(date), F.month(date), F.dayofmonth(date), hour, minute, second)


# English month abbreviations, January to December, as access-log time writes them.
MONTH_ABBREVIATIONS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")


def _pad(value: Column, width: int = 2) -> Column:
    return F.lpad(value.cast("string"), width, "0")


def log_time_text(ts: Column | str) -> Column:
    """An instant written as access-log time in UTC, the fraction dropped.

    Assembled from the fields of the UTC wall-clock reading; formatting
    functions would pass through the session zone.
    """
    wall = utc_wall_time(ts)
    month = F.element_at(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), F.month(wall))
    return F.concat(_pad(F.dayofmonth(wall)), F.lit("/"), month, F.lit("/"), _pad(F.year(wall), 4), F.lit(":"),
                    _pad(F.hour(wall)), F.lit(":"), _pad(F.minute(wall)), F.lit(":"), _pad(F.second(wall)),
                    F.lit(" +0000"))


def local_time_of_day(ts: Column | str, zone: str) -> Column:
    """Wall-clock time of day of an instant in ``zone``: HH:mm:ss, or HH:mm when the
    seconds and fraction are zero; a fraction is appended in groups of three digits."""
    local = F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall_time(ts))
    micros = F.pmod(F.unix_micros(_col(ts)), F.lit(1_000_000))
    minutes = F.concat(_pad(F.hour(local)), F.lit(":"), _pad(F.minute(local)))
    seconds = F.concat(minutes, F.lit(":"), _pad(F.second(local)))
    fraction = F.when(F.pmod(micros, F.lit(1000)) == 0, _pad(micros / 1000, 3)).otherwise(_pad(micros, 6))
    whole = F.when(F.second(local) == 0, minutes).otherwise(seconds)
    return F.when(micros == 0, whole).otherwise(F.concat(seconds, F.lit("."), fraction))


def time_bucket(ts: Column | str, seconds: int) -> Column:
    """Epoch-aligned bucket number of an instant for buckets of ``seconds``."""
    return F.floor(F.unix_micros(_col(ts)) / F.lit(int(seconds) * 1_000_000)).cast("long")
