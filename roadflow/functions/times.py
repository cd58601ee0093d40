"""Time helpers. All times are wall-clock ``timestamp_ntz`` values.

Parsing goes through ``to_timestamp_ntz`` so results never depend on the
session time zone (a daylight-saving gap would otherwise shift a minute).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_FORMAT = "yyyy-MM-dd HH:mm"
CLOSING_FORMAT = "dd/MM/yyyyHH:mm"
DAY_FORMAT = "d/M/yyyy"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_ntz(c: Column | str, fmt: str) -> Column:
    """Parse text with ``fmt`` into ``timestamp_ntz``; null when it does not parse."""
    col = _c(c)
    return F.when(F.try_to_timestamp(col, F.lit(fmt)).isNotNull(),
                  F.to_timestamp_ntz(col, F.lit(fmt)))


def parse_minute(c: Column | str) -> Column:
    """Parse a feed minute ``yyyy-MM-dd HH:mm``."""
    return parse_ntz(c, MINUTE_FORMAT)


def parse_closing(c: Column | str) -> Column:
    """Parse a closing time after removing spaces, as ``dd/MM/yyyyHH:mm``."""
    return parse_ntz(F.translate(_c(c), " \n", ""), CLOSING_FORMAT)


def minute_stamp(c: Column | str) -> Column:
    """A wall-clock time as the feed's minute text ``yyyy-MM-dd HH:mm``, whatever the session zone is."""
    return F.substring(_c(c).cast("string"), 1, 16)


def day_key(c: Column | str) -> Column:
    """Date part of a feed minute text (its first space-separated token)."""
    return F.get(F.split(_c(c), " "), 0)


def parse_day(c: Column | str) -> Column:
    """Day-first date: first token parsed as ``d/M/yyyy``; impossible dates are null."""
    return F.try_to_date(F.get(F.split(_c(c), " "), 0), DAY_FORMAT)


_EPOCH = "1970-01-01 00:00:00"


def epoch_micros(c: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00 to a wall-clock time, as a bigint.

    Built from the date and the clock fields, which carry no zone, so a wall
    time that a daylight-saving change skips in the session zone still counts
    as written (``timestamp_diff`` would move it by the gap).
    """
    col = _c(c)
    days = F.datediff(F.to_date(col), F.lit("1970-01-01").cast("date")).cast("long")
    clock = (F.hour(col) * 3600 + F.minute(col) * 60 + F.second(col)).cast("long") * 1_000_000
    # zone offsets are whole seconds, so the fraction of a second survives any zone
    fraction = F.pmod(F.unix_micros(col.cast("timestamp")), F.lit(1_000_000))
    return days * F.lit(86_400_000_000) + clock + fraction


def from_epoch_micros(m: Column) -> Column:
    """Inverse of :func:`epoch_micros`."""
    return F.timestamp_add("MICROSECOND", m, F.lit(_EPOCH).cast("timestamp_ntz"))


def file_time(zone: str = "UTC") -> Column:
    """When a file was last changed, as wall-clock time in ``zone`` whatever the session zone is."""
    utc = from_epoch_micros(F.unix_micros(F.col("_metadata.file_modification_time")))
    return utc if zone == "UTC" else F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in microseconds (bigint)."""
    return epoch_micros(end) - epoch_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in seconds as a double, exact to the microsecond."""
    return micros_between(start, end) / F.lit(1_000_000.0)


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in minutes as a double."""
    return micros_between(start, end) / F.lit(60_000_000.0)


def whole_minutes_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in whole minutes, truncated toward zero (bigint)."""
    m = micros_between(start, end)
    return F.when(m >= 0, F.floor(m / F.lit(60_000_000))).otherwise(F.ceil(m / F.lit(60_000_000))).cast("long")


def floor_to_seconds(c: Column | str, seconds: int) -> Column:
    """Cut a ``timestamp_ntz`` down to a multiple of ``seconds`` since the epoch."""
    micros = epoch_micros(c)
    step = seconds * 1_000_000
    return from_epoch_micros(micros - F.pmod(micros, F.lit(step)))


def weekday_iso(c: Column | str) -> Column:
    """1 for Monday to 7 for Sunday."""
    return F.weekday(_c(c)) + F.lit(1)


def wall_to_instant(c: Column | str) -> Column:
    """Read a wall-clock ``timestamp_ntz`` as the UTC instant with the same digits.

    Event-time operators (watermarks, windows) need instants; going through
    epoch microseconds keeps the mapping independent of the session time zone
    and keeps windows aligned to the wall-clock hour.
    """
    return F.timestamp_micros(epoch_micros(c))


def instant_to_wall(c: Column | str) -> Column:
    """Inverse of :func:`wall_to_instant`."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(_c(c)), epoch)
