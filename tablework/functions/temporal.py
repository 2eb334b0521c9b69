"""Time arithmetic in UTC that does not depend on the session time zone.

Instants (``TimestampType``) are turned into microseconds since the epoch with
``unix_micros``, and days are counted with exact integer floor division, so the
results are the same whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000

# Partition grains and the partition id pattern each one uses.
GRAIN_PATTERNS = {"HOUR": "yyyyMMddHH", "DAY": "yyyyMMdd", "MONTH": "yyyyMM", "YEAR": "yyyy"}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_micros(ts) -> Column:
    """Microseconds since 1970-01-01 UTC of an instant."""
    return F.unix_micros(_col(ts))


def _floor_div(m: Column, unit: int) -> Column:
    """Exact integer floor division (SQL ``div`` truncates, so remove the remainder first)."""
    return F.call_function("div", m - F.pmod(m, F.lit(unit)), F.lit(unit))


def utc_day_number(ts) -> Column:
    """Days since 1970-01-01 of the UTC calendar day holding ``ts``."""
    m = epoch_micros(ts)
    return _floor_div(m, MICROS_PER_DAY).cast("int")


def utc_date(ts) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(utc_day_number(ts))


def utc_day_start(ts) -> Column:
    """The instant ``ts`` truncated to its UTC day."""
    return F.timestamp_micros(utc_day_number(ts).cast("bigint") * F.lit(MICROS_PER_DAY))


def grain_start(ts, grain: str = "DAY") -> Column:
    """The instant at which the UTC hour, day, month or year holding ``ts`` starts."""
    if grain.upper() == "HOUR":
        return F.timestamp_micros(epoch_micros(ts) - F.pmod(epoch_micros(ts), F.lit(MICROS_PER_HOUR)))
    first = F.trunc(utc_date(ts), grain) if grain.upper() in ("MONTH", "YEAR") else utc_date(ts)
    return F.timestamp_micros(F.unix_date(first).cast("bigint") * F.lit(MICROS_PER_DAY))


def utc_midnight(day) -> "dt.datetime":
    """The instant a UTC calendar day starts, as a literal for pushed-down comparisons."""
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def micros_of_day(ts) -> Column:
    """Microseconds since UTC midnight, 0 to 86,399,999,999, also before 1970."""
    return F.pmod(epoch_micros(ts), F.lit(MICROS_PER_DAY))


def micros_text(micros) -> Column:
    """Format microseconds since midnight as ``HH:mm:ss.SSSSSS``."""
    m = _col(micros).cast("bigint")
    return F.format_string(
        "%02d:%02d:%02d.%06d",
        (m / F.lit(MICROS_PER_HOUR)).cast("bigint"),
        F.pmod((m / F.lit(60_000_000)).cast("bigint"), F.lit(60)),
        F.pmod((m / F.lit(1_000_000)).cast("bigint"), F.lit(60)),
        F.pmod(m, F.lit(1_000_000)),
    )


def utc_iso_text(ts) -> Column:
    """An instant as UTC ``yyyy-MM-ddTHH:mm:ss.SSSSSS`` text."""
    return F.when(
        _col(ts).isNotNull(),
        F.concat(F.date_format(utc_date(ts), "yyyy-MM-dd"), F.lit("T"), micros_text(micros_of_day(ts))),
    )


def partition_id(ts, grain: str = "DAY") -> Column:
    """Partition id of an instant at a grain: ``yyyyMMddHH``, ``yyyyMMdd``, ``yyyyMM`` or ``yyyy``.

    A NULL time gives a NULL id.
    """
    grain = grain.upper()
    if grain not in GRAIN_PATTERNS:
        raise ValueError(f"unknown partition grain {grain!r}; use one of {sorted(GRAIN_PATTERNS)}")
    day = utc_date(ts)
    if grain == "HOUR":
        hour = (micros_of_day(ts) / F.lit(MICROS_PER_HOUR)).cast("int")
        return F.concat(F.date_format(day, "yyyyMMdd"), F.lpad(hour.cast("string"), 2, "0"))
    return F.date_format(day, GRAIN_PATTERNS[grain])


def date_partition_id(d, grain: str = "DAY") -> Column:
    """Partition id of a DATE column (HOUR is not meaningful for dates)."""
    grain = grain.upper()
    if grain == "HOUR":
        raise ValueError("a DATE column cannot be partitioned by HOUR")
    return F.date_format(_col(d), GRAIN_PATTERNS[grain])


def parse_local_datetime(text) -> Column:
    """Zone-less ISO date-time text to ``TIMESTAMP_NTZ``; NULL when unparseable.

    Accepts ``yyyy-MM-ddTHH:mm`` with optional seconds and fraction, years 0001
    to 9999 on the proleptic Gregorian calendar.
    """
    return F.when(
        _col(text).rlike(r"^(?!0000)\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?\z"),
        _col(text).try_cast("timestamp_ntz"),
    )


def local_datetime_text(ntz) -> Column:
    """``TIMESTAMP_NTZ`` as ``yyyy-MM-ddTHH:mm:ss.SSSSSS`` text."""
    return F.date_format(_col(ntz), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
