"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_MINUTE = 60_000
MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000
US_PER_MS = 1000
MAX_MS = (2**63 - 1) // US_PER_MS  # the last millisecond that a timestamp can hold; times beyond it count as null


def held_ms(ms: Column) -> Column:
    """Epoch milliseconds, null where no timestamp can hold them."""
    return F.when(ms.between(-MAX_MS + MS_PER_DAY, MAX_MS - MS_PER_DAY), ms)


def utc_day_of_ms(ms: Column) -> Column:
    """UTC calendar date of an epoch-millisecond value."""
    return F.date_from_unix_date(F.floor(held_ms(ms) / F.lit(MS_PER_DAY)).cast("int"))


def epoch_ms(ts: Column) -> Column:
    """Whole epoch milliseconds of a timestamp, rounded down."""
    return F.floor(F.unix_micros(ts) / F.lit(US_PER_MS)).cast("long")


def utc_day_of_ts(ts: Column) -> Column:
    return utc_day_of_ms(epoch_ms(ts))


def floor_ms(ms: Column, unit_ms: int) -> Column:
    """Epoch ms rounded down to a multiple of unit_ms (a UTC-aligned bucket)."""
    return held_ms(ms) - F.pmod(ms, F.lit(unit_ms))


def ts_of_ms(ms: Column) -> Column:
    return F.timestamp_millis(held_ms(ms))


def trunc_ts_of_ms(ms: Column, unit_ms: int) -> Column:
    """Timestamp of the UTC-aligned bucket (minute, hour, ...) holding an epoch-ms value."""
    return F.timestamp_millis(floor_ms(ms, unit_ms))


def trunc_ts(ts: Column, unit_ms: int) -> Column:
    return trunc_ts_of_ms(epoch_ms(ts), unit_ms)


def ms_between(later: Column, earlier: Column) -> Column:
    """Whole milliseconds from earlier to later, rounded down."""
    return F.floor((F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(US_PER_MS)).cast("long")


def local_hour_of_ms(ms: Column, zone: Column) -> Column:
    """Hour of day (0-23) of an instant in an IANA zone, daylight saving included."""
    local = F.from_utc_timestamp(ts_of_ms(ms), zone)
    return F.pmod(F.floor(F.unix_micros(local) / F.lit(US_PER_MS * MS_PER_HOUR)), F.lit(24)).cast("int")
