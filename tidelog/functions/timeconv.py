"""Time arithmetic that does not depend on the session time zone.

Event times are epoch seconds; broker times are instants. Days, hours and
months are computed in UTC by integer arithmetic so that results are the same
whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from . import jsonvalues as J

SECONDS_PER_DAY = 86_400
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000

# ISO-8601 date-time text ending in an explicit zone: Z or a numeric offset.
ISO_WITH_ZONE = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|z|[+-]\d{2}(:?\d{2})?)$"


def _in_calendar(seconds: Column) -> Column:
    """Epoch seconds within the years 1 to 9999, else null."""
    return F.when(seconds.between(-62_135_596_800, 253_402_300_799), seconds)


def epoch_day(seconds: Column) -> Column:
    """UTC date of epoch seconds; null outside the years 1 to 9999."""
    return F.date_from_unix_date(F.floor(_in_calendar(seconds) / SECONDS_PER_DAY).cast("int"))


def epoch_timestamp(seconds: Column) -> Column:
    """Instant of epoch seconds; null outside the years 1 to 9999."""
    return F.timestamp_seconds(_in_calendar(seconds))


def utc_day(ts: Column) -> Column:
    """UTC date of a timestamp instant."""
    us = F.unix_micros(ts)
    return F.date_from_unix_date(((us - F.pmod(us, F.lit(MICROS_PER_DAY))) / MICROS_PER_DAY).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """Instant truncated to the start of its UTC hour."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(MICROS_PER_HOUR)))


def utc_hour_of_day(seconds: Column) -> Column:
    return (F.pmod(seconds, F.lit(SECONDS_PER_DAY)) / 3600).cast("int")


def month_start(day: Column) -> Column:
    return F.trunc(day, "MM")


def wall_time_ms(wall_time: Column) -> Column:
    """Epoch milliseconds of ``wallTime.$date``: a JSON number, ``{"$numberLong": text}``
    or ISO-8601 text with a zone; null otherwise."""
    d = J.member(wall_time, '$["$date"]')
    s = F.schema_of_variant(d)
    text = F.try_variant_get(d, "$", "string")
    long_text = J.as_string(J.member(d, '$["$numberLong"]'))
    return (
        F.when(s.isin(*J.INTEGER_TYPES), F.try_variant_get(d, "$", "bigint"))
        .when(s.isin(*J.FLOAT_TYPES) | s.startswith("DECIMAL"), F.floor(F.try_variant_get(d, "$", "double")).cast("bigint"))
        .when((s == "STRING") & text.rlike(ISO_WITH_ZONE), F.unix_millis(F.try_to_timestamp(text)))
        .when(s.startswith("OBJECT") & long_text.rlike(J.INTEGER_TEXT), long_text.try_cast("bigint"))
    )
