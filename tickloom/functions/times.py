"""UTC time arithmetic on epoch microseconds, independent of the session time zone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import ColumnOrName
from tickloom.functions.numbers import floor_div

# Durations in seconds.
MINUTE = 60
HOUR = 3600
DAY = 86400
MICROS_PER_SECOND = 1_000_000

# The RFC 3339 date-time format. A plain cast would also accept "2025" or a date without a time.
_RFC_3339_PATTERN = r"\A\d{4}-\d\d-\d\d[Tt]\d\d:\d\d:\d\d(?:\.\d++)?(?:[Zz]|[+-](?:[01]\d|2[0-3]):[0-5]\d)\z"


def timestamp_literal(micros: int | None) -> Column:
    """Build a timestamp literal from epoch microseconds, the representation used in Python code."""
    return F.timestamp_micros(F.lit(micros).cast("bigint"))


def compute_time_range(df: DataFrame, time: ColumnOrName) -> tuple[Column, Column]:
    """Return the min and max `time` as literals to enable data skipping. Triggers a Spark job."""
    earliest, latest = df.agg(
        F.unix_micros(F.min(time)), F.unix_micros(F.max(time))
    ).first()
    return timestamp_literal(earliest), timestamp_literal(latest)


def period_number(time: ColumnOrName, seconds: int) -> Column:
    """Return the index of the `seconds`-long period containing `time`, counted from the epoch."""
    return floor_div(F.unix_micros(time), seconds * MICROS_PER_SECOND)


def period_start(period_index: Column, seconds: int) -> Column:
    """Return the start timestamp of a period; the inverse of `period_number`."""
    return F.timestamp_seconds(period_index * seconds)


def floor_time(time: ColumnOrName, seconds: int | Column) -> Column:
    """Round `time` down to the start of its `seconds`-long period."""
    micros = F.unix_micros(time)
    return F.timestamp_micros(micros - F.pmod(micros, _seconds_to_micros(seconds)))


def add_seconds(time: ColumnOrName, seconds: int | Column) -> Column:
    """Add whole seconds to `time`, unaffected by daylight saving time."""
    return F.timestamp_micros(F.unix_micros(time) + _seconds_to_micros(seconds))


def utc_date(time: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_number(time, DAY).cast("int"))


def utc_month(time: ColumnOrName) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_date(time), "month")


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return `end - start` in whole microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return `end - start` in seconds, with microsecond precision."""
    return micros_between(start, end) / MICROS_PER_SECOND


def parse_instant(text: Column) -> Column:
    """Parse an RFC 3339 date-time, truncated to microseconds, or return null if invalid."""
    # Spark's cast only supports offsets up to 18 hours, whereas the standard allows up to 23:59.
    wall_clock = F.concat(F.left(F.upper(text), F.length(text) - 6), F.lit("Z"))
    offset = F.right(text, F.lit(6)).try_cast("interval hour to minute")
    return F.when(
        text.rlike(_RFC_3339_PATTERN),
        F.coalesce(
            F.upper(text).try_cast("timestamp"),
            wall_clock.try_cast("timestamp") - offset,
        ),
    )


def iso_text(time: ColumnOrName) -> Column:
    """Format as ISO 8601 (2025-01-31T09:00:00+00:00), adding six fractional digits if nonzero."""
    micros = F.unix_micros(time)
    fraction = F.pmod(micros, F.lit(MICROS_PER_SECOND))
    # Use a plain cast because `date_format` would apply the session time zone.
    truncated = F.timestamp_add(
        "MICROSECOND", micros - fraction, F.expr("timestamp_ntz '1970-01-01'")
    )
    fraction_suffix = F.concat(F.lit("."), F.lpad(fraction.cast("string"), 6, "0"))
    return F.concat(
        F.replace(truncated.cast("string"), F.lit(" "), F.lit("T")),
        F.when(fraction > 0, fraction_suffix).otherwise(""),
        F.lit("+00:00"),
    )


def _seconds_to_micros(seconds: int | Column) -> Column:
    if isinstance(seconds, int):
        return F.lit(seconds * MICROS_PER_SECOND)
    return seconds.cast("bigint") * MICROS_PER_SECOND
