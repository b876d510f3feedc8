"""UTC date and time expressions. All are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
FIVE_MINUTES = 300
HOUR = 3600
DAY = 86400
WEEK = 7 * DAY

_DATETIME_PATTERN = r"^\d{4}-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_YEAR_1, _YEAR_10000 = -62135596800, 253402300800


def floor_to(value: Column | str, step: int) -> Column:
    """Round ``value`` down to the nearest multiple of ``step``."""
    value = F.col(value) if isinstance(value, str) else value
    return value - F.pmod(value, F.lit(step))


def seconds_to_timestamp(column_name: str) -> Column:
    """Convert an epoch-seconds column to a timestamp, keeping the column name."""
    return F.timestamp_seconds(column_name).alias(column_name)


def event_time() -> Column:
    """Convert a tick's epoch ``timestamp`` to event time; null if out of range, to avoid overflow."""
    seconds = F.col("timestamp")
    return F.when(
        seconds.between(_YEAR_1, _YEAR_10000 - 1), F.timestamp_seconds(seconds)
    )


def utc_date(seconds: Column | str = "timestamp") -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date((floor_to(seconds, DAY) / DAY).cast("int"))


def ingest_timestamp_ntz() -> Column:
    """Parse ``ingest_time`` as ``timestamp_ntz``; null unless a valid ``yyyy-MM-dd HH:mm:ss``."""
    ingest_time = F.col("ingest_time")
    return F.when(
        ingest_time.rlike(_DATETIME_PATTERN), ingest_time.try_cast("timestamp_ntz")
    )


def ingest_date() -> Column:
    """Parse ``ingest_time`` as a date; null unless a valid ``yyyy-MM-dd HH:mm:ss``."""
    ingest_time = F.col("ingest_time")
    return F.when(ingest_time.rlike(_DATETIME_PATTERN), ingest_time.try_cast("date"))


def ntz_to_epoch_seconds(timestamp_ntz: Column) -> Column:
    """Convert a ``timestamp_ntz`` to epoch seconds, interpreting it as UTC."""
    return (timestamp_ntz - F.expr(_EPOCH)).cast("bigint")


def format_utc_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC, truncating fractional seconds."""
    return F.timestamp_add("SECOND", F.unix_seconds(timestamp), F.expr(_EPOCH)).cast(
        "string"
    )


def format_date(column_name: str = "date") -> Column:
    """Format a date column as ``yyyy-MM-dd``, keeping the column name."""
    return F.col(column_name).cast("string").alias(column_name)
