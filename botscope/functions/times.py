"""Time parsing and the per-hour arithmetic of account features.

All parsers return NULL for text they cannot read, so a bad time drops its row
at the age filter instead of failing the job (ANSI mode stays on).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Service time layouts, read after the leading weekday: Spark's parser rejects the
# day-of-week field, so its shape is tested apart.
WEEKDAY = r"^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) "
API_TIME_FORMAT = "MMM d HH:mm:ss Z yyyy"  # 'Mon Jan 02 03:04:05 +0000 2023'
ZONELESS_TIME_FORMAT = "MMM d HH:mm:ss yyyy"  # 'Mon Jan 02 03:04:05 2023', read in UTC
CSV_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"  # '2023-01-02 03:04:05', read in UTC

# A date first, and no letters but the time mark and the zone mark.
ISO_SHAPE = r"^\s*\d{4}-[^A-Za-z]*(T[^A-Za-z]*)?Z?\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _after_weekday(c: Column | str, layout: str) -> Column:
    text = F.trim(_col(c))
    return F.when(text.rlike(WEEKDAY), F.try_to_timestamp(F.regexp_replace(text, WEEKDAY, ""), F.lit(layout)))


def parse_iso_time(c: Column | str) -> Column:
    """ISO-8601 text (any offset) or 'yyyy-MM-dd HH:mm:ss' read in the session zone.

    Text without a date, or with a zone name, is NULL.
    """
    return F.when(_col(c).rlike(ISO_SHAPE), F.try_to_timestamp(_col(c)))


def parse_api_time(c: Column | str) -> Column:
    """'EEE MMM dd HH:mm:ss Z yyyy' text such as 'Mon Jan 02 03:04:05 +0000 2023'."""
    return _after_weekday(c, API_TIME_FORMAT)


def parse_zoneless_time(c: Column | str) -> Column:
    """'EEE MMM dd HH:mm:ss yyyy' text with no zone, read in the session zone (UTC)."""
    return _after_weekday(c, ZONELESS_TIME_FORMAT)


def parse_csv_time(c: Column | str) -> Column:
    """'yyyy-MM-dd HH:mm:ss' text, read in the session zone (UTC)."""
    return F.try_to_timestamp(F.trim(_col(c)), F.lit(CSV_TIME_FORMAT))


def age_hours(end: Column | str, start: Column | str) -> Column:
    """Signed whole seconds from ``start`` to ``end`` over 3600, rounded to float32.

    The rounding to float32 happens before any rate is divided, so rates carry
    float32's error (5 statuses in 6 minutes is 49.999999254941955 per hour).
    """
    seconds = F.unix_seconds(_col(end)) - F.unix_seconds(_col(start))
    return (seconds / F.lit(3600)).cast("float")


def growth_rate(count: Column | str, age: Column | str) -> Column:
    """Count per hour of age as a double; NULL when the age is 0."""
    return F.try_divide(_col(count).cast("double"), _col(age).cast("double"))


def follower_ratio(followers: Column | str, friends: Column | str) -> Column:
    """Followers over the larger of friends and 1; a NULL friend count divides by 1."""
    return _col(followers).cast("double") / F.greatest(_col(friends), F.lit(1)).cast("double")
