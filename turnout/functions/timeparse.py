"""Event start times and activity dates as epoch seconds."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The one accepted full form of an event start time: local time with a numeric offset.
START_TIME_FORM = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}[+-][0-9]{4}$"


def event_day(start_time: Column) -> Column:
    """The calendar date written in the first ten characters, as epoch seconds of UTC midnight.

    The offset is ignored on purpose: the day is the one printed in local time.
    Null when the text is null, shorter than ten characters or not a real date.
    """
    d = F.try_to_date(F.substring(start_time, 1, 10), "yyyy-MM-dd")
    return F.when(F.length(start_time) >= 10, F.unix_date(d).cast("bigint") * 86400)


def start_instant(start_time: Column) -> Column:
    """Epoch seconds of the whole value with its offset applied; null unless the exact form."""
    ts = F.try_to_timestamp(start_time, F.lit("yyyy-MM-dd'T'HH:mm:ssZ"))
    return F.when(start_time.rlike(START_TIME_FORM), F.unix_seconds(ts))


def week_start(epoch_seconds: Column) -> Column:
    """Epoch seconds of the UTC Monday 00:00 on or before the given instant."""
    day = F.floor(epoch_seconds / 86400)
    # 1970-01-01 was a Thursday, three days after a Monday.
    return ((day - F.pmod(day + 3, F.lit(7))) * 86400).cast("bigint")
