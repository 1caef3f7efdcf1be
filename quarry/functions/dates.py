"""UTC calendar columns that don't depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_SECONDS = 86_400


def utc_date(epoch_seconds: Column | str) -> Column:
    """The UTC date of a time in epoch seconds."""
    seconds = F.col(epoch_seconds) if isinstance(epoch_seconds, str) else epoch_seconds
    return F.date_from_unix_date(F.floor(seconds / DAY_SECONDS).cast("int"))


def utc_midnight(date: Column | str) -> Column:
    """The instant at which a date begins in UTC."""
    return F.timestamp_seconds(F.unix_date(date).cast("bigint") * DAY_SECONDS)
