"""Date and time column expressions.

Delivery timestamps are local times without a time zone. All expressions use ``TIMESTAMP_NTZ``,
so results do not depend on the session time zone or daylight saving time.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# The year omitted from export timestamps, the lunch and dinner hours, and the demand window size.
EXPORT_YEAR = 2022
RUSH_HOURS = (11, 12, 13, 17, 18, 19)
WINDOW_SECONDS = 15 * 60

_EXPORT_TIME = r"\A[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\z"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_SATURDAY = 5


def parse_export_time(text: Column, year: int = EXPORT_YEAR) -> Column:
    """Parse ``month-day hour:minute:second`` as a timestamp in ``year``, or null if invalid."""
    return F.when(
        text.rlike(_EXPORT_TIME),
        F.concat(F.lit(f"{year}-"), text).try_cast("timestamp_ntz"),
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return whole seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return (end - start).cast("bigint")


def epoch_seconds(timestamp: Column) -> Column:
    """Convert a local timestamp to seconds since 1970-01-01 00:00:00."""
    return seconds_between(F.expr(_EPOCH), timestamp)


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert the output of :func:`epoch_seconds` back to a local timestamp."""
    return F.expr(_EPOCH) + seconds.cast("interval second")


def minutes_to_seconds(minutes: Column) -> Column:
    """Convert a duration to integer seconds so that sums do not depend on task order."""
    return F.rint(minutes * 60).cast("bigint")


def floor_to_quarter_hour(timestamp: Column) -> Column:
    """Round ``timestamp`` down to the start of its 15-minute window."""
    seconds = epoch_seconds(timestamp)
    return from_epoch_seconds(seconds - F.pmod(seconds, F.lit(WINDOW_SECONDS)))


def calendar_columns(timestamp: Column) -> dict[str, Column]:
    """Return hour, weekday (Monday is 0), weekend and rush-hour flags and time window by name."""
    hour = F.hour(timestamp)
    weekday = F.weekday(timestamp)
    return {
        "hour": hour,
        "dayofweek": weekday,
        "is_weekend": (weekday >= _SATURDAY).cast("int"),
        "is_rush": hour.isin(*RUSH_HOURS).cast("int"),
        "time_window": floor_to_quarter_hour(timestamp),
    }


def cyclical_hour_columns(hour: Column) -> dict[str, Column]:
    """Encode the hour as sine and cosine (nine decimals) so that 23:00 is adjacent to 00:00."""

    def encode_hour(trig_fn) -> Column:
        # Adding 0.0 normalises a rounded -0.0 to 0.0.
        values = (round(trig_fn(2 * math.pi * h / 24), 9) + 0.0 for h in range(24))
        return F.get(
            F.expr(f"array({', '.join(f'{value}D' for value in values)})"), hour
        )

    return {"hour_sin": encode_hour(math.sin), "hour_cos": encode_hour(math.cos)}
