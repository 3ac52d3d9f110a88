"""Arithmetic on epoch integers.

Readings carry nanoseconds, which neither timestamps nor doubles can hold, and some clocks are
decades off. Times therefore stay integers, and nothing here depends on the session's time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, date_from_unix_date, lit, when

MILLISECOND = 1_000_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
DAY = 24 * 60 * MINUTE

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS


def floor_div(value: Column | str, step: int) -> Column:
    """Exact integer division that rounds down, for negative values too."""
    value = col(value) if isinstance(value, str) else value
    return call_function("div", value, lit(step)) - (value % step < 0).cast("long")


def floor_to(value: Column | str, step: int) -> Column:
    """The greatest multiple of the step that is not above the value, or else the least long."""
    steps = floor_div(value, step)
    return when(steps < -(2**63 // step), -(2**63)).otherwise(steps * step)


def utc_day(time: Column | str = "creation_time", per_day: int = DAY) -> Column:
    """The UTC date of an epoch time that counts ``per_day`` units a day."""
    return date_from_unix_date(floor_div(time, per_day).cast("int"))


def delay_ms() -> Column:
    """Milliseconds from measuring to arrival, including whatever the device's clock is off by."""
    return col("arrival_time") - floor_div("creation_time", MILLISECOND)
