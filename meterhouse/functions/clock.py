"""Wall-clock arithmetic on ``timestamp_ntz`` columns.

Meters record local time without a time zone. ``date_trunc`` and ``timestampdiff`` convert such
values to the session time zone first, which shifts timestamps that fall in a daylight saving gap.
The functions in this module are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterhouse.functions.logic import ColumnOrName, to_column

MICROS_PER_SECOND = 1_000_000
MINUTE, HOUR, DAY = 60, 3_600, 86_400
_EPOCH = "TIMESTAMP_NTZ '1970-01-01'"


def timestamp_ntz_literal(text: str) -> Column:
    """A literal such as ``2024-01-31`` or ``2024-01-31 23:50:00``."""
    return F.lit(text).cast("timestamp_ntz")


def to_epoch_seconds(ts_col: str) -> Column:
    """Convert a timestamp to seconds since the Unix epoch, rounding down."""
    # Spark truncates towards the epoch, which rounds pre-1970 timestamps with fractional seconds up.
    is_rounded_up = (
        f"{ts_col} < {_EPOCH} AND extract(SECOND FROM {ts_col}) > second({ts_col})"
    )
    return F.expr(f"unix_timestamp({ts_col}) - if({is_rounded_up}, 1, 0)")


def from_epoch_seconds(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a timestamp. Inverse of :func:`to_epoch_seconds`."""
    return F.expr(_EPOCH) + to_column(seconds).cast("interval second")


def interval_since_epoch(ts_col: str) -> Column:
    """Return the interval from the Unix epoch to a timestamp."""
    return F.expr(f"{ts_col} - {_EPOCH}")


def to_epoch_micros(ts_col: str) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return (
        interval_since_epoch(ts_col).cast("decimal(20, 6)") * MICROS_PER_SECOND
    ).cast("long")


def period_number(ts_col: str, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing a timestamp, counted from the epoch."""
    return F.floor(to_epoch_seconds(ts_col) / period_seconds)


def period_start(ts_col: str, period_seconds: int) -> Column:
    """Truncate a timestamp to the start of its minute, hour or other fixed-length period."""
    return from_epoch_seconds(period_number(ts_col, period_seconds) * period_seconds)


def minutes_between(start: str, end: str) -> Column:
    """Return the minutes from ``start`` to ``end``, after truncating both to whole seconds."""
    return (to_epoch_seconds(end) - to_epoch_seconds(start)) / 60


def month_number(year: ColumnOrName, month: ColumnOrName) -> Column:
    """Return a sequential month index for computing differences between calendar months."""
    return to_column(year) * 12 + to_column(month)
