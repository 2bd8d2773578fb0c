"""Numeric expressions for amounts and measurements, any of which may be null, NaN or infinite."""

import math

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from meterhouse.functions.logic import ColumnOrName, to_column

# Below this, the floating-point error of multiplying by 100 is far smaller than the margin around a rounding tie.
_FAST_ROUND_MAX_VALUE = 1e9
_FAST_ROUND_MAX_DISTANCE = 0.499
# Below this, a double still has cent precision.
_MAX_AMOUNT_FOR_CENTS_SUM = 1e13

# Bands per factor of e, from coarse to fine. Each resolution splits a band of the previous one into
# 65,536 sub-bands, and a band at the finest resolution contains about that many distinct doubles.
_BAND_RESOLUTIONS = (2**5, 2**21, 2**37)
_LOG_DOUBLE_LOWER_BOUND = -746


def is_finite(col: ColumnOrName) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    return F.abs(col) < math.inf


def round_to_hundredths(expression: str) -> Column:
    """Compute the same result as SQL's ``round(expression, 2)``, but cheaply enough to apply to every trip.

    Spark rounds a double via its decimal string representation. That is only needed for values that
    are very large or close to a tie; floating-point arithmetic gives the same result for the rest.
    """
    hundredths = f"({expression}) * 100"
    is_in_range = f"abs({expression}) < {_FAST_ROUND_MAX_VALUE}"
    is_far_from_tie = (
        f"abs({hundredths} - rint({hundredths})) < {_FAST_ROUND_MAX_DISTANCE}"
    )
    return F.expr(
        f"if({is_in_range} AND {is_far_from_tie}, rint({hundredths}) / 100, round({expression}, 2))"
    )


def money_sum(amount: ColumnOrName) -> Column:
    """Sum monetary amounts with cent accuracy, regardless of summation order, for totals up to 90 trillion.

    A plain sum of doubles accumulates whole cents of error over billions of rows. Integer cents sum
    exactly, so they are aggregated separately from the remainder: fractional cents, very large
    amounts, NaN and infinities.
    """
    amount = to_column(amount)
    cents = F.when(
        F.abs(amount) < _MAX_AMOUNT_FOR_CENTS_SUM, F.rint(amount * 100)
    ).otherwise(0.0)
    return F.sum(cents) / 100 + F.sum(amount - cents / 100)


def round_to_cents(amount: ColumnOrName, reliable_places: int = 6) -> Column:
    """Round a monetary sum or mean half up to two decimal places.

    The low-order bits of such an aggregate are floating-point error. Rounding to ``reliable_places``
    first ensures that an exact half cent is rounded deterministically.
    """
    return F.round(F.round(amount, reliable_places), 2)


def revenue(amount: ColumnOrName = "total_amount") -> Column:
    """Return the sum of the amounts, rounded to cents and aliased as ``revenue``."""
    return round_to_cents(money_sum(amount)).alias("revenue")


def trip_count() -> Column:
    """Return the row count, aliased as ``trip_count``."""
    return F.count("*").alias("trip_count")


def share_of_trips(*keys: str) -> Column:
    """Return each summary row's ``trip_count`` as a fraction of the total over rows with the same ``keys``."""
    return F.col("trip_count") / F.sum("trip_count").over(Window.partitionBy(*keys))


def value_bands(value_col: str) -> list[Column]:
    """Bucket values into order-preserving logarithmic bands, returning one column per resolution, coarse to fine.

    Sorting band by band avoids sorting an entire group. The bands are data-independent, and no band
    has more than about 100,000 subdivisions regardless of the value distribution.
    """
    shifted_log = f"(ln(abs({value_col})) - ({_LOG_DOUBLE_LOWER_BOUND}))"
    return [
        F.expr(f"coalesce(signum({value_col}) * rint({shifted_log} * {resolution}), 0)")
        for resolution in _BAND_RESOLUTIONS
    ]
