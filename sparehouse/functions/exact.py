"""Exact decimal arithmetic for money, ratios and thresholds.

Spark rounds high-precision decimal division to a scale of 6. Casting the quotient would cause double rounding,
and a threshold comparison would treat 80.0000001 as 80. These helpers avoid both problems.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparehouse.functions.columns import ColumnOrName, as_column

Percent = int | float | Decimal
Cutoffs = tuple[Percent, Percent]

HUNDREDTH = Decimal("0.01")

_QUOTIENT_SCALE = 6


def as_decimal(number: Percent) -> Decimal:
    """Convert a number to ``Decimal`` via its string form. Multiplying by a float would coerce amounts to double."""
    return Decimal(str(number))


def to_money(amount: ColumnOrName) -> Column:
    """Cast an amount to the decimal type used for all reported totals, rounding half away from zero to cents."""
    return as_column(amount).cast("decimal(22,2)")


def to_money_or_zero(amount: ColumnOrName) -> Column:
    """Apply ``to_money``, treating null as 0."""
    return to_money(F.zeroifnull(amount))


def ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, scale: int, precision: int = 18
) -> Column:
    """Divide and round once, half away from zero. Return null for a null operand or a zero denominator.

    The denominator is scaled so that Spark's own rounding occurs at the requested decimal place.
    """
    if not 0 <= scale <= _QUOTIENT_SCALE:
        raise ValueError(
            f"A ratio has 0 to {_QUOTIENT_SCALE} decimal places, not {scale}."
        )
    scale_factor = 10 ** (_QUOTIENT_SCALE - scale)
    quotient = F.try_divide(
        _to_wide_decimal(numerator), _to_wide_decimal(denominator) * scale_factor
    )
    return (quotient * scale_factor).try_cast(f"decimal({precision},{scale})")


def percent(
    part: ColumnOrName, total: ColumnOrName, scale: int = 2, precision: int = 18
) -> Column:
    """Return ``part`` as a percentage of ``total``, with the same rounding as ``ratio``."""
    return ratio(_to_wide_decimal(part) * 100, total, scale, precision)


def compare_percent(
    part: ColumnOrName, total: ColumnOrName, threshold: Percent
) -> Column:
    """Compare the unrounded percentage ``100 * part / total`` with a threshold.

    The result is negative if below, zero if equal, positive if above, and null if the percentage is null.
    """
    part, total = (as_column(amount).cast("decimal(30,2)") for amount in (part, total))
    difference = part * 100 - total * as_decimal(threshold)
    return F.when(total > 0, difference).when(total < 0, -difference)


def ratio_sort_key(amount: ColumnOrName, count: ColumnOrName) -> Column:
    """Build an exact, tie-preserving sort key for a money amount divided by a bigint; null if the ratio is null.

    The key is the quotient computed by long division to 39 places, which is enough to distinguish
    any two unequal fractions with 64-bit denominators.
    """
    amount = as_column(amount)
    count = as_column(count)
    dividend = (amount * 100).cast("decimal(38,0)")
    digit_groups = []
    for _ in range(4):
        remainder = dividend % count
        digit_groups.append((dividend - remainder) / count)
        dividend = (remainder * 10**13).cast("decimal(38,0)")
    return F.when(amount.isNotNull() & (count != 0), F.array(*digit_groups))


def square(value: ColumnOrName) -> Column:
    """Square an integer, widening it to decimal to prevent overflow."""
    widened = as_column(value).cast("decimal(19,0)")
    return widened * widened


def variance_numerator(
    total: ColumnOrName, sum_of_squares: ColumnOrName, n: int
) -> Column:
    """Return ``n * (n - 1)`` times the sample variance of ``n`` integers, as an exact integer.

    Zeros contribute to neither sum, so zero-demand periods can be omitted from the input.
    """
    return n * as_column(sum_of_squares) - square(total)


def sample_stddev(total: ColumnOrName, sum_of_squares: ColumnOrName, n: int) -> Column:
    """Compute the sample standard deviation of ``n`` integers from their sum and sum of squares."""
    return F.sqrt(
        variance_numerator(total, sum_of_squares, n).cast("double") / (n * (n - 1))
    )


def _to_wide_decimal(amount: ColumnOrName) -> Column:
    return as_column(amount).cast(f"decimal(38,{_QUOTIENT_SCALE})")
