"""Column functions for monetary amounts and ratios, using decimal arithmetic and HALF_UP rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    struct,
    translate,
    try_add,
    try_divide,
    when,
)

from vacancylake.functions.columns import let
from vacancylake.schemas import MONEY

_DECIMAL_NUMBER = r"^[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def parse_amount(text: Column) -> Column:
    """Parse a cleaned string as a monetary amount, or return null if it is not numeric.

    Spaces are removed and a comma is the decimal separator, so `120,000` is 120. The result is a
    struct: `exact` is the amount rounded to cents, and `rough` is a double that preserves the sign
    and magnitude when the amount overflows the decimal type.
    """

    def parse_number(number: Column) -> Column:
        approx = number.cast("double")
        # Rescaling a decimal takes time and memory proportional to its exponent, so skip it for extreme values.
        exact = when(F.abs(approx) < 1e-3, 0).when(
            F.abs(approx) < 1e35, number.try_cast("decimal(38,2)")
        )
        return when(
            number.rlike(_DECIMAL_NUMBER),
            struct(exact.alias("exact"), approx.alias("rough")),
        )

    return let(translate(text, ", ", "."), parse_number)


def as_money(amount: Column) -> Column:
    """Cast a parsed amount to the `MONEY` type, returning null on overflow."""
    return amount["exact"].try_cast(MONEY)


def overflows(amount: Column) -> Column:
    """Check whether a parsed amount overflows the `MONEY` type."""
    return amount.isNotNull() & as_money(amount).isNull()


def is_negative(amount: Column) -> Column:
    """Check whether a parsed amount is negative after rounding."""
    return coalesce(amount["exact"] < 0, amount["rough"] < 0)


def exceeds(amount: Column, other: Column) -> Column:
    """Check whether one parsed amount is greater than another after rounding."""
    return coalesce(amount["exact"] > other["exact"], amount["rough"] > other["rough"])


def midpoint(
    low: Column | str = "salary_from", high: Column | str = "salary_to"
) -> Column:
    """Return the mean of two salary bounds rounded to cents, or the non-null bound if only one is set."""
    return coalesce(F.round(try_add(low, high) / 2, 2).cast(MONEY), low, high)


def safe_divide(
    numerator: Column | str, denominator: Column | str, scale: int
) -> Column:
    """Divide two integers and round to `scale` decimal places. Return null if the denominator is zero."""
    # These precisions give the quotient a scale of 16, so intermediate rounding does not affect the result.
    dividend = _to_column(numerator).cast("decimal(22,0)")
    divisor = _to_column(denominator).cast("decimal(19,0)")
    return F.round(try_divide(dividend, divisor), scale)


def share(part: Column | str, total: Column | str) -> Column:
    """Return `part / total` rounded to four decimal places (1/32 gives 0.0313), or null if `total` is zero."""
    return safe_divide(part, total, 4).cast("double")


def share_difference(first: Column | str, second: Column | str) -> Column:
    """Return the difference between two shares, rounded to remove floating-point error."""
    return F.round(_to_column(first) - _to_column(second), 4)


def percent(fraction: Column | str) -> Column:
    """Convert a share to a percentage, rounded to remove floating-point error."""
    return F.round(_to_column(fraction) * 100, 2)


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value
