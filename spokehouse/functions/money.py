"""Exact decimal arithmetic for monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, when

# Decimal types for individual prices or measures, and for their sums.
AMOUNT_TYPE = "decimal(18,4)"
TOTAL_TYPE = "decimal(28,4)"


def extended_price() -> Column:
    """Multiply an order line's quantity by its unit price net of the per-unit discount.

    Returns null if any input is null or the result overflows `AMOUNT_TYPE`.
    """
    return expr(
        f"try_cast(OrderQty * (UnitPrice - UnitPriceDiscount) AS {AMOUNT_TYPE})"
    )


def sum_amounts(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning null if there are none."""
    return F.sum(amount).cast(TOTAL_TYPE)


def sum_amounts_or_zero(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(TOTAL_TYPE)


def share_of(part: Column, total: Column) -> Column:
    """Return `part / total` as an unrounded double, or null if `total` is not positive."""
    return when(total > 0, part.cast("double") / total.cast("double"))


def prorate(amount: str, part: str, total: str) -> Column:
    """Return `amount * part / total`, truncated toward zero to four decimal places.

    The arguments are SQL expressions: one `AMOUNT_TYPE` and two `TOTAL_TYPE` values, with
    0 <= part <= total. All are scaled to integer units of 0.0001, and typical values use 64-bit
    arithmetic. The largest products have 46 digits, exceeding Spark's maximum decimal precision of
    38, so large values fall back to long division with the amount split into two nine-digit halves.
    """
    scaled_amount = f"cast(abs({amount}) * 10000 AS bigint)"
    part, total = (
        f"cast(({value}) * 10000 AS decimal(28,0))" for value in (part, total)
    )
    fits_bigint = f"({scaled_amount} + 1D) * double({total}) < 9e18"
    bigint_quotient = f"{scaled_amount} * bigint({part}) DIV bigint({total})"

    base = 10**9
    high, low = (
        f"cast({scaled_amount} {operator} {base} AS decimal(9,0))"
        for operator in ("DIV", "%")
    )
    high_quotient = f"({high} * {part}) DIV {total}"
    low_quotient = (
        f"((({high} * {part}) % {total}) * {base} + {low} * {part}) DIV {total}"
    )
    scaled_share = f"if({fits_bigint}, {bigint_quotient}, ({high_quotient}) * {base} + {low_quotient})"
    return expr(
        f"cast(if({amount} < 0, -1, 1) * {scaled_share} * 0.0001 AS {AMOUNT_TYPE})"
    )
