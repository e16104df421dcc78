"""Exact decimal arithmetic for money, so totals do not depend on row order or partitioning."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_TYPE = "decimal(27,4)"
AMOUNT_TYPE = "decimal(38,4)"
CENTS_TYPE = "decimal(38,2)"


def to_decimal_price(price: Column) -> Column:
    """Cast a price to a decimal with scale 4, returning null if it is not finite."""
    return price.try_cast(PRICE_TYPE)


def amount(quantity: Column, price: Column) -> Column:
    """Multiply quantity by price without rounding the result."""
    return F.try_multiply(quantity, to_decimal_price(price))


def round_to_cents(value: Column) -> Column:
    """Round to two decimal places, with ties away from zero (HALF_UP)."""
    return F.round(value, 2)


def money_literal(value: float) -> Column:
    """Create a decimal literal for a threshold such as 199.99, so comparisons are exact."""
    return F.lit(Decimal(str(value)))


def average_in_cents(total: Column, count: Column) -> Column:
    """Divide a two-decimal total by a count and round the result to cents.

    The total is cast to a lower precision first. Dividing a maximum-precision decimal keeps only
    six decimal places, and double rounding could leave the result off by a cent.
    """
    return round_to_cents(F.try_divide(total.try_cast("decimal(26,2)"), count))
