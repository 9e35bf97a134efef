"""Exact monetary arithmetic. Floating-point sums are order-dependent, so amounts are rounded to cents first."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(38,2)"


def to_money(amount: str) -> Column:
    """Round an amount to cents, half away from zero. Amounts with more than 36 integer digits raise an error."""
    on_overflow = f"if(({amount}) IS NULL, NULL, raise_error(concat({amount}, ' is too large for an amount of money')))"
    return F.expr(f"coalesce(try_cast({amount} AS {MONEY_TYPE}), {on_overflow})")


def sum_money(amount: str) -> Column:
    """Return the exact sum of the amounts, each rounded to cents, or null if there are none."""
    return F.sum(to_money(amount))


def mean_money(total: str, count: str) -> Column:
    """Divide an exact total by a count, returning null if the count is 0.

    Uses a single division on whole cents, so equal means produce identical doubles and ties are preserved.
    """
    return F.expr(
        f"try_divide(CAST({total} * 100 AS double), CAST({count} * 100 AS double))"
    )
