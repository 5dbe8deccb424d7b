"""Exact decimal arithmetic for monetary amounts."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(20,2)"


def sum_money(amount_col: str, condition: Column | None = None) -> Column:
    """Sum a column, optionally only over rows matching `condition`; 0 if there are no non-null values."""
    values = (
        F.col(amount_col) if condition is None else F.when(condition, F.col(amount_col))
    )
    return F.coalesce(F.sum(values), F.lit(0)).cast(MONEY_TYPE)


def percent(part: Column, total: Column) -> Column:
    """Return `100 * part / total` rounded half away from zero to two decimal places; null unless `total` is positive.

    Uses exact integer division. Decimal division would round twice, which can push a value over a threshold.
    """
    basis_points = F.call_function("div", F.abs(part) * 20000 + total, total * 2)
    signed_basis_points = F.when(part < 0, -basis_points).otherwise(basis_points)
    return F.when(total > 0, signed_basis_points * F.lit(Decimal("0.01"))).cast(
        MONEY_TYPE
    )


def ratio(part: Column, total: Column) -> Column:
    """Return `part / total` as a double; null unless `total` is positive."""
    return F.when(total > 0, part.cast("double") / total.cast("double"))
