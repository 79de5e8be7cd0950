"""Exact arithmetic on monetary amounts.

Amounts are summed as decimals because a floating-point sum depends on row order, which is
nondeterministic on a cluster.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnan, lit, when
from pyspark.sql.types import DecimalType

from tallyfold.functions.columns import column

MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(38, 2)


def to_money(amount: Column) -> Column:
    """Round to cents, half away from zero. NaN and magnitudes of 1e16 or more become null.

    Doubles are rounded from their decimal string representation, so 1.005 becomes 1.01.
    """
    return amount.try_cast(MONEY)


def to_cents(amount: Column) -> Column:
    return (amount * 100).cast("long")


def from_cents(cents: Column) -> Column:
    return (cents.cast(DecimalType(18, 0)) / 100).cast(MONEY)


def total(amount: Column | str) -> Column:
    """Aggregate function: sum the non-null amounts, or return 0 if there are none."""
    return coalesce(F.sum(amount), lit(0))


def sum_where(condition: Column, amount: Column) -> Column:
    """Aggregate function: sum the amounts in matching rows, or return 0 if there are none."""
    return total(when(condition, amount))


def as_doubles(*names: str) -> dict[str, Column]:
    """Build a ``withColumns`` mapping that casts final totals to the nearest double."""
    return {name: column(name).cast("double") for name in names}


def nan_to_null(value: Column) -> Column:
    return when(~isnan(value), value)
