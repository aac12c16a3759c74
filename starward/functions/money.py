"""Expressions for monetary amounts, which stay exact decimals from source files to reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide

MONEY_TYPE = "decimal(19,4)"
MONEY_TOTAL_TYPE = "decimal(38,4)"


def amount_or_zero(amount: Column | str) -> Column:
    """Cast an amount to `MONEY_TOTAL_TYPE`, replacing null with 0."""
    return coalesce(amount, lit(0)).cast(MONEY_TOTAL_TYPE)


def total(amount: Column | str = "charge") -> Column:
    """Sum a group's non-null amounts, returning 0 if there are none."""
    return amount_or_zero(F.sum(amount))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, or null if `denominator` is 0. Decimal division keeps only six places."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))
