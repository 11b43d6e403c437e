"""Deterministic monetary sums that do not depend on row order.

Amounts arrive as doubles, and floating-point rounding error varies with partitioning. Integer-valued
doubles add exactly, so jobs sum cents and convert back at the end. Totals are exact up to
2**53 cents, cannot overflow, and are much cheaper than decimal arithmetic.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, expr, format_number, lit

from starhaul.functions.columns import ColumnOrName, as_column


def to_cents_sql(column: str) -> str:
    """Return SQL that converts an amount to cents. Whole cents are exact; fractional cents keep four decimals."""
    return f"(rint({column} * 1e6) / 1e4)"


def to_cents(column: str) -> Column:
    """Convert an amount to cents, preserving nulls."""
    return expr(to_cents_sql(column))


def to_cents_or_zero(column: str) -> Column:
    """Convert an amount to cents, treating null as 0."""
    return expr(f"coalesce({to_cents_sql(column)}, 0)")


def total(column: str) -> Column:
    """Sum an amount column, returning null if there are no values."""
    return expr(f"sum({to_cents_sql(column)}) / 100")


def total_cents(column: str) -> Column:
    """Sum an amount column in cents, returning 0 if there are no values."""
    return expr(f"coalesce(sum({to_cents_sql(column)}), 0)")


def rounded_total_cents(column: str) -> Column:
    """Round :func:`total_cents` to the nearest cent, for totals that are ranked or re-aggregated."""
    return F.round(total_cents(column))


def cents_to_amount(cents: ColumnOrName) -> Column:
    """Convert cents to an amount, rounding to the nearest cent with ties away from zero."""
    return F.round(as_column(cents)) / 100


def format_dollars(amount: ColumnOrName) -> Column:
    """Format an amount for display, such as ``$1,234.50`` or ``$-0.25``."""
    return concat(lit("$"), format_number(F.round(amount, 2), 2))
