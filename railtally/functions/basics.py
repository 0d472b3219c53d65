"""Shared column expression helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def is_non_empty(text: ColumnOrName) -> Column:
    """Check that a string is neither null nor empty. The result is never null."""
    text = as_column(text)
    return text.isNotNull() & (text != "")


def fill_null(name: str, default: str | int) -> Column:
    """Replace nulls with ``default``, preserving the column name."""
    return F.coalesce(name, F.lit(default)).alias(name)


def integer_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Divide integers or intervals using exact arithmetic, truncating towards zero."""
    return F.call_function("div", as_column(dividend), F.lit(divisor))
