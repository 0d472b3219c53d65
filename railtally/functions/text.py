"""Template formatting for display strings."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

from railtally.functions.basics import ColumnOrName, as_column


def format_template(template: str, **values: ColumnOrName) -> Column:
    """Substitute a column for each ``{name}`` in ``template``. Returns null if any of them is null.

    Uses plain concatenation because ``format_string`` reparses its format for every row and
    renders nulls as "null".
    """
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        parts.append(F.lit(literal))
        if name:
            parts.append(as_column(values[name]).cast("string"))
    return F.concat(*parts)
