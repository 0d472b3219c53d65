"""Exact percentiles of integer columns, computed from histograms.

Minute and second values have low cardinality regardless of row count. Pre-aggregating by value
reduces even the largest group to a small frequency table that gives any percentile exactly::

    histogram(df, ["mrnt_nm"], "arr_delay").agg(percentile("arr_delay", 90), row_count())
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

_ROWS = "_rows"
_UP_TO = "_up_to"
_TOTAL = "_total"


def histogram(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    *extra_aggs: Column,
    weight: str | None = None,
    merge: bool = True,
) -> GroupedData:
    """Build a cumulative histogram per group, for use with this module's aggregates.

    ``weight`` names a column of frequency weights. ``extra_aggs`` are additional aggregates
    computed per distinct value. If groups are already small, pass ``merge=False`` to skip
    pre-aggregation: all rows and columns are then preserved and ``extra_aggs`` is ignored.
    """
    if merge:
        rows_per_value = F.sum(weight) if weight else F.count("*")
        counts_df = df.groupBy(*keys, value_col).agg(
            rows_per_value.alias(_ROWS), *extra_aggs
        )
    else:
        counts_df = df.withColumn(_ROWS, F.col(weight) if weight else F.lit(1))
    running_window = Window.partitionBy(*keys).orderBy(value_col)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    non_null_count = value_count(value_col)
    totals = {
        _UP_TO: non_null_count.over(running_window),
        _TOTAL: non_null_count.over(full_window),
    }
    return counts_df.withColumns(totals).groupBy(*keys)


def percentile(value_col: str, percent: int) -> Column:
    """Return the nearest-rank percentile of the non-null values, with ``percent`` from 0 to 100."""
    return F.min(
        F.when(F.col(_UP_TO) * 100 >= F.col(_TOTAL) * percent, F.col(value_col))
    )


def median(value_col: str) -> Column:
    """Return the median, taking the lower middle value when the count is even."""
    return percentile(value_col, 50)


def mean(value_col: str) -> Column:
    return F.try_divide(
        F.sum(F.col(value_col).cast("double") * F.col(_ROWS)), value_count(value_col)
    )


def row_count() -> Column:
    return F.sum(_ROWS)


def value_count(value_col: str) -> Column:
    """Count the rows where ``value_col`` is not null."""
    return F.sum(F.when(F.col(value_col).isNotNull(), F.col(_ROWS)).otherwise(0))
