"""Ranking and top-k operators."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from railtally.functions.basics import ColumnOrName
from railtally.operators.ordered import slice_ordered_groups


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based row number in ``place``.

    Spark also applies the limit before the shuffle, so each task shuffles at most ``limit`` rows
    per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= limit)


def with_rank(
    df: DataFrame, keys: Sequence[str], score_col: str, name_col: str
) -> DataFrame:
    """Add a per-group rank as ``place``: score descending, nulls last, ties broken by name."""
    sliced_groups = slice_ordered_groups(
        df, keys, F.col(score_col).isNull(), -F.col(score_col), name_col
    )
    ranked_df = sliced_groups.with_running_sum("place", F.lit(1)).rows
    return ranked_df.select(*df.columns, F.col("place").cast("int"))


def with_smallest_preceding(
    df: DataFrame, output_col: str, value_col: str, window: WindowSpec, limit: int
) -> DataFrame:
    """Add an ascending array of the ``limit`` smallest non-null values in the preceding rows.

    Uses one running minimum per rank, so the cost is linear in the row count. Each pass compares
    a candidate with the running minimum and carries the larger of the two into the next pass.
    """
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    min_cols = [f"_holder_{rank}" for rank in range(limit)]
    candidate = F.col("_contender")
    ranked_df = df.withColumn("_contender", F.col(value_col))
    for min_col in min_cols:
        ranked_df = ranked_df.withColumn(
            min_col, F.min(candidate).over(preceding_window)
        )
        both_non_null = candidate.isNotNull() & F.col(min_col).isNotNull()
        ranked_df = ranked_df.withColumn(
            "_contender", F.when(both_non_null, F.greatest(candidate, min_col))
        )
    return ranked_df.select(
        *df.columns, F.array_compact(F.array(*min_cols)).alias(output_col)
    )
