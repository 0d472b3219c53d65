"""Projections that avoid re-evaluating expensive column expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed(rows: DataFrame, /, **columns: Column) -> DataFrame:
    """Add new columns that are evaluated exactly once per row.

    Catalyst inlines a projected expression into every filter that references it, so a JSON string
    would be parsed once per predicate. Filters on a generator's output are not pushed down, so the
    columns are emitted by a single-row generator. Filters on other columns still reach the scan.
    """
    aliased_cols = [column.alias(name) for name, column in columns.items()]
    return rows.select("*", F.inline(F.array(F.struct(*aliased_cols))))
