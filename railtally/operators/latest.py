"""Deduplicate a history to the latest row per key.

Rows with a null key column are dropped, and ``order`` must not tie between distinct rows of a key.
Both variants reduce each key to one row per task before the shuffle, regardless of skew.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railtally.functions.basics import ColumnOrName
from railtally.operators.ranking import top_n_per_group


def has_non_null_key(keys: Sequence[str]) -> Column:
    """Return a predicate that is true when all key columns are non-null."""
    return reduce(and_, (F.col(key).isNotNull() for key in keys))


def latest_per_key(
    df: DataFrame, keys: Sequence[str], *order: ColumnOrName
) -> DataFrame:
    """Return the row with the greatest ``order`` value for each key."""
    desc_order = [F.desc(column) for column in order]
    return top_n_per_group(
        df.filter(has_non_null_key(keys)), keys, desc_order, limit=1
    ).drop("place")


def latest_with_count(
    df: DataFrame, keys: Sequence[str], *order: ColumnOrName, count_as: str
) -> DataFrame:
    """Like :func:`latest_per_key`, but adds the row count per key and supports streaming input."""
    non_key_struct = F.struct(*(name for name in df.columns if name not in keys))
    return (
        df.filter(has_non_null_key(keys))
        .groupBy(*keys)
        .agg(
            F.max_by(non_key_struct, F.struct(*order)).alias("_latest"),
            F.count("*").alias(count_as),
        )
        .select(*keys, "_latest.*", count_as)
        .select(*df.columns, count_as)
    )
