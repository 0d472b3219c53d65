"""Many-to-one joins that support Spark's skew join optimisation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_KEY_HASH = "_key_hash"


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup table that has at most a few rows per key.

    Spark broadcasts the lookup table if it is small enough. Otherwise adaptive query execution
    splits a hot key across tasks, but only if both sides read directly from a shuffle, which is not
    the case for a table just aggregated on the same keys. Adding a hash of the keys to the join key
    forces dedicated shuffles for the join and provides a sort key that is cheap to compare.
    """
    key_hash = F.xxhash64(*keys)
    left = df.withColumn(_KEY_HASH, key_hash)
    right = lookup_df.withColumn(_KEY_HASH, key_hash)
    return left.join(right, [_KEY_HASH, *keys], how).drop(_KEY_HASH)
