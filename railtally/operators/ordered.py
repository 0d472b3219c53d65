"""Running sums, previous values and as-of joins within groups of any size.

A plain window would send each group to a single task. Instead, rows are range-partitioned by sort
order into similarly sized slices, so a large group spans many slices. Windows then run within each
slice, and the state carried over from preceding slices is joined in as a single row.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railtally.functions.basics import ColumnOrName, as_column
from railtally.workspace import materialize

_SLICE = "_slice"
_CARRY = "_carry"
_WHOLE = "_whole"


@dataclass(frozen=True)
class OrderedGroups:
    """Range-partitioned rows with a per-group ordering. Created by :func:`slice_ordered_groups`."""

    frame: DataFrame
    keys: Sequence[str]
    order: Sequence[ColumnOrName]

    @property
    def rows(self) -> DataFrame:
        return self.frame.drop(_SLICE, _WHOLE)

    def with_running_sum(self, output_col: str, value: Column) -> "OrderedGroups":
        """Add the per-group running sum of a non-null ``value``, including the current row."""
        df = self._with_carry(F.sum(value), F.sum)
        local_sum = self._within_slice(F.sum(value), through=Window.currentRow)
        return self._adding(df, output_col, local_sum + F.coalesce(_CARRY, F.lit(0)))

    def with_previous(self, output_col: str, value: ColumnOrName) -> "OrderedGroups":
        """Add the last non-null ``value`` among the group's preceding rows."""
        value = as_column(value)
        last_non_null = F.max_by(
            value, F.when(value.isNotNull(), F.struct(*self.order))
        )
        df = self._with_carry(
            last_non_null, lambda column: F.last(column, ignorenulls=True)
        )
        local_previous = self._within_slice(F.last(value, ignorenulls=True), through=-1)
        return self._adding(df, output_col, F.coalesce(local_previous, _CARRY))

    def _within_slice(self, aggregate: Column, through: int) -> Column:
        window = Window.partitionBy(*self.keys, _SLICE).orderBy(*self.order)
        return aggregate.over(window.rowsBetween(Window.unboundedPreceding, through))

    def _with_carry(
        self, slice_agg: Column, combine: Callable[[str], Column]
    ) -> DataFrame:
        """Add to each row the combined aggregate of its group's preceding slices, if any."""
        window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        preceding_slices = window.rowsBetween(Window.unboundedPreceding, -1)
        carry_df = (
            self.frame.groupBy(*self.keys, _SLICE)
            .agg(slice_agg.alias(_CARRY))
            .withColumn(_CARRY, combine(_CARRY).over(preceding_slices))
            .filter(F.col(_CARRY).isNotNull())
        )
        # Only a slice's first group can start earlier, so at most one row per slice is broadcast.
        return self.frame.join(F.broadcast(carry_df), [*self.keys, _SLICE], "left")

    def _adding(self, df: DataFrame, output_col: str, value: Column) -> "OrderedGroups":
        return replace(self, frame=df.withColumn(output_col, value).drop(_CARRY))


def slice_ordered_groups(
    df: DataFrame, keys: Sequence[str], *order: ColumnOrName
) -> OrderedGroups:
    """Range-partition rows by ``keys`` and ascending ``order``. With no keys, rows form one group.

    Keys must be non-null, and ``order`` must be unique within a group. Partition boundaries depend
    on sampling, so the result is materialized to give all downstream steps the same slices.
    """
    sliced = df.repartitionByRange(*keys, *order).withColumn(
        _SLICE, F.spark_partition_id()
    )
    if not keys:
        sliced = sliced.withColumn(_WHOLE, F.lit(True))
        keys = [_WHOLE]
    return OrderedGroups(materialize(sliced), keys, order)


def asof_join(
    df: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    time_col: str,
    id_col: str,
    *,
    inclusive: bool,
) -> DataFrame:
    """Add a ``match`` struct holding the latest earlier ``history`` row with the same key.

    Both sides must have the columns ``keys``, ``time_col`` and ``id_col``, which must be non-null
    in ``history``. ``id_col`` uniquely identifies rows on each side, and the highest id breaks ties
    on time. With ``inclusive``, history rows at exactly the same time also match. To avoid a
    pairwise join, both sides are unioned into one timeline and history rows are forward-filled.
    """
    left = df.withColumn("_asks", F.lit(True))
    payload = F.struct(*(name for name in history.columns if name not in keys)).alias(
        "_answer"
    )
    right = history.select(
        *keys, time_col, id_col, F.lit(False).alias("_asks"), payload
    )
    side_order = F.col("_asks") if inclusive else ~F.col("_asks")
    timeline = left.unionByName(right, allowMissingColumns=True)
    matched = slice_ordered_groups(
        timeline, keys, time_col, side_order, id_col
    ).with_previous("match", "_answer")
    return matched.rows.filter("_asks").select(*df.columns, "match")
