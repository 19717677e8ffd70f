"""Window functions over groups that are too large for one task."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    zeroifnull,
)

from spokehouse.operators.joins import skew_safe_join
from spokehouse.sources.scratch import materialize

_SLICE = "_slice"

# Maximum rows per group that `apply_group_windows` processes in a single task.
TASK_ROWS = 200_000


@dataclass(frozen=True)
class OrderedGroups:
    """Ordered groups of rows that support distributed running sums, ranks, lag and lead.

    A standard window processes a whole group in one task. This class range-partitions the rows into
    evenly sized slices, evaluates windows within each slice, and derives carry-over values for the
    rest of the group from one summary row per slice. Only groups that cross a slice boundary need
    a carry-over, so there are at most two per slice and they are always safe to broadcast.

    Rows that tie on `order` share a slice, so pre-aggregate large sets of ties to one row.
    """

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[Column | str]
    is_cut: bool = True

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
    ) -> "OrderedGroups":
        """Range-partition rows into slices. With no keys, all rows form one group.

        The boundaries come from a random sample, so the result is materialized to keep the slices
        stable across later reads and retries after executor loss.
        """
        partitioned = rows.repartitionByRange(*keys, *order)
        return cls(
            materialize(partitioned.withColumn(_SLICE, spark_partition_id())),
            keys,
            order,
        )

    def rows(self) -> DataFrame:
        return self.sliced.drop(_SLICE)

    def where(self, condition: Column | str) -> "OrderedGroups":
        return replace(self, sliced=self.sliced.where(condition))

    def with_running_sums(self, **measures: Column | str) -> "OrderedGroups":
        """Add running sum `<name>_so_far` and group sum `<name>_total` for each non-null measure.

        The running sum includes the current row.
        """
        carry_exprs, output_exprs = {}, {}
        running_window = self._in_order.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_window = self._in_order.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        for name, measure in measures.items():
            carry_exprs[f"_{name}_before"] = F.sum(name).over(self._earlier_slices)
            carry_exprs[f"_{name}_total"] = F.sum(name).over(
                Window.partitionBy(*self.keys)
            )
            offset = zeroifnull(f"_{name}_before")
            output_exprs[f"{name}_so_far"] = offset + F.sum(measure).over(
                running_window
            )
            output_exprs[f"{name}_total"] = coalesce(
                f"_{name}_total", F.sum(measure).over(full_window)
            )
        slice_aggs = [F.sum(measure).alias(name) for name, measure in measures.items()]
        return self._extend(slice_aggs, carry_exprs, output_exprs)

    def with_rank(self, name: str) -> "OrderedGroups":
        """Add each row's rank: 1 plus the number of rows in its group that strictly precede it."""
        carry_exprs = {"_before": F.sum("_rows").over(self._earlier_slices)}
        rank = zeroifnull("_before") + F.rank().over(self._in_order)
        return self._extend([count("*").alias("_rows")], carry_exprs, {name: rank})

    def with_previous(self, name: str, *columns: str) -> "OrderedGroups":
        """Add a struct of the previous row's columns; null on a group's first row.

        Both this method and `with_next` require an ascending order with no ties.
        """
        value = struct(*columns)
        last_value = max_by(value, struct(*self.order)).alias("_last")
        carry_exprs = {"_carried": lag("_last").over(self._slices_in_order)}
        previous_value = coalesce(lag(value).over(self._in_order), "_carried")
        return self._extend([last_value], carry_exprs, {name: previous_value})

    def with_next(self, name: str, *columns: str) -> "OrderedGroups":
        """Add a struct of the next row's columns; null on a group's last row."""
        value = struct(*columns)
        first_value = min_by(value, struct(*self.order)).alias("_first")
        carry_exprs = {"_carried": lead("_first").over(self._slices_in_order)}
        next_value = coalesce(lead(value).over(self._in_order), "_carried")
        return self._extend([first_value], carry_exprs, {name: next_value})

    def _extend(
        self,
        slice_aggs: list[Column],
        carry_exprs: dict[str, Column],
        output_exprs: dict[str, Column],
    ) -> "OrderedGroups":
        """Aggregate each slice, derive carry-over values, and use them to add output columns."""
        if not self.is_cut:
            with_null_carry = self.sliced.withColumns(
                dict.fromkeys(carry_exprs, lit(None))
            )
            return replace(
                self,
                sliced=with_null_carry.withColumns(output_exprs).drop(*carry_exprs),
            )
        slice_key = [*self.keys, _SLICE]
        carry_df = (
            self.sliced.groupBy(*slice_key)
            .agg(*slice_aggs)
            .withColumns(
                {
                    "_slices": count("*").over(Window.partitionBy(*self.keys)),
                    **carry_exprs,
                }
            )
            .where("_slices > 1")
            .select(*slice_key, *carry_exprs)
        )
        joined = skew_safe_join(
            self.sliced, broadcast(carry_df), slice_key, "left", nulls_match=True
        )
        return replace(self, sliced=joined.withColumns(output_exprs).drop(*carry_exprs))

    @property
    def _in_order(self) -> WindowSpec:
        slice_key = [*self.keys, _SLICE] if self.is_cut else self.keys
        return Window.partitionBy(*slice_key).orderBy(*self.order)

    @property
    def _slices_in_order(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(_SLICE)

    @property
    def _earlier_slices(self) -> WindowSpec:
        return self._slices_in_order.rowsBetween(Window.unboundedPreceding, -1)


def apply_group_windows(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    transform: Callable[[OrderedGroups], DataFrame],
    source: DataFrame,
) -> DataFrame:
    """Apply `transform` to mostly small groups, range-partitioning only the oversized ones.

    Small groups use standard windows: one shuffle, with no sampling or materialization. Group sizes
    come from `source`, which should be cheap to read and have at least as many rows per key.
    """
    group_sizes = source.groupBy(*keys).count()
    hot_keys = materialize(group_sizes.where(col("count") > TASK_ROWS).drop("count"))
    if hot_keys.isEmpty():
        return transform(OrderedGroups(rows, keys, order, is_cut=False))
    small_groups, large_groups = (
        skew_safe_join(rows, hot_keys, keys, how, nulls_match=True)
        for how in ("anti", "semi")
    )
    return transform(
        OrderedGroups(small_groups, keys, order, is_cut=False)
    ).unionByName(transform(OrderedGroups.of(large_groups, keys, order)))
