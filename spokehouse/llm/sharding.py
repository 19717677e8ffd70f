"""Shard rows over a weighted hash tree of regions, racks and shards, using only Spark expressions.

Each key is routed down the tree. At each level, every child derives an exponentially distributed
waiting time from the key's hash, with the child's weight as the rate, and the child with the
shortest time is selected (CRUSH straw buckets, Weil et al., SC 2006). Each draw is independent of
the other children, so keys only move into or out of a subtree whose weight has changed.

Adding a shard must only move keys into that shard, so it cannot change its ancestors' draws. The
last rack and region are therefore padded to capacity with placeholder shards. When a placeholder
would be selected, their waiting time is extended to that of the earliest real shard. The
exponential distribution is memoryless, so every shard still gets exactly its weighted share.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    broadcast,
    coalesce,
    col,
    least,
    lit,
    log,
    monotonically_increasing_id,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from spokehouse.llm.columns import column, columns_except, row_hash
from spokehouse.operators.ordered import OrderedGroups
from spokehouse.operators.rows import get_shuffle_partitions
from spokehouse.sources.scratch import materialize

LEVELS = ("region", "rack", "shard")

# A hash range has a hot key if it exceeds both this multiple of the mean partition size and this
# row count.
_SKEW_FACTOR = 4
_SMALL_RANGE_SIZE = 100_000


@dataclass(frozen=True)
class ShardTree:
    """A tree of shards with the given `weights`, assigned to racks and regions in order.

    Shards, racks and regions are each numbered from 0 across the whole tree. A weight of 0 drains
    a shard. Shards added later are assumed to have weight 1.
    """

    weights: Sequence[float]
    shards_per_rack: int = 4
    racks_per_region: int = 4
    seed: int = 0

    def __post_init__(self):
        if min(self.weights, default=0) < 0 or not 0 < sum(self.weights) < math.inf:
            raise ValueError(
                "Shard weights must be finite, not negative, and not all 0"
            )

    @classmethod
    def even(cls, num_shards: int, **layout: int) -> "ShardTree":
        return cls((1.0,) * num_shards, **layout)

    def grown(self) -> "ShardTree":
        """Return a tree with one more shard. Only keys assigned to the new shard move."""
        return replace(self, weights=(*self.weights, 1.0))

    def descend(self, key: Column, level: int, parent: Column) -> Column:
        """Select the key's node at `level` from the children of `parent`."""
        last_node = self._last(level)
        weights = lit(self._node_weights(level))
        first_child = parent * self._fan_out(level)
        children = sequence(
            first_child, least(first_child + self._fan_out(level) - 1, lit(last_node))
        )

        def score_node(node: Column) -> Column:
            extra_wait = when(
                node == last_node, self._extra_wait(key, level)
            ).otherwise(0.0)
            wait = coalesce(
                self._wait(key, level, node, weights[node]) + extra_wait, lit(math.inf)
            )
            return struct(wait.alias("wait"), node.alias("node"))

        # The result is never null. Coalescing marks it non-nullable, so a downstream join does not
        # add a null filter that re-evaluates the expression.
        return coalesce(array_min(transform(children, score_node))["node"], lit(0))

    def _wait(self, key: Column, level: int, node: Column, weight: Column) -> Column:
        """Return an exponentially distributed waiting time, or null for a zero-weight node."""
        hash_bits = shiftrightunsigned(
            xxhash64(key, lit(self.seed), lit(level), node), 12
        )
        return try_divide(-log((hash_bits + 0.5) / float(1 << 52)), weight)

    def _extra_wait(self, key: Column, level: int) -> Column:
        """Return the extra waiting time a level's last node needs to skip placeholder shards."""
        if len(self.weights) % self._places(level) == 0:
            return lit(0.0)
        child_level = level + 1
        first_child = self._last(level) * self._fan_out(child_level)
        weights = self._node_weights(child_level)
        waits = [
            self._wait(key, child_level, lit(node), lit(weights[node]))
            for node in range(first_child, first_child + self._fan_out(child_level))
        ]
        *full_child_waits, last_child_wait = waits[
            : self._last(child_level) - first_child + 1
        ]
        real_waits = [
            *full_child_waits,
            last_child_wait + self._extra_wait(key, child_level),
        ]
        return array_min(array(*real_waits)) - array_min(array(*waits))

    def _places(self, level: int) -> int:
        return (self.racks_per_region * self.shards_per_rack, self.shards_per_rack, 1)[
            level
        ]

    def _last(self, level: int) -> int:
        return (len(self.weights) - 1) // self._places(level)

    def _fan_out(self, level: int) -> int:
        return (self._last(0) + 1, self.racks_per_region, self.shards_per_rack)[level]

    def _node_weights(self, level: int) -> list[float]:
        padded_weights = [
            *self.weights,
            *[1.0] * (-len(self.weights) % self._places(0)),
        ]
        capacity = self._places(level)
        return [
            math.fsum(padded_weights[i : i + capacity])
            for i in range(0, len(padded_weights), capacity)
        ]


def with_placement(df: DataFrame, tree: ShardTree, key: str = "doc_id") -> DataFrame:
    """Add `region`, `rack` and `shard` columns, derived from the key alone without a shuffle.

    Rows with equal keys share a shard, and all nulls count as one key. Integer keys hash the same
    regardless of type width.
    """
    key_col = column(key)
    if df.select(key_col).dtypes[0][1] in ("tinyint", "smallint", "int"):
        key_col = key_col.cast("long")
    df = df.select(*columns_except(df, LEVELS))
    parent = lit(0)
    for level, name in enumerate(LEVELS):
        df = df.withColumn(name, tree.descend(key_col, level, parent))
        parent = col(name)
    return df


def with_slots(
    sharded_df: DataFrame, key: str = "doc_id", small_lane: int = _SMALL_RANGE_SIZE
) -> DataFrame:
    """Add `slot`, a zero-based row index within each `shard` in deterministic pseudorandom order.

    Each shard is numbered in parallel: a task takes one range of key hashes (`lane`) and offsets
    its row numbers by the row count of the preceding ranges. If a hot key skews a range beyond
    `small_lane` rows, the rows are split into evenly sized slices instead, which gives the same
    slots. Duplicate rows get consecutive slots.
    """
    sharded_df = sharded_df.select(*columns_except(sharded_df, ["slot"]))
    hashed_df = sharded_df.select(
        struct(*map(column, sharded_df.columns)).alias("row"),
        "shard",
        xxhash64(column(key)).alias("draw"),
        row_hash(sharded_df).alias("tie"),
    )
    # Use at most 1024 hash ranges per shard to bound the size of the broadcast counts.
    num_partitions = get_shuffle_partitions(sharded_df.sparkSession)
    hashed_df = hashed_df.withColumn(
        "lane", shiftright("draw", 64 - min(num_partitions.bit_length(), 10))
    )
    counts_df = materialize(hashed_df.groupBy("shard", "lane").count())
    max_range_rows, total_rows = counts_df.agg(
        zeroifnull(F.max("count")), zeroifnull(F.sum("count"))
    ).first()

    if max_range_rows > max(small_lane, _SKEW_FACTOR * total_rows / num_partitions):
        indexed_df = materialize(
            hashed_df.withColumn("serial", monotonically_increasing_id())
        )
        ranked = OrderedGroups.of(
            indexed_df, ["shard"], ["draw", "tie", "serial"]
        ).with_rank("rank")
        return ranked.rows().select("row.*", (col("rank") - 1).alias("slot"))

    range_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("lane")
    ) - col("count")
    offsets_df = counts_df.select("shard", "lane", range_offset.alias("before"))
    row_number = F.row_number().over(
        Window.partitionBy("shard", "lane").orderBy("draw", "tie")
    )
    joined_df = hashed_df.join(broadcast(offsets_df), ["shard", "lane"])
    return joined_df.select("row.*", (col("before") + row_number - 1).alias("slot"))


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write rows as Parquet partitioned by `region=/rack=/shard=`. `path` must not already exist.

    Spark splits a large shard into several files, each written by a separate task.
    """
    sharded_df.hint("rebalance", *LEVELS).write.partitionBy(*LEVELS).parquet(path)
