"""Exact frequent itemset mining for baskets of any size.

Itemsets are generated level by level, extending only those already known to be frequent. Two
further optimisations keep a very large basket from incurring quadratic cost or skewing one task:

* The largest baskets are encoded as bitmasks instead of being expanded into itemsets. Each is
  assigned a bit, each item's mask marks the baskets that contain it, and an itemset's support in
  those baskets is the bit count of the AND of its items' masks. An item is processed in such a
  basket only if enough larger baskets also contain it for an itemset to reach the minimum support
  from these baskets alone.
* Every other large basket is split into chunks, and each pair of chunks is processed independently.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bit_count,
    bit_or,
    col,
    count,
    count_if,
    desc,
    element_at,
    expr,
    lit,
    sort_array,
    when,
)

from spokehouse.operators.joins import skew_safe_join
from spokehouse.operators.rows import (
    hash_repartition,
    estimate_num_partitions,
    union_all,
)
from spokehouse.sources.scratch import materialize

# Number of baskets that fit in a signed 64-bit mask.
_MASK_BITS = 63

# Target number of itemset occurrences that one task aggregates in memory.
_ITEMSETS_PER_TASK = 1_500_000

# Salt the aggregation of itemsets whose head item occurs in more baskets than this.
_PART_BASKETS = 50_000


def frequent_sets(
    basket_items: DataFrame, min_support: int, max_size: int, chunk_size: int = 128
) -> DataFrame:
    """Return all itemsets of 2 to `max_size` items that occur in at least `min_support` baskets.

    `basket_items` must contain distinct, non-null (`basket`, `item`) pairs, and is read several
    times. The result has the columns `items` (a sorted array) and `support`. `chunk_size` is the
    size above which a basket is treated as large; it does not affect the result.
    """
    occurrences = materialize(
        _get_frequent_entries(basket_items, min_support, chunk_size)
    )
    prefix: list[str] = []
    levels = []
    for size in range(2, max_size + 1):
        next_prefix = [*prefix, _prefix_column(prefix)]
        item_cols = [*next_prefix, "item"]
        num_partitions = estimate_num_partitions(
            basket_items.sparkSession,
            _count_pairs(occurrences, prefix),
            _ITEMSETS_PER_TASK,
        )
        candidates = _extend(occurrences, prefix, min_support)
        frequent = materialize(
            _count_itemsets(candidates, next_prefix, min_support, num_partitions)
        )
        levels.append(
            frequent.select(sort_array(array(*item_cols)).alias("items"), "support")
        )
        if size == max_size or frequent.isEmpty():
            break
        occurrences = materialize(
            _get_extendable_itemsets(occurrences, frequent, prefix, min_support)
        )
        prefix = next_prefix
    return union_all(levels)


def _get_frequent_entries(
    basket_items: DataFrame, min_support: int, chunk_size: int
) -> DataFrame:
    """Return the frequent basket items that seed candidate generation.

    Each row includes its item's `frequency` and `mask`, its basket's number of `chunks`, and
    `is_counted`, which is false if the basket is already covered by the bitmasks.
    """
    basket_sizes = basket_items.groupBy("basket").count()
    large_baskets = materialize(basket_sizes.where(col("count") > chunk_size))
    largest_baskets = (
        large_baskets.orderBy(desc("count"), "basket").limit(_MASK_BITS).collect()
    )
    with_bits = basket_items.withColumn(
        "bit", _basket_bitmask([row.basket for row in largest_baskets])
    )

    item_stats = with_bits.groupBy("item").agg(
        count("*").alias("frequency"), bit_or("bit").alias("mask")
    )
    occurrences = skew_safe_join(
        with_bits, item_stats.where(col("frequency") >= min_support), ["item"]
    )
    pruned = occurrences.where(
        f"bit = 0 OR bit_count(mask & (bit - 1)) + 1 >= {min_support}"
    )
    return skew_safe_join(pruned, large_baskets, ["basket"], "left").selectExpr(
        "basket",
        "item",
        "frequency",
        "mask",
        "bit = 0 AS is_counted",
        f"int(coalesce(ceil(count / {chunk_size}), 1)) AS chunks",
    )


def _basket_bitmask(basket_ids: list) -> Column:
    """Return the bit for the basket's position in `basket_ids` (largest first), or 0 if absent.

    The `isin` guard means most rows need one set lookup instead of a comparison with every ID.
    """
    if not basket_ids:
        return lit(0).cast("bigint")
    basket = col("basket")
    bits = lit([1 << n for n in range(len(basket_ids))])
    bit = element_at(bits, array_position(lit(basket_ids), basket).cast("int"))
    return when(basket.isin(basket_ids), bit).otherwise(0).cast("bigint")


def _prefix_column(prefix: list[str]) -> str:
    return f"item_{len(prefix) + 1}"


def _count_pairs(occurrences: DataFrame, prefix: list[str]) -> int:
    """Return an upper bound on the rows `_extend` generates for baskets outside the bitmask."""
    group_sizes = occurrences.where("is_counted").groupBy("basket", *prefix).count()
    return group_sizes.selectExpr(
        "coalesce(sum(count * (count - 1) DIV 2), 0)"
    ).first()[0]


def _count_itemsets(
    candidates: DataFrame, prefix: list[str], min_support: int, num_partitions: int
) -> DataFrame:
    """Return the candidate itemsets that meet `min_support`, with their `support`.

    Nearly all candidates occur once, so map-side aggregation would only fill memory and spill.
    Repartitioning by prefix instead keeps a basket's itemsets in runs that compress well.
    """
    salt = expr(f"pmod(hash(basket), ceil(head_frequency / {_PART_BASKETS}D))")
    occurrences = candidates.select(
        *prefix,
        when(col("head_frequency") > _PART_BASKETS, salt).alias("part"),
        "is_counted",
        bit_count("mask").alias("masked"),
        "item",
    )
    return (
        occurrences.repartition(num_partitions, *prefix, "part")
        .groupBy(*prefix, "part", "item")
        .agg(count_if("is_counted").alias("counted"), F.max("masked").alias("masked"))
        .where(f"part IS NOT NULL OR counted + masked >= {min_support}")
        .groupBy(*prefix, "item")
        .agg((F.sum("counted") + F.max("masked")).alias("support"))
        .where(col("support") >= min_support)
    )


def _get_extendable_itemsets(
    occurrences: DataFrame, frequent: DataFrame, prefix: list[str], min_support: int
) -> DataFrame:
    """Return the occurrences of `frequent` itemsets that share a prefix with another one.

    Rows that belong to no such itemset are pruned first. The rest get a hashed bitmask of the items
    that may follow them, which filters out most other pairs before the shuffle for the exact check.
    """
    next_prefix = [*prefix, _prefix_column(prefix)]
    shared_prefixes = frequent.groupBy(*next_prefix).count().where("count > 1")
    extendable = materialize(
        skew_safe_join(frequent, shared_prefixes, next_prefix, "semi")
    )
    stack_expr = f"stack(2, {next_prefix[-1]}, shiftleft(1L, hash(item)), item, 0L) AS (item, follower)"
    follower_masks = (
        extendable.selectExpr(*prefix, stack_expr)
        .groupBy(*prefix, "item")
        .agg(bit_or("follower").alias("followers"))
    )
    pruned = materialize(skew_safe_join(occurrences, follower_masks, [*prefix, "item"]))
    prefilter = "x.followers & shiftleft(1L, hash(y.item)) != 0"
    candidates = _extend(pruned, prefix, min_support, prefilter).drop("head_frequency")
    return skew_safe_join(candidates, extendable, [*next_prefix, "item"], "semi")


def _extend(
    occurrences: DataFrame, prefix: list[str], min_support: int, condition: str = "true"
) -> DataFrame:
    """Self-join itemsets on basket and prefix to generate candidates that are one item longer.

    The less frequent of the two last items is appended to the prefix, so a hot item never heads a
    large group. In `condition`, the itemset with that item is aliased `x` and the other `y`.
    """
    # Basket-level columns in the join key keep both sides identical, so they reuse one shuffle.
    join_keys = ["basket", "is_counted", "chunks", *prefix, "low_chunk", "high_chunk"]
    chunked = (
        occurrences.withColumn("chunk", expr("pmod(hash(item), chunks)"))
        .withColumn("other", expr("explode(sequence(0, chunks - 1))"))
        .selectExpr(
            "*",
            "least(chunk, other) AS low_chunk",
            "greatest(chunk, other) AS high_chunk",
        )
    )
    chunked = hash_repartition(chunked.drop("other"), *join_keys)
    pairs = (
        chunked.alias("x")
        .join(chunked.alias("y").hint("merge"), join_keys)
        .where(
            "x.frequency < y.frequency OR (x.frequency = y.frequency AND x.item < y.item)"
        )
        .where("low_chunk = high_chunk OR x.chunk != y.chunk")
        .where(f"is_counted OR bit_count(x.mask & y.mask) >= {min_support}")
        .where(condition)
    )
    return pairs.selectExpr(
        "basket",
        *prefix,
        f"x.item AS {_prefix_column(prefix)}",
        "x.frequency AS head_frequency",
        "y.item",
        "y.frequency",
        "x.mask & y.mask AS mask",
        "is_counted",
        "chunks",
    )
