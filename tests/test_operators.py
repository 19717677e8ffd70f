"""Tests comparing operators with brute-force versions on inputs with hot keys, ties and nulls."""

import math
import random
import re
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lag, lead, spark_partition_id, struct

from spokehouse.errors import KeyCheckError, MissingColumnsError
from spokehouse.operators.clusters import fit_kmeans, standardize
from spokehouse.operators.components import connected_components
from spokehouse.operators.itemsets import frequent_sets
from spokehouse.operators.joins import as_of_join, skew_safe_join, anti_join_small_batch
from spokehouse.operators.keys import (
    find_orphans,
    require_foreign_key,
    require_unique_key,
)
from spokehouse.operators.ordered import OrderedGroups
from spokehouse.operators.quantiles import exact_percentiles
from spokehouse.operators.ranking import top_n_per_group
from spokehouse.operators.rows import repeat_rows
from spokehouse.operators.schema import require_columns
from tests.support import (
    final_plan,
    create_df,
    ordered,
    physical_plan,
    collect_sorted_rows,
)


@pytest.fixture
def draw():
    return random.Random(11)


def largest_partition_share(df) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_require_columns_is_case_sensitive_and_allows_extra_columns(spark):
    df = create_df(spark, [], "a int, B int, extra int")
    require_columns(df, ["a", "B"], "t")
    with pytest.raises(MissingColumnsError, match="t lacks required columns: c, b"):
        require_columns(df, ["c", "a", "b"], "t")


def test_unique_key_allows_at_most_one_null(spark):
    require_unique_key(create_df(spark, [(1,), (None,)], "k int"), ["k"], "t")
    with pytest.raises(KeyCheckError, match=r"t\(k\): 1 values repeat"):
        require_unique_key(
            create_df(spark, [(1,), (None,), (None,)], "k int"), ["k"], "t"
        )


def test_composite_foreign_key_requires_non_null_match_on_all_columns(spark):
    children = create_df(spark, [(1, 1), (1, 2), (1, 2), (None, 1)], "a int, b int")
    parents = create_df(spark, [(1, 1), (2, 2), (None, 1)], "x int, y int")
    key, parent_key = ["a", "b"], ["x", "y"]
    assert collect_sorted_rows(find_orphans(children, parents, key, parent_key)) == [
        (None, 1),
        (1, 2),
        (1, 2),
    ]
    require_foreign_key(children.where("a = b"), parents, key, "t", parent_key)
    with pytest.raises(KeyCheckError, match="3 rows have no parent"):
        require_foreign_key(children, parents, key, "t", parent_key)
    with pytest.raises(ValueError, match="differ in length"):
        find_orphans(children, parents, key, ["x"])


@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_skew_safe_join_matches_standard_join(spark, how, nulls_match):
    left = create_df(
        spark, [(1, "a"), (1, "b"), (2, "c"), (None, "d")], "k int, l string"
    )
    right = create_df(
        spark, [(1, "x"), (1, "y"), (3, "z"), (None, "w")], "k int, r string"
    )
    join_condition = left.k.eqNullSafe(right.k) if nulls_match else left.k == right.k
    expected = left.join(right, join_condition, how).drop(right.k)
    assert collect_sorted_rows(
        skew_safe_join(left, right, ["k"], how, None, nulls_match)
    ) == collect_sorted_rows(expected)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_skew_safe_join_splits_skewed_partition_unlike_standard_join(
    spark, configure, how
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    ids = spark.range(60_000, numPartitions=8)
    skewed_df = ids.selectExpr("if(id % 3 = 0, id, 0) AS k", "xxhash64(id) AS v")
    totals = spark.range(30_000).groupBy(col("id").alias("k")).count()
    assert "skew=true" in final_plan(
        skew_safe_join(skewed_df, totals, ["k"], how).groupBy("k").max()
    )
    assert "skew=true" not in final_plan(
        skewed_df.join(totals, "k", how).groupBy("k").max()
    )


def test_small_batch_anti_join_does_not_shuffle_large_table(spark):
    batch = create_df(spark, [(-1,), (5,), (None,)], "id long")
    unmatched_df = anti_join_small_batch(batch, spark.range(5_000_000), ["id"])
    assert collect_sorted_rows(unmatched_df) == [(None,), (-1,)]
    assert re.search(r"BroadcastHashJoin .* LeftSemi", final_plan(unmatched_df))


@pytest.mark.parametrize("long_history", [0, 5, 32])
def test_as_of_join_returns_latest_version_on_or_before_date(spark, draw, long_history):
    days = [None, date(1900, 1, 1)]
    days += [date(1969, 9, 1) + timedelta(days=n) for n in range(0, 400, 8)]
    versions = {
        (key, day): draw.random() for key in (1, 2) for day in draw.sample(days, 12)
    }
    versions |= {(3, None): 0.5, (4, days[20]): None, (None, None): 0.25}
    rows = [
        (key, day)
        for key in (1, 2, 3, 4, 5, None)
        for day in [*days, date(2099, 12, 31)]
    ]

    def get_latest_version(key, day):
        start_dates = [
            s for k, s in versions if k == key and (s is None or (day and s <= day))
        ]
        if key is None or not start_dates:
            return None, None
        latest_start = max(start_dates, key=lambda s: s or date.min)
        return latest_start, versions[key, latest_start]

    history = create_df(
        spark, [(*k, v) for k, v in versions.items()], "k int, since date, v double"
    )
    events = create_df(spark, rows, "k int, day date")
    actual = as_of_join(events, history, "k", "day", "since", long_history)
    assert collect_sorted_rows(actual) == ordered(
        (*row, *get_latest_version(*row)) for row in rows
    )


def test_top_n_applies_partial_limit_before_shuffle(spark):
    df = spark.range(0, 100, 1, 4).selectExpr("id % 2 AS k", "id")
    top_n_df = top_n_per_group(df, ["k"], [desc("id")], 2, "rank")
    assert collect_sorted_rows(top_n_df) == [
        (0, 96, 2),
        (0, 98, 1),
        (1, 97, 2),
        (1, 99, 1),
    ]
    assert "row_number(), 2, Partial" in final_plan(top_n_df)


@pytest.mark.parametrize("keys", [["k"], []])
def test_ordered_groups_match_window_functions(spark, many_slices, draw, keys):
    rows = [
        (draw.choice([1, 1, None, None, n]), n, draw.randint(-5, 5)) for n in range(600)
    ]
    df = create_df(spark, rows, "k int, t int, v int")
    actual = (
        OrderedGroups.of(df, keys, ["t"])
        .where("t NOT BETWEEN 100 AND 400")
        .with_running_sums(sum="v")
        .with_previous("previous", "v")
        .with_next("next", "v")
    )
    window = Window.partitionBy(*keys).orderBy("t")
    expected = df.where("t NOT BETWEEN 100 AND 400").select(
        "*",
        F.sum("v").over(window),
        F.sum("v").over(Window.partitionBy(*keys)),
        lag(struct("v")).over(window),
        lead(struct("v")).over(window),
    )
    assert collect_sorted_rows(actual.rows()) == collect_sorted_rows(expected)


def test_ordered_groups_rank_ties_equally_and_split_group_across_partitions(
    spark, many_slices
):
    df = spark.range(4000).selectExpr("1 AS k", "id DIV 4 AS score")
    ranked_df = OrderedGroups.of(df, ["k"], [desc("score")]).with_rank("rank").rows()
    assert collect_sorted_rows(ranked_df) == ordered(
        (1, n // 4, 3997 - n // 4 * 4) for n in range(4000)
    )
    assert largest_partition_share(ranked_df.where("rank > 0")) < 0.6


def test_exact_percentiles_use_nearest_rank(spark, many_slices, draw):
    rows = [
        (draw.choice([1, 1, None, n % 40]), draw.choice([None, 3, n]))
        for n in range(900)
    ]
    groups = defaultdict(list)
    for key, value in rows:
        if value is not None:
            groups[key].append(value)
    percentiles = [1, 50, 99, 100]
    expected = [
        (
            key,
            len(group),
            *[sorted(group)[math.ceil(p * len(group) / 100) - 1] for p in percentiles],
        )
        for key, group in groups.items()
    ]
    actual = exact_percentiles(
        create_df(spark, rows, "k int, v int"), ["k"], "v", percentiles
    )
    assert collect_sorted_rows(actual) == ordered(expected)


def test_repeat_rows_distributes_copies_across_partitions(spark):
    df = create_df(spark, [("a", 1), ("b", 1001)], "name string, times bigint")
    repeated_df = repeat_rows(df, "times", "n", chunk=10)
    assert collect_sorted_rows(repeated_df) == [
        ("a", 1, 1),
        *[("b", 1001, n) for n in range(1, 1002)],
    ]
    assert largest_partition_share(repeated_df) < 0.3


def test_connected_components_handles_chains_stars_and_cycles(spark, draw):
    random_nodes = draw.sample(range(1000, 9000), 40)
    chains = [list(range(-100, 100)), random_nodes, [200, 201, 202, 200]]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])]
    edges += [(300, leaf) for leaf in range(301, 400)] + [
        (500, 500),
        (501, None),
        (1, 0),
    ]
    components = defaultdict(set)
    for node, component in collect_sorted_rows(
        connected_components(create_df(spark, edges, "a long, b long"))
    ):
        components[component].add(node)
    expected = [*map(set, chains), set(range(300, 400))]
    assert sorted(components.values(), key=min) == sorted(expected, key=min)


def test_star_graph_centered_on_min_node_converges_in_one_step(spark):
    components = connected_components(
        spark.range(1, 50_000).selectExpr("id AS a", "0L AS b")
    )
    assert physical_plan(components).count("Generate explode") == 1
    assert collect_sorted_rows(components.groupBy("component").count()) == [(0, 50_000)]


@pytest.mark.parametrize("chunk_size", [2, 8, 100], ids=["tiles", "masks", "neither"])
def test_frequent_sets_match_brute_force_enumeration(spark, draw, chunk_size):
    baskets = [draw.sample(range(14), draw.randint(1, 7)) for _ in range(130)]
    baskets += [draw.sample(range(22), 15) for _ in range(7)]
    counts = Counter(
        s for b in baskets for n in (2, 3, 4) for s in combinations(sorted(b), n)
    )
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    itemsets = frequent_sets(
        create_df(spark, rows, "basket long, item long"), 4, 4, chunk_size
    )
    assert collect_sorted_rows(itemsets) == sorted(
        (list(items), n) for items, n in counts.items() if n >= 4
    )


def test_frequent_sets_avoid_pair_explosion_on_large_baskets(spark):
    large_baskets = spark.range(200_000).selectExpr(
        "explode(array(-1L, -2L)) AS basket", "id AS item"
    )
    small_baskets = spark.range(200_000).selectExpr("id DIV 2 AS basket", "id AS item")
    itemsets = frequent_sets(
        large_baskets.union(small_baskets), min_support=3, max_size=2
    )
    assert collect_sorted_rows(itemsets.groupBy("support").count()) == [(3, 100_000)]


@pytest.mark.parametrize("distinct", [1, 3, 5, 6])
def test_kmeans_has_no_empty_clusters_given_enough_distinct_points(spark, distinct):
    values = [0.0] * 200 + [1e-3, 2e-3, 3e-3, 50.0, 51.0][: distinct - 1]
    df = create_df(spark, [(value, 4.0) for value in values], "a double, b double")
    points = standardize(df, x=col("a"), y=col("b"))
    assignments = set(
        collect_sorted_rows(points.select("a", fit_kmeans(points, ["x", "y"], k=5)))
    )
    assert len(assignments) == distinct
    assert {cluster for _, cluster in assignments} == set(range(min(distinct, 5)))


def test_kmeans_raises_instead_of_looping_on_precision_loss(spark):
    points = create_df(spark, [(1e15 + 1,), (1e15 + 2,)], "x double")
    with pytest.raises(ArithmeticError, match="stopped improving"):
        fit_kmeans(points, ["x"], k=2)
