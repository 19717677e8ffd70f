"""Recommendations of products that each customer has not yet purchased.

Each product in a customer's history contributes weighted votes to candidates from two signals:

* *Popularity*: the candidate's share of all recent purchases, plus its share of the category when
  both products are in the same category.
* *Co-purchase*: the fraction of the purchased product's orders that also contain the candidate.

A candidate's score is the greater of its two vote totals. Each product appears in two popularity
rankings, identified by the `shelf` column: one for its category and one for all products.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    lit,
    percentile,
    zeroifnull,
)

from spokehouse.concurrency import run_concurrently
from spokehouse.functions.dates import month_index
from spokehouse.operators.itemsets import frequent_sets
from spokehouse.operators.joins import skew_safe_join, semi_join
from spokehouse.operators.ordered import OrderedGroups
from spokehouse.operators.ranking import top_n_per_group
from spokehouse.operators.rows import (
    repeat_rows,
    hash_repartition,
    estimate_num_partitions,
)
from spokehouse.plans.layers import Layers, Source
from spokehouse.plans.sales import order_month
from spokehouse.registry import job
from spokehouse.sources.scratch import materialize

# Half-life of the exponential decay applied to purchase weights.
_HALF_LIFE_MONTHS = 12

# Minimum support (in orders) and confidence for an association rule.
_MIN_SHARED_ORDERS = 3
_MIN_CONFIDENCE = 0.05

# Pseudocount added to the denominator to avoid inflated confidence for rarely sold products.
_DAMPING_ORDERS = 20

# Weight of the co-purchase signal, relative to a popularity weight of 1.
_CO_PURCHASE_WEIGHT = 0.3

# Maximum number of top-ranked rows to broadcast, across all rankings.
_FRONT_ROWS = 20_000

# Approximate number of votes that one task aggregates in memory.
_VOTES_PER_TASK = 1_000_000

_ALL_PRODUCTS = "*"
_POPULARITY_VOTES_SQL = "voters * overall_share + shelf_voters * shelf_share"
_CUSTOMER_PRODUCT_KEY = ["CustomerID", "ProductID"]


def recommend(monthly_sales: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """Return the `n` highest-scoring known products that each customer has never ordered.

    Each customer's votes are generated, aggregated and ranked in one task. Only customers with
    enough products to exhaust the broadcast part of a ranking are distributed across tasks.
    """
    spark = monthly_sales.sparkSession
    owned, purchases, basket_items = _aggregate_purchase_history(monthly_sales)

    def build_rankings_and_lookups() -> tuple[DataFrame, DataFrame]:
        rankings = materialize(_build_popularity_rankings(purchases, products))
        return rankings, materialize(_build_ranking_lookups(owned, rankings, n))

    (rankings, lookups), rules = run_concurrently(
        spark,
        build_rankings_and_lookups,
        lambda: materialize(_find_association_rules(basket_items)),
    )
    rules = materialize(
        semi_join(rules, rankings.selectExpr("ProductID AS partner"), ["partner"])
    )
    broadcast_depth = _FRONT_ROWS // max(1, rankings.where("place = 1").count())
    is_large = col("voters") + n > broadcast_depth
    large_customers = materialize(
        lookups.where(is_large).select("CustomerID").distinct()
    )
    small_owned, large_owned = (
        skew_safe_join(owned, large_customers, ["CustomerID"], how)
        for how in ("anti", "semi")
    )

    (num_popularity_votes,) = (
        lookups.where(~is_large).select(zeroifnull(F.sum("depth"))).first()
    )
    (num_rule_votes,) = rules.select(zeroifnull(F.sum("orders"))).first()
    num_partitions = estimate_num_partitions(
        spark, num_popularity_votes + num_rule_votes, _VOTES_PER_TASK
    )
    top_ranked = rankings.where(col("place") <= broadcast_depth)
    top_n = _rank(
        _aggregate_votes_by_customer(
            small_owned, lookups.where(~is_large), top_ranked, rules, num_partitions
        ),
        n,
    )
    if large_customers.isEmpty():
        return top_n
    large_totals = _aggregate_votes_by_pair(
        large_owned, lookups.where(is_large), rankings, rules, broadcast_depth, n
    )
    return top_n.unionByName(_rank(large_totals, n))


@job
def product_recommendations(
    spark: SparkSession, source: Source, n: int = 10
) -> DataFrame:
    """Recommend `n` unpurchased products to each customer, with a reason for each."""
    layers = Layers(spark, source)
    return recommend(layers.sales("CustomerID", order_month()), layers.products, n)


def _aggregate_purchase_history(
    monthly_sales: DataFrame,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return distinct customer-product pairs, purchases with their month, and basket items."""
    sales = materialize(
        monthly_sales.select(
            "SalesOrderID",
            *_CUSTOMER_PRODUCT_KEY,
            month_index("order_month").cast("bigint").alias("month"),
            expr("OrderQty > 0 AND ProductID IS NOT NULL").alias("is_purchase"),
        )
    )
    purchases = sales.where("is_purchase")
    num_partitions = estimate_num_partitions(
        sales.sparkSession, sales.count(), _VOTES_PER_TASK
    )
    owned = (
        sales.where("CustomerID IS NOT NULL")
        .select(_CUSTOMER_PRODUCT_KEY)
        .repartition(num_partitions, *_CUSTOMER_PRODUCT_KEY)
    )
    basket_items = purchases.selectExpr("SalesOrderID AS basket", "ProductID AS item")
    owned, basket_items = run_concurrently(
        sales.sparkSession,
        lambda: materialize(
            owned.distinct().sortWithinPartitions(_CUSTOMER_PRODUCT_KEY)
        ),
        lambda: materialize(
            basket_items.repartition(num_partitions, "basket").distinct()
        ),
    )
    return owned, purchases.select("month", "ProductID"), basket_items


def _build_popularity_rankings(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Rank purchased products overall and by category, with their recency-weighted shares."""
    months = materialize(purchases.groupBy("month").count())
    # Use the 99th percentile because the latest month may be a placeholder far in the future.
    (as_of_month,) = months.select(
        zeroifnull(percentile("month", 0.99, col("count")))
    ).first()
    age = expr(
        f"least(greatest({as_of_month}D - coalesce(month, 0), 0) / {_HALF_LIFE_MONTHS}, 10)"
    )
    weights = months.select(
        "month", (F.pow(0.5, age) * 100_000).cast("bigint").alias("weight")
    )
    weighted = skew_safe_join(
        purchases, broadcast(weights), ["month"], nulls_match=True
    )
    category_key = concat_ws(":", lit("category"), "ProductCategoryName")
    ranking_key = explode(array(lit(_ALL_PRODUCTS), category_key)).alias("shelf")
    popularity = weighted.groupBy("ProductID").agg(F.sum("weight").alias("weight"))
    keyed_popularity = popularity.join(
        products.select("ProductID", ranking_key), "ProductID"
    )

    ranked = OrderedGroups.of(
        keyed_popularity, ["shelf"], [desc("weight"), "ProductID"]
    )
    (total_weight,) = (
        ranked.rows()
        .where(col("shelf") == _ALL_PRODUCTS)
        .select(F.sum("weight"))
        .first()
    )
    return (
        ranked.with_running_sums(weight="weight", products=lit(1))
        .rows()
        .select(
            "shelf",
            "ProductID",
            col("products_so_far").alias("place"),
            (col("weight") / col("weight_total")).alias("shelf_share"),
            (col("weight") / lit(total_weight)).alias("overall_share"),
        )
    )


def _find_association_rules(basket_items: DataFrame) -> DataFrame:
    """Return each product's frequently co-purchased `partner` products with their `confidence`.

    Confidence is a decimal so that its sums are independent of row order. `orders` is the number
    of orders containing the antecedent product.
    """
    pairs = frequent_sets(basket_items, _MIN_SHARED_ORDERS, max_size=2).selectExpr(
        "stack(2, items[0], items[1], items[1], items[0]) AS (item, partner)", "support"
    )
    confidence = (col("support") / (col("count") + _DAMPING_ORDERS)).cast(
        "decimal(8,7)"
    )
    return (
        skew_safe_join(pairs, basket_items.groupBy("item").count(), ["item"])
        .withColumn("confidence", confidence)
        .selectExpr("item AS ProductID", "partner", "confidence", "count AS orders")
        .where(col("confidence") >= _MIN_CONFIDENCE)
    )


def _build_ranking_lookups(owned: DataFrame, rankings: DataFrame, n: int) -> DataFrame:
    """Return the product count (`voters`) and search `depth` for each customer and ranking.

    This avoids a customer-product cross join. If a customer owns k products in a ranking, its top
    n + k contain n unpurchased products, and no lower-ranked product can outscore those.
    """
    customers = owned.groupBy("CustomerID").agg(count("*").alias("voters"))
    overall = customers.selectExpr(
        "*",
        f"'{_ALL_PRODUCTS}' AS shelf",
        "0L AS shelf_voters",
        f"voters + {n} AS depth",
    )
    by_category = (
        skew_safe_join(
            owned, rankings.where(col("shelf") != _ALL_PRODUCTS), ["ProductID"]
        )
        .groupBy("CustomerID", "shelf")
        .agg(count("*").alias("shelf_voters"), (count("*") + n).alias("depth"))
        .join(customers, "CustomerID")
    )
    return overall.unionByName(by_category)


def _aggregate_votes_by_customer(
    owned: DataFrame,
    lookups: DataFrame,
    top_ranked: DataFrame,
    rules: DataFrame,
    num_partitions: int,
) -> DataFrame:
    """Aggregate `best_seller` and `together` votes for unpurchased products, by customer partition.

    Lookups must stay within `top_ranked`. Each is shuffled as a single row and exploded into votes
    only in the task that aggregates them.
    """
    candidates = (
        top_ranked.select("ProductID").union(rules.select("partner")).distinct()
    )
    # A self-link has null confidence and flags a candidate that the customer already owns.
    links = rules.drop("orders").unionByName(
        candidates.withColumn("partner", col("ProductID")), allowMissingColumns=True
    )
    linked = skew_safe_join(owned, links.hint("merge"), ["ProductID"]).drop("ProductID")
    votes = (
        linked.unionByName(lookups, allowMissingColumns=True)
        .repartition(num_partitions, "CustomerID")
        .withColumn("place", expr("explode_outer(sequence(1L, depth))"))
        .join(broadcast(top_ranked), ["shelf", "place"], "left")
        .withColumn("ProductID", coalesce("partner", "ProductID"))
        .where("ProductID IS NOT NULL")
    )
    vote_totals = votes.groupBy(*_CUSTOMER_PRODUCT_KEY).agg(
        F.max(expr(_POPULARITY_VOTES_SQL)).alias("best_seller"),
        (F.sum("confidence") * _CO_PURCHASE_WEIGHT).alias("together"),
        expr("bool_or(partner IS NOT NULL AND confidence IS NULL)").alias("is_owned"),
    )
    return vote_totals.where("NOT is_owned")


def _aggregate_votes_by_pair(
    owned: DataFrame,
    lookups: DataFrame,
    rankings: DataFrame,
    rules: DataFrame,
    broadcast_depth: int,
    n: int,
) -> DataFrame:
    """Aggregate votes for customers of any size, keeping only potential top-`n` products."""
    votes = _join_top_ranked_products(lookups, rankings, broadcast_depth).selectExpr(
        *_CUSTOMER_PRODUCT_KEY, f"{_POPULARITY_VOTES_SQL} AS votes"
    )
    unpurchased = _sum_votes_for_unpurchased(
        votes, owned, F.max("votes").alias("best_seller")
    )
    best_sellers = materialize(
        top_n_per_group(
            unpurchased, ["CustomerID"], [desc("best_seller"), "ProductID"], n, "rank"
        )
    )
    thresholds = best_sellers.where(col("rank") == n).selectExpr(
        "CustomerID", "best_seller AS bar"
    )
    return (
        best_sellers.unionByName(
            _score_co_purchase_candidates(owned, thresholds, rules),
            allowMissingColumns=True,
        )
        .groupBy(*_CUSTOMER_PRODUCT_KEY)
        .agg(*[F.max(name).alias(name) for name in ("best_seller", "together")])
    )


def _rank(vote_totals: DataFrame, n: int) -> DataFrame:
    scored = vote_totals.withColumn("alone", zeroifnull("best_seller")).selectExpr(
        *_CUSTOMER_PRODUCT_KEY,
        "greatest(alone, together) AS score",
        "together > alone AS is_partner",
    )
    top_n = top_n_per_group(
        scored, ["CustomerID"], [desc("score"), "ProductID"], n, "rank"
    )
    reason = "if(is_partner, 'bought_together', 'best_seller') AS reason"
    return top_n.selectExpr("CustomerID", "rank", "ProductID", "score", reason)


def _join_top_ranked_products(
    lookups: DataFrame, rankings: DataFrame, broadcast_depth: int
) -> DataFrame:
    """Join each lookup to the top `depth` products in its ranking.

    Every customer needs the same few top-ranked rows, so these are broadcast to avoid hot keys.
    Only the rarer lookups that exceed `broadcast_depth` need a shuffle join.
    """
    ranks = expr(f"explode(sequence(1L, least(depth, {max(broadcast_depth, 1)})))")
    top_ranked = broadcast(rankings.where(col("place") <= broadcast_depth))
    head = (
        hash_repartition(lookups, "CustomerID")
        .withColumn("place", ranks)
        .join(top_ranked, ["shelf", "place"])
    )

    deep_lookups = lookups.withColumn("depth", col("depth") - broadcast_depth).where(
        "depth > 0"
    )
    tail = repeat_rows(deep_lookups, "depth", "place").withColumn(
        "place", col("place") + broadcast_depth
    )
    return head.unionByName(skew_safe_join(tail, rankings, ["shelf", "place"]))


def _score_co_purchase_candidates(
    owned: DataFrame, thresholds: DataFrame, rules: DataFrame
) -> DataFrame:
    """Return unpurchased products whose `together` score meets the popularity threshold (`bar`).

    Candidates whose upper bound over all rules is below the threshold are pruned in the join.
    """
    score = F.sum("confidence") * _CO_PURCHASE_WEIGHT
    upper_bounds = rules.groupBy("partner").agg(score.alias("ceiling"))
    with_thresholds = skew_safe_join(owned, thresholds, ["CustomerID"], "left").fillna(
        0.0, "bar"
    )
    votes = skew_safe_join(
        with_thresholds,
        skew_safe_join(rules, upper_bounds, ["partner"]),
        ["ProductID"],
        condition=col("ceiling") >= col("bar"),
    ).selectExpr("CustomerID", "partner AS ProductID", "confidence", "bar")
    unpurchased = _sum_votes_for_unpurchased(
        votes, owned, score.alias("together"), F.max("bar").alias("bar")
    )
    return unpurchased.where("together >= bar").drop("bar")


def _sum_votes_for_unpurchased(
    votes: DataFrame, owned: DataFrame, *aggregates: Column
) -> DataFrame:
    """Aggregate votes per customer and product, excluding products the customer already owns."""
    flagged = votes.unionByName(
        owned.withColumn("is_owned", lit(True)), allowMissingColumns=True
    )
    totals = flagged.groupBy(*_CUSTOMER_PRODUCT_KEY).agg(
        *aggregates, F.max("is_owned").alias("is_owned")
    )
    return totals.where("is_owned IS NULL").drop("is_owned")
