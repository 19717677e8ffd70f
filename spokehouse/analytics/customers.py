"""Customer reports: RFM scores, cohort retention and shared-account groups."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    lit,
    trunc,
    unix_date,
)

from spokehouse.functions.dates import month_index
from spokehouse.functions.money import sum_amounts_or_zero
from spokehouse.operators.components import connected_components
from spokehouse.operators.joins import skew_safe_join
from spokehouse.operators.quantiles import exact_percentiles
from spokehouse.plans.layers import Layers, Source
from spokehouse.registry import job
from spokehouse.sources.scratch import materialize

# The SQL expression behind each score, signed so that higher is better.
_SCORES = {
    "recency_score": "-recency_days",
    "frequency_score": "order_count",
    "revenue_score": "Revenue",
}
_QUINTILES = (20, 40, 60, 80)


def summarize_customers(daily_sales: DataFrame) -> DataFrame:
    """Compute `order_count`, `Revenue` and `recency_days` per customer from dated order lines.

    Recency is relative to the latest order date across all customers.
    """
    customers = materialize(
        daily_sales.dropna(subset=["CustomerID", "OrderDate"])
        .groupBy("CustomerID")
        .agg(
            F.max(unix_date("OrderDate")).alias("last_day"),
            count_distinct("SalesOrderID").alias("order_count"),
            sum_amounts_or_zero("Revenue").alias("Revenue"),
        )
    )
    (latest_order_day,) = customers.select(F.max("last_day")).first()
    recency = (
        (lit(latest_order_day) - col("last_day")).cast("int").alias("recency_days")
    )
    return customers.select("CustomerID", recency, "order_count", "Revenue")


def score_customers(customers: DataFrame) -> DataFrame:
    """Add three RFM scores: 1, plus 1 for each full 20% of customers that rank strictly lower.

    A value outranks k fifths of the customers if and only if it exceeds the k-th quintile. Twelve
    exact percentiles therefore determine all scores, without sorting or joining the customers.
    """
    measures = customers.selectExpr(
        *[f"{measure} AS {name}" for name, measure in _SCORES.items()]
    )
    unpivoted = measures.unpivot([], list(_SCORES), "score", "value")
    quintiles = exact_percentiles(unpivoted, ["score"], "value", _QUINTILES).drop(
        "row_count"
    )
    cutoffs_by_score = {score: cutoffs for score, *cutoffs in quintiles.collect()}

    scores = {}
    for name, measure in _SCORES.items():
        above_cutoff_flags = [
            (expr(measure) > cutoff).cast("int")
            for cutoff in cutoffs_by_score.get(name, [])
        ]
        scores[name] = sum(above_cutoff_flags, lit(1))
    return customers.withColumns(scores)


def build_cohort_retention(headers: DataFrame) -> DataFrame:
    """Compute monthly active customers and retention, with cohorts defined by first order month."""
    active_months = (
        headers.dropna(subset=["CustomerID", "OrderDate"])
        .select("CustomerID", trunc("OrderDate", "month").alias("month"))
        .distinct()
    )
    # Both windows have one row per month, so partition size is bounded by the date range.
    first_month = F.min("month").over(Window.partitionBy("CustomerID"))
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    months_since = month_index("month") - month_index("cohort_month")
    return (
        active_months.withColumn("cohort_month", first_month)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(count("*").alias("active_customers"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", col("active_customers") / col("cohort_size"))
    )


def group_by_account(headers: DataFrame) -> DataFrame:
    """Group customers into connected components based on shared billing accounts.

    An account's holder is its customer with the lowest id, and its other customers are linked only
    to that holder. An account with n customers thus needs n - 1 edges rather than one per pair.
    """
    customer_accounts = (
        headers.dropna(subset=["CustomerID"])
        .select("CustomerID", "AccountNumber")
        .distinct()
    )
    holders = headers.groupBy("AccountNumber").agg(F.min("CustomerID").alias("holder"))
    with_holder = skew_safe_join(customer_accounts, holders, ["AccountNumber"], "left")
    edges = materialize(with_holder.select("CustomerID", "holder"))

    components = connected_components(edges.toDF("a", "b")).toDF(
        "CustomerID", "component"
    )
    members = materialize(
        edges.groupBy("CustomerID")
        .agg(expr("count_if(CustomerID = holder)").alias("accounts_held"))
        .join(components, "CustomerID", "left")
        .withColumn("component", coalesce("component", "CustomerID"))
    )
    groups = members.groupBy("component").agg(
        F.min("CustomerID").alias("group_id"),
        count("*").alias("group_customers"),
        F.sum("accounts_held").alias("group_accounts"),
    )
    return skew_safe_join(members, groups, ["component"]).drop(
        "component", "accounts_held"
    )


@job
def customer_value_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Score every customer from 1 to 5 on recency, number of orders and revenue."""
    sales = Layers(spark, source).order_sales("CustomerID", "OrderDate")
    return score_customers(summarize_customers(sales))


@job
def customer_cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Count the customers in each monthly acquisition cohort who order again in later months."""
    return build_cohort_retention(Layers(spark, source).headers)


@job
def customer_account_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group the customers who share billing accounts, directly or through other customers."""
    return group_by_account(Layers(spark, source).headers)
