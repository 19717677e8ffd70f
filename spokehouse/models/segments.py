"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, log1p

from spokehouse.analytics.customers import summarize_customers
from spokehouse.operators.clusters import fit_kmeans, standardize
from spokehouse.plans.layers import Layers, Source
from spokehouse.registry import job


def segment_customers(customers: DataFrame, num_segments: int = 5) -> DataFrame:
    """Add each customer's `segment`, numbered from the lowest revenue to the highest.

    Revenue, order count and recency are log-transformed and standardised so that a few very large
    customers do not form their own segments.
    """
    features = {
        "_revenue": expr("log1p(greatest(Revenue, 0))"),
        "_orders": log1p("order_count"),
        "_recency": log1p("recency_days"),
    }
    scaled = standardize(customers, **features)
    segment = fit_kmeans(scaled, list(features), num_segments)
    return scaled.withColumn("segment", segment).drop(*features)


@job
def customer_segments(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster the customers into five segments by recency, number of orders and revenue."""
    sales = Layers(spark, source).order_sales("CustomerID", "OrderDate")
    return segment_customers(summarize_customers(sales))
