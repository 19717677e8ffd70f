"""Order lead time prediction from features available on the order date."""

from datetime import date

from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat,
    greatest,
    least,
    lit,
    median,
    percentile,
)

from spokehouse.functions.dates import lead_time
from spokehouse.plans.layers import Layers, Source, join_products
from spokehouse.registry import job
from spokehouse.sources.scratch import materialize

_PRODUCT_FEATURE_COLUMNS = ("ProductCategoryName", "ProductSubCategoryName", "MakeFlag")


def build_order_features(
    headers: DataFrame, lines: DataFrame, products: DataFrame, hash_slots: int = 512
) -> DataFrame:
    """Return each published order's dates, `actual_days` and the `features` known at order time.

    Features are the channel, month, weekday, order size, share of lines made in house, and product
    attributes of all lines. Categorical values are hashed into `hash_slots` features, which bounds
    the model and row sizes; values that collide share a weight.
    """

    def hash_feature(expr: str) -> Column:
        return F.expr(f"pmod(hash('{expr}', {expr}), {hash_slots * 64})")

    header_features = headers.groupBy("SalesOrderID").agg(
        F.min("OrderDate").alias("OrderDate"),
        F.max("ShipDate").alias("ShipDate"),
        F.max("OnlineOrderFlag").alias("channel"),
    )
    line_features = (
        join_products(lines, products, _PRODUCT_FEATURE_COLUMNS)
        .groupBy("SalesOrderID")
        .agg(
            F.expr("log1p(sum(greatest(OrderQty, 0)))").alias("log_units"),
            F.expr("count_if(MakeFlag) / count(*)").alias("made_share"),
            concat(
                *[collect_set(hash_feature(c)) for c in _PRODUCT_FEATURE_COLUMNS]
            ).alias("kinds"),
        )
    )
    header_hashes = array(
        *map(hash_feature, ["channel", "month(OrderDate)", "weekday(OrderDate)"])
    )
    orders = header_features.join(line_features, "SalesOrderID").withColumns(
        {"actual_days": lead_time(), "labels": concat(header_hashes, "kinds")}
    )
    hasher = HashingTF(
        inputCol="labels", outputCol="present", numFeatures=hash_slots, binary=True
    )
    assembler = VectorAssembler(
        inputCols=["present", "log_units", "made_share"], outputCol="features"
    )
    assembled = assembler.transform(hasher.transform(orders))
    return assembled.select(
        "SalesOrderID", "OrderDate", "ShipDate", "actual_days", "features"
    )


def predict_lead_times(
    order_features: DataFrame, cutoff: date, label_percentile: float = 0.95
) -> DataFrame:
    """Train on orders placed and shipped before `cutoff`, and predict those placed on or after it.

    Fits a ridge regression in one pass. Labels are capped at `label_percentile` so placeholder
    dates do not dominate the fit; 1 disables the cap. Lead times are skewed, so predictions are
    shifted by the median residual, which minimises mean absolute error. Predictions are null only
    when there is no training data.
    """
    features_df = materialize(order_features)
    train_df = features_df.where(
        (col("OrderDate") < cutoff) & (col("ShipDate") < cutoff)
    )
    test_df = features_df.where(col("OrderDate") >= cutoff)

    predicted = lit(None).cast("double")
    # Both exact percentiles store one count per distinct number of days, not one value per order.
    (label_cap,) = train_df.select(percentile("actual_days", label_percentile)).first()
    if label_cap is not None:
        labelled = train_df.withColumn("label", least("actual_days", lit(label_cap)))
        model = LinearRegression(solver="normal", regParam=0.01).fit(labelled)
        residuals = model.transform(labelled).selectExpr(
            "round(label - prediction, 1) AS error"
        )
        (median_residual,) = residuals.select(median("error")).first()
        test_df = model.transform(test_df)
        predicted = F.round(greatest(col("prediction") + median_residual, lit(0.0)), 2)
    return test_df.select(
        "SalesOrderID", "OrderDate", "actual_days", predicted.alias("predicted_days")
    )


@job
def predict_lead_time(
    spark: SparkSession,
    source: Source,
    cutoff: date = date(2025, 1, 1),
    hash_slots: int = 512,
    label_percentile: float = 0.95,
) -> DataFrame:
    """Predict lead times for orders placed on or after `cutoff`, alongside actuals."""
    layers = Layers(spark, source)
    order_features = build_order_features(
        layers.headers, layers.lines, layers.products, hash_slots
    )
    return predict_lead_times(order_features, cutoff, label_percentile)
