"""Product category classification from descriptions and attributes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    col,
    count,
    element_at,
    exp,
    explode,
    expr,
    lit,
    log,
    try_divide,
    when,
    zeroifnull,
)

from spokehouse.operators.joins import skew_safe_join
from spokehouse.plans.layers import Layers, Source
from spokehouse.registry import job
from spokehouse.sources.scratch import materialize

CATEGORIES = ("Bikes", "Components", "Clothing", "Accessories")

_CATEGORICAL_COLUMNS = (
    "MakeFlag",
    "Size",
    "SizeUnitMeasureCode",
    "WeightUnitMeasureCode",
)
_NUMERIC_COLUMNS = ("ListPrice", "Weight", "SafetyStockLevel")

# Pseudocount that smooths a feature's per-category frequency towards its overall frequency.
_SMOOTHING = 10

# Log-likelihoods are summed as integer multiples of this step to be independent of row order.
_LOG_STEP = 1e-9


def predict_categories(
    products: DataFrame, categories: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Return `known_category`, `predicted_category` and `confidence` for each product with an ID.

    Uses naive Bayes, which needs only counts. Subtracting each product's own contribution gives
    exact leave-one-out predictions in a single pass. A product's label never leaks into its own
    prediction, so agreement with the known labels measures out-of-sample accuracy.
    """
    category = col("ProductCategoryName")
    product_features = materialize(
        products.dropna(subset=["ProductID"]).select(
            "ProductID",
            when(category.isin(*categories), category).alias("known_category"),
            _extract_features().alias("features"),
        )
    )
    class_counts = dict(product_features.groupBy("known_category").count().collect())
    one_hot = {
        name: col("known_category").eqNullSafe(name).cast("int") for name in categories
    }
    loo_class_counts = {
        name: class_counts.get(name, 0) - one_hot[name] for name in categories
    }

    exploded = product_features.withColumn("feature", explode("features")).drop(
        "features"
    )
    feature_stats = exploded.groupBy("feature").agg(
        (count("*") / max(sum(class_counts.values()), 1)).alias("frequency"),
        array(*[F.sum(one_hot[name]) for name in categories]).alias("holders"),
    )
    loo_feature_counts = {
        name: col("holders")[i] - one_hot[name] for i, name in enumerate(categories)
    }
    in_vocabulary = sum(loo_feature_counts.values()) > 0

    def log_likelihood(name: str) -> Column:
        likelihood = (loo_feature_counts[name] + _SMOOTHING * col("frequency")) / (
            loo_class_counts[name] + _SMOOTHING
        )
        steps = when(
            in_vocabulary, (log(likelihood) / _LOG_STEP).cast("bigint")
        ).otherwise(0)
        return F.sum(steps) * _LOG_STEP

    # log(0) is null in Spark, which rules out a category that no other product has.
    scores = array(
        *[log(loo_class_counts[name]) + log_likelihood(name) for name in categories]
    )
    scored = (
        skew_safe_join(exploded, feature_stats, ["feature"])
        .groupBy("ProductID", "known_category")
        .agg(scores.alias("scores"))
    )
    max_score = array_max("scores")
    best_index = array_position("scores", max_score).cast("int")
    sum_exp = aggregate(
        "scores", lit(0.0), lambda acc, x: acc + zeroifnull(exp(x - max_score))
    )
    return scored.select(
        "ProductID",
        "known_category",
        element_at(lit(list(categories)), best_index).alias("predicted_category"),
        try_divide(lit(1.0), sum_exp).alias("confidence"),
    )


@job
def predict_missing_category(spark: SparkSession, source: Source) -> DataFrame:
    """Predict a category for every product from its description and attributes."""
    return predict_categories(Layers(spark, source).products)


def _extract_features() -> Column:
    """Build an array of description tokens, categorical values and log-binned numeric values."""
    tokens = r"regexp_extract_all(lower(upper(coalesce(ProductDesc, ''))), r'[\p{L}\p{M}]+', 0)"
    categorical = [
        f"concat('{column}=', coalesce(trim(string({column})), ''))"
        for column in _CATEGORICAL_COLUMNS
    ]
    numeric = [
        f"concat_ws('', '{column}~', floor(2 * log2({column})))"
        for column in _NUMERIC_COLUMNS
    ]
    return expr(f"array_union({tokens}, array({', '.join(categorical + numeric)}))")
