"""Reports on the product master: duplicate records, golden records and imputed categories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collate,
    count,
    desc_nulls_last,
    expr,
    min_by,
    regexp_replace,
    struct,
    when,
    zeroifnull,
)

from spokehouse.datasets import PRODUCTS
from spokehouse.functions.money import sum_amounts_or_zero
from spokehouse.functions.products import (
    ATTRIBUTES,
    TIE_BREAKERS,
    count_non_null_columns,
    infer_category,
    preference,
)
from spokehouse.operators.joins import skew_safe_join
from spokehouse.operators.keys import deduplicate_with_counts, find_duplicate_keys
from spokehouse.operators.ordered import OrderedGroups
from spokehouse.operators.rows import repeat_rows
from spokehouse.plans.layers import Layers, Source, fill_missing_product_attributes
from spokehouse.plans.sales import aggregate_measures
from spokehouse.registry import job

_AUDITED_COLUMNS = [
    "ProductNumber",
    "Color",
    "ListPrice",
    "ProductCategoryName",
    "ProductSubCategoryName",
]
_LABEL_COLUMNS = ["Color", "ProductCategoryName", "ProductSubCategoryName"]
_PADDING_PATTERN = r"(?U)\A\s+|(?<!\s)\s+\z"


def rank_duplicate_products(typed_products: DataFrame) -> DataFrame:
    """Rank all records of each duplicated product by `preference`, flagging the first as `kept`.

    Exact duplicates are collapsed before ranking and expanded afterwards, so neither many records
    for one ID nor many copies of one record are concentrated in a single task.
    """
    key_cols = [PRODUCTS.key]
    duplicate_keys = find_duplicate_keys(typed_products, key_cols)
    candidates = skew_safe_join(
        typed_products, duplicate_keys, key_cols, "semi", nulls_match=True
    )
    scored = deduplicate_with_counts(candidates).withColumn(
        "completeness_score", count_non_null_columns(ATTRIBUTES)
    )
    sort_order = [
        desc_nulls_last(column) for column in ["completeness_score", *TIE_BREAKERS]
    ]
    ranked = (
        OrderedGroups.of(scored, key_cols, sort_order)
        .with_running_sums(rows="copies")
        .rows()
    )

    audit_df = ranked.select(
        *key_cols, "completeness_score", *_AUDITED_COLUMNS, "copies", "rows_so_far"
    )
    return (
        repeat_rows(audit_df, times="copies", number="copy")
        .withColumn("preference", expr("int(rows_so_far - copies + copy)"))
        .selectExpr(
            *key_cols,
            "preference",
            "completeness_score",
            "preference = 1 AS kept",
            *_AUDITED_COLUMNS,
        )
    )


def merge_records(typed_products: DataFrame) -> DataFrame:
    """Merge each product's records into one, taking each column's highest-ranked non-null value."""
    best_values = [
        expr(f"max_by({column}, if({column} IS NULL, NULL, _preference))").alias(column)
        for column in ATTRIBUTES
    ]
    return (
        typed_products.dropna(subset=[PRODUCTS.key])
        .withColumn("_preference", preference())
        .groupBy(PRODUCTS.key)
        .agg(
            *best_values,
            count("*").alias("source_rows"),
            F.max("_preference.completeness_score").alias("_best_score"),
        )
        .withColumn(
            "filled_columns", count_non_null_columns(ATTRIBUTES) - col("_best_score")
        )
        .drop("_best_score")
    )


def summarize_category_sources(
    stored_products: DataFrame, sales: DataFrame
) -> DataFrame:
    """Total products, lines and revenue by subcategory, published category and category source."""
    provided = col("ProductCategoryName")
    inferred = infer_category()
    source = (
        when(provided != inferred, "conflict")
        .when(provided.isNotNull(), "given")
        .when(inferred.isNotNull(), "derived")
        .otherwise("unmapped")
    )
    products = fill_missing_product_attributes(
        stored_products.withColumn("category_source", source)
    )
    return (
        products.join(aggregate_measures(sales, PRODUCTS.key), PRODUCTS.key, "left")
        .groupBy("ProductSubCategoryName", "ProductCategoryName", "category_source")
        .agg(
            count("*").alias("product_count"),
            zeroifnull(F.sum("line_count")).alias("line_count"),
            sum_amounts_or_zero("Revenue").alias("Revenue"),
        )
    )


def find_label_variants(products: DataFrame) -> DataFrame:
    """Return labels that differ from a more frequent one only in case, padding or Unicode form.

    Padding is any leading or trailing Unicode whitespace. The most frequent spelling is canonical,
    with ties going to the one that sorts first.
    """
    spellings = (
        products.unpivot([], _LABEL_COLUMNS, "column_name", "spelling")
        .dropna()
        .groupBy("column_name", "spelling")
        .agg(count("*").alias("product_count"))
        .withColumn(
            "label",
            collate(regexp_replace("spelling", _PADDING_PATTERN, ""), "UNICODE_CI"),
        )
    )
    most_frequent = min_by("spelling", struct(-col("product_count"), "spelling"))
    canonical = spellings.groupBy("column_name", "label").agg(
        most_frequent.alias("usual_spelling")
    )
    is_variant = col("spelling") != col("usual_spelling")
    variants = skew_safe_join(
        spellings, canonical, ["column_name", "label"], condition=is_variant
    )
    return variants.drop("label")


@job
def product_duplicate_audit(spark: SparkSession, source: Source) -> DataFrame:
    """List every duplicate product record with its completeness score and whether it is kept."""
    return rank_duplicate_products(Layers(spark, source).typed(PRODUCTS))


@job
def product_golden_record(spark: SparkSession, source: Source) -> DataFrame:
    """Fill nulls in each product's most complete record with values from its other records."""
    return merge_records(Layers(spark, source).typed(PRODUCTS))


@job
def category_fill_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report which categories are given, derived, conflicting or unmapped, with their revenue."""
    layers = Layers(spark, source)
    return summarize_category_sources(layers.stored_products, layers.sales())


@job
def stray_label_spellings(spark: SparkSession, source: Source) -> DataFrame:
    """List label variants such as 'red' and 'Red ' that split one colour or category in reports."""
    return find_label_variants(Layers(spark, source).products)
