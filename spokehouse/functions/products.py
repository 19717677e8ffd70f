"""Product master rules for deduplicating records and filling missing values."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, struct, when

from spokehouse.datasets import PRODUCTS

# Published in place of a missing product color.
DEFAULT_COLOR = "N/A"

# Lookups for inferring the category from the subcategory: exact match first, then substring match.
SUBCATEGORIES_BY_CATEGORY = {
    "Clothing": ("Gloves", "Shorts", "Socks", "Tights", "Vests"),
    "Accessories": ("Locks", "Lights", "Headsets", "Helmets", "Pedals", "Pumps"),
    "Components": ("Wheels", "Saddles"),
}
CATEGORY_BY_NAME_PART = {"Frames": "Components"}

ATTRIBUTES = [column for column in PRODUCTS.columns if column != PRODUCTS.key]

# Tie-breakers for equally complete records. Using every attribute makes the result deterministic.
_FIRST_TIE_BREAKERS = ["ProductCategoryName", "ProductSubCategoryName", "ProductNumber"]
TIE_BREAKERS = _FIRST_TIE_BREAKERS + [
    c for c in ATTRIBUTES if c not in _FIRST_TIE_BREAKERS
]


def count_non_null_columns(columns: Sequence[str]) -> Column:
    """Count the non-null values across the given columns in each row."""
    return expr(" + ".join(f"int(`{column}` IS NOT NULL)" for column in columns))


def preference() -> Column:
    """Return a struct of typed product attributes that sorts highest for the preferred record.

    Structs compare field by field with nulls first, so `max` selects a product's most complete
    record, and partial aggregation does most of the work before the shuffle.
    """
    return struct(
        count_non_null_columns(ATTRIBUTES).alias("completeness_score"), *TIE_BREAKERS
    )


def infer_category() -> Column:
    """Return the category inferred from the subcategory, or null. Case and whitespace matter."""
    subcategory = col("ProductSubCategoryName")
    exact_matches = [
        when(subcategory.isin(*names), category)
        for category, names in SUBCATEGORIES_BY_CATEGORY.items()
    ]
    substring_matches = [
        when(subcategory.contains(substring), category)
        for substring, category in CATEGORY_BY_NAME_PART.items()
    ]
    return coalesce(*exact_matches, *substring_matches)
