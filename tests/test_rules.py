"""Tests for the load's business rules, using small synthetic inputs and hand-computed results."""

from decimal import Decimal

import pytest

from spokehouse.datasets import LINES
from spokehouse.plans.analysis import avg_leadtime_by_category, top_color_by_year
from spokehouse.plans.layers import Layers
from spokehouse.quality.products import stray_label_spellings
from tests.support import collect_sorted_rows
from tests.tables import write_tables

CATEGORY = "ProductCategoryName"
SUBCATEGORY = "ProductSubCategoryName"


@pytest.fixture
def layers_of(spark, tmp_path):
    return lambda **tables: Layers(spark, write_tables(tmp_path, **tables))


def line(
    order_id: int, product_id: int | None, price: int | None, quantity: int = 1
) -> dict:
    values = [order_id, None, quantity, product_id, price, 0]
    return {
        name: str(value)
        for name, value in zip(LINES.columns, values)
        if value is not None
    }


def test_product_deduplication_keeps_most_complete_record_without_merging(layers_of):
    products = [
        {
            "ProductID": "7",
            "Color": "Red",
            "Size": " ",
            "ListPrice": "$5",
            "MakeFlag": "maybe",
        },
        {"ProductID": "007", "Size": "M", "Weight": "2"},
        {"ProductID": None, "Size": "S"},
        {"ProductID": "n/a", "Color": "Blue", "Size": "L"},
    ]
    stored_df = layers_of(products=products).stored_products.select(
        "ProductID", "Color", "Size"
    )
    assert collect_sorted_rows(stored_df) == [(None, "Blue", "L"), (7, None, "M")]


def test_deduplication_breaks_ties_by_category_subcategory_number_then_other_columns(
    layers_of,
):
    duplicate_pairs = [
        ({CATEGORY: "A"}, {SUBCATEGORY: "Z"}),
        ({SUBCATEGORY: "A"}, {"ProductNumber": "Z"}),
        (
            {"ProductNumber": "a", "ProductDesc": "A"},
            {"ProductNumber": "Z", "ProductDesc": "Z"},
        ),
        ({"MakeFlag": "1"}, {"MakeFlag": "no"}),
        ({"ListPrice": "10"}, {"ListPrice": "9"}),
    ]
    products = [
        record | {"ProductID": str(product_id), "WeightUnitMeasureCode": label}
        for product_id, pair in enumerate(duplicate_pairs)
        for record, label in zip(pair, ("kept", "lost"))
    ]
    stored_df = layers_of(products=products).stored_products
    assert collect_sorted_rows(stored_df.select("WeightUnitMeasureCode")) == [
        ("kept",)
    ] * len(duplicate_pairs)


def test_publishing_fills_missing_values_and_preserves_existing_values(layers_of):
    products = [
        {"ProductID": "1", "Color": "  ", CATEGORY: " ", SUBCATEGORY: "Road Frames"},
        {"ProductID": "2", "Color": "Red ", CATEGORY: "Bikes", SUBCATEGORY: "Gloves"},
        {"ProductID": "3", SUBCATEGORY: "Chains"},
    ]
    published_df = layers_of(products=products).products.select(
        "ProductID", "Color", CATEGORY
    )
    assert collect_sorted_rows(published_df) == [
        (1, "N/A", "Components"),
        (2, "Red ", "Bikes"),
        (3, "N/A", None),
    ]


def test_line_is_published_once_per_matching_header_and_null_keys_never_match(
    layers_of,
):
    headers = [{"SalesOrderID": "1", "Freight": f} for f in ("2", "3")] + [
        {"Freight": "4"}
    ]
    lines = [line(1, 5, price=10), line(2, 5, price=20), {"UnitPrice": "30"}]
    orders = layers_of(sales_order_header=headers, sales_order_detail=lines).orders
    assert collect_sorted_rows(orders.select("UnitPrice", "TotalOrderFreight")) == [
        (10, 2),
        (10, 3),
    ]


def test_top_color_handles_ties_unknown_products_and_null_prices(spark, tmp_path):
    red, blue, no_color, unknown = 1, 2, 3, 4
    colors = {red: "Red", blue: "Blue", no_color: None}
    dates = {1: "2021-05", 2: "2022-05", 3: "2023-05", 4: "never"}
    folder = write_tables(
        tmp_path,
        products=[{"ProductID": str(n), "Color": color} for n, color in colors.items()],
        sales_order_header=[
            {"SalesOrderID": str(n), "OrderDate": day} for n, day in dates.items()
        ],
        sales_order_detail=[
            *(line(1, red, 5), line(1, blue, 5)),
            *(line(2, no_color, 5), line(2, unknown, 2), line(2, None, 3)),
            *(line(3, blue, None), line(3, red, 5, quantity=-1)),
            line(4, no_color, None),
        ],
    )
    assert collect_sorted_rows(top_color_by_year(spark, folder)) == [
        (None, "N/A", None),
        (2021, "Blue", Decimal(5)),
        (2022, None, Decimal(5)),
        (2023, "Red", Decimal(-5)),
    ]


def test_average_lead_time_weights_lines_equally_and_ignores_nulls(spark, tmp_path):
    ship_dates = {1: "2024-01-09", 2: "2023-12-01", 3: None}
    folder = write_tables(
        tmp_path,
        products=[{"ProductID": "1", CATEGORY: "Bikes"}],
        sales_order_header=[
            {"SalesOrderID": str(n), "OrderDate": "2024-01-01", "ShipDate": day}
            for n, day in ship_dates.items()
        ],
        sales_order_detail=[
            *(line(1, 1, 5), line(1, 1, 5)),
            line(2, 1, 5, quantity=100),
            *(line(3, 1, 5), line(3, 9, 5)),
        ],
    )
    assert collect_sorted_rows(avg_leadtime_by_category(spark, folder)) == [
        (None, None),
        ("Bikes", 4.0),
    ]


def test_labels_with_surrounding_whitespace_are_reported_as_variants(spark, tmp_path):
    variants = ["\tRed", "Red\N{NO-BREAK SPACE}", "red\n\N{IDEOGRAPHIC SPACE}"]
    colors = ["Red", "Red", "R ed", *variants]
    products = [
        {"ProductID": str(product_id), "Color": color}
        for product_id, color in enumerate(colors)
    ]
    actual = stray_label_spellings(spark, write_tables(tmp_path, products=products))
    assert collect_sorted_rows(actual) == [
        ("Color", variant, 1, "Red") for variant in variants
    ]
