"""Tests for the query plan properties that keep jobs fast on large datasets."""

import re
from decimal import Decimal

import pytest

from spokehouse.datasets import HEADERS, LINES, PRODUCTS
from spokehouse.incremental.history import build_history
from spokehouse.plans.layers import Layers
from spokehouse.registry import all_jobs
from tests.support import final_plan, physical_plan
from tests.tables import make_valid_tables, write_tables

COPIES = 100_000


@pytest.fixture(scope="module")
def hot_order(tmp_path_factory):
    """Write exports with one header and its line duplicated so their join yields 10^10 rows."""
    tables = make_valid_tables()
    for dataset in (HEADERS, LINES):
        tables[dataset.name] = tables[dataset.name][:1] * COPIES
    return write_tables(tmp_path_factory.mktemp("hot"), **tables)


@pytest.mark.parametrize(
    ("job", "column", "per_pair"),
    [
        ("top_color_by_year", "Revenue", Decimal("28.5")),
        ("revenue_cube", "units", 3),
        ("lead_time_percentiles", "line_count", 1),
        ("approx_line_value_quantiles", "line_count", 1),
        ("order_totals", "subtotal", Decimal("28.5")),
    ],
)
def test_aggregations_avoid_join_explosion_on_hot_key(
    spark, hot_order, job, column, per_pair
):
    result = all_jobs()[job](spark, hot_order).toArrow()
    assert set(result[column].to_pylist()) == {per_pair * COPIES**2}


def test_report_prunes_unused_order_columns(spark, folders):
    plan = final_plan(all_jobs()["lead_time_definitions"](spark, folders["supplied"]))
    scanned_columns = set(
        re.findall(r"FileScan parquet \[(.*?)\]", re.sub(r"#\d+", "", plan))
    )
    assert scanned_columns > {
        "SalesOrderID,ProductID",
        "SalesOrderID,OrderDate,ShipDate",
    }


def test_sales_join_does_not_broadcast_lines_or_headers(spark, folders):
    assert "Broadcast" not in final_plan(
        Layers(spark, folders["supplied"]).sales("OrderDate")
    )


@pytest.mark.parametrize(
    ("job", "shuffles", "scans"),
    [
        ("revenue_cube", 9, 3),
        ("list_price_at_order_date", 4, 4),
        ("freight_allocation", 3, 2),
        ("category_fill_report", 6, 3),
        ("foreign_key_orphans", 4, 3),
    ],
)
def test_plan_has_no_extra_shuffles_or_scans_with_auto_broadcast_disabled(
    spark, folders, configure, job, shuffles, scans
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert count_shuffles_and_scans(all_jobs()[job](spark, folders["supplied"])) == (
        shuffles,
        scans,
    )


def test_build_history_scans_input_once_for_small_groups(spark, folders):
    layers = Layers(spark, folders["supplied"])
    history = build_history(
        layers.products, layers.changes(PRODUCTS), PRODUCTS.key, ["Color"]
    )
    assert count_shuffles_and_scans(history) == (3, 2)


def count_shuffles_and_scans(df) -> tuple[int, int]:
    plan = physical_plan(df)
    return len(re.findall(r"\bExchange ", plan)), plan.count("FileScan")
