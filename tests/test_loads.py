"""What the batch loads leave in the warehouse, also when they are stopped or refused."""

import inspect
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from spokehouse.concurrency import map_concurrently
from spokehouse.datasets import DATASETS, HEADERS, LINES, PRODUCTS
from spokehouse.errors import (
    DataCheckError,
    KeyCheckError,
    MissingColumnsError,
    UnreadableValuesError,
)
from spokehouse.incremental.restatement import restate_color_revenue
from spokehouse.incremental.update import apply_feeds
from spokehouse.plans.analysis import LEAD_TIMES, TOP_COLORS, top_color_by_year
from spokehouse.plans.guarded import (
    SERVED_TABLES,
    check_then_publish,
    validate_and_publish_load,
)
from spokehouse.plans.layers import PUBLISHED_ORDERS, PUBLISHED_PRODUCTS, Layers
from spokehouse.plans.load_log import read_log
from spokehouse.plans.publish import write_publish_tables
from spokehouse.plans.quarantine import quarantine_table_name, refresh_with_quarantine
from spokehouse.plans.raw import (
    REFUSED_PRODUCT_DROPS,
    land_product_files,
    land_auxiliary_tables,
    load_raw_tables,
)
from spokehouse.plans.refresh import STAGES, TABLES, run_refresh
from spokehouse.plans.star import DATE_DIMENSION, PRODUCT_DIMENSION, build_sales_star
from spokehouse.plans.store import KEY_CHECKS, store_and_check_keys
from spokehouse.quality.columns import REJECTED_VALUES, unreadable_values
from spokehouse.quality.orders import FAILED_LINES, order_expectations
from spokehouse.quality.sampling import consistent_order_sample
from spokehouse.registry import all_jobs
from spokehouse.sources.csv_folder import read_csv_dataset
from spokehouse.sources.exports import read_datasets, read_feeds
from spokehouse.sources.warehouse import ManagedWarehouse
from tests.support import collect_sorted_rows
from tests.tables import (
    arrow_table,
    csv_text,
    make_valid_tables,
    make_tables_with_orphan,
    write_csv_folder,
    write_tables,
)

TOP_COLOR_ROWS = [(2023, "Red", Decimal("28.5")), (2024, "N/A", Decimal(8))]


def list_table_files(warehouse, tables) -> dict:
    return {table: sorted(warehouse.read(table).inputFiles()) for table in tables}


def change(update_id: int, change_type: str = "upsert", **record: str) -> dict:
    moment = datetime(2026, 1, 1)
    stamps = {"update_id": update_id, "changed_at": moment, "received_at": moment}
    return {**stamps, "change_type": change_type, **record}


def test_a_stopped_refresh_resumes_over_leftovers_and_redoes_nothing(
    spark, warehouse, tmp_path
):
    folder = write_csv_folder(tmp_path, make_valid_tables())
    warehouse.overwrite(PUBLISHED_ORDERS, spark.range(9))
    stopped = run_refresh(folder, warehouse, load_id="monday", stop_after="store")
    assert stopped.written == STAGES["raw"] + STAGES["store"]
    finished_files = list_table_files(warehouse, stopped.written)

    resumed = run_refresh(folder, warehouse.reopened(), load_id="monday")
    assert (resumed.written, resumed.failure) == (TABLES, None)
    assert list_table_files(warehouse, stopped.written) == finished_files
    assert collect_sorted_rows(warehouse.read(TOP_COLORS)) == TOP_COLOR_ROWS
    assert collect_sorted_rows(warehouse.read(LEAD_TIMES)) == [
        ("Bikes", 2.0),
        ("Clothing", 3.5),
    ]
    assert "id" not in warehouse.read(PUBLISHED_ORDERS).columns

    run_refresh("not even read", warehouse.reopened(), load_id="monday")
    attempts = collect_sorted_rows(
        read_log(warehouse)["attempt", "status", "published_lines"]
    )
    assert attempts == [(1, "stopped", 9), (2, "completed", 3), (3, "skipped", 3)]


def test_a_refresh_can_leave_its_tables_to_the_catalog(spark, warehouse, tmp_path):
    managed = ManagedWarehouse(spark, warehouse.schema)
    folder = write_csv_folder(tmp_path, make_valid_tables())
    statuses = [run_refresh(folder, managed, "monday").status for _ in range(2)]
    assert statuses == ["completed", "skipped"]
    assert collect_sorted_rows(managed.read(TOP_COLORS)) == TOP_COLOR_ROWS


def test_a_failed_key_check_stops_the_next_load_before_publishing(warehouse, tmp_path):
    run_refresh(write_csv_folder(tmp_path / "good", make_valid_tables()), warehouse)
    served = list_table_files(warehouse, STAGES["publish"] + STAGES["analysis"])

    result = run_refresh(
        write_csv_folder(tmp_path / "bad", make_tables_with_orphan()), warehouse
    )
    assert isinstance(result.failure, KeyCheckError)
    assert "foreign key store_sales_order_detail.SalesOrderID" in str(result.failure)
    assert list_table_files(warehouse, served) == served
    report = {table: rest for table, *rest in collect_sorted_rows(result.report())}
    assert report[LINES.store_table] == [True, 4, None]
    assert report[PUBLISHED_ORDERS] == [False, None, None]
    entry = (
        read_log(warehouse)
        .where("attempt = 2")["status", "problems", "failed_check"]
        .first()
    )
    assert entry == ("broken_keys", 1, str(result.failure))


def test_a_missing_column_stops_a_load_before_any_write(spark, warehouse, tmp_path):
    folder = write_csv_folder(tmp_path / "csv", make_valid_tables())
    Path(folder, f"{LINES.name}.csv").write_text(csv_text(LINES.columns[:-1], []))
    result = run_refresh(folder, warehouse)
    assert isinstance(result.failure, MissingColumnsError)
    assert (
        str(result.failure)
        == "sales_order_detail lacks required columns: UnitPriceDiscount"
    )
    assert collect_sorted_rows(result.report()) == sorted(
        (table, False, None, None) for table in TABLES
    )

    archive = [
        {"file_id": 1, "dataset": LINES.name, "file_name": "a.csv", "content": ""}
    ]
    exports = write_tables(tmp_path, extract_files=archive)
    assert load_raw_tables(spark, exports, warehouse).isEmpty()
    assert not any(warehouse.exists(table) for table in TABLES)


def test_a_strict_load_stops_before_the_store_on_a_bad_number_only(warehouse, tmp_path):
    tables = make_valid_tables()
    tables[HEADERS.name][0] |= {"ShipDate": "soon", "Freight": " ", "CustomerID": None}
    tolerated = write_csv_folder(tmp_path / "tolerated", tables)
    assert (
        run_refresh(tolerated, warehouse, stop_after="store", strict=True).failure
        is None
    )
    stored = list_table_files(warehouse, STAGES["store"])

    tables[LINES.name][0]["OrderQty"] = "2 pcs"
    result = run_refresh(
        write_csv_folder(tmp_path / "refused", tables), warehouse, strict=True
    )
    assert isinstance(result.failure, UnreadableValuesError)
    assert "1 in sales_order_detail.OrderQty" in str(result.failure)
    assert list_table_files(warehouse, STAGES["store"]) == stored


def test_store_tables_marked_as_failed_cannot_be_published(spark, warehouse, tmp_path):
    store_and_check_keys(
        spark, write_tables(tmp_path, **make_tables_with_orphan()), warehouse
    )
    assert warehouse.get_property(LINES.store_table, KEY_CHECKS) == "failed"
    with pytest.raises(KeyCheckError):
        write_publish_tables(warehouse)
    assert not warehouse.exists(PUBLISHED_ORDERS)


def test_only_sound_loads_replace_the_served_tables(spark, warehouse, tmp_path):
    def offer(name, tables):
        validate_and_publish_load(
            read_datasets(spark, write_tables(tmp_path / name, **tables)), warehouse
        )
        return list_table_files(warehouse.reopened(), SERVED_TABLES)

    first = offer("first", make_valid_tables())
    assert offer("refused", make_tables_with_orphan()) == first
    assert warehouse.read(PUBLISHED_ORDERS).count() == 3
    assert warehouse.read(f"refused_{LINES.store_table}").count() == 4

    shorter = make_valid_tables()
    shorter[LINES.name].pop()
    third = offer("third", shorter)
    assert all(third[table] != first[table] for table in SERVED_TABLES)
    assert warehouse.read(PUBLISHED_ORDERS).count() == 2


def test_loads_without_a_required_column_are_refused_unchecked(spark, tmp_path):
    archive = [
        {"file_id": 1, "dataset": LINES.name, "file_name": "a.csv", "content": "x"}
    ]
    folder = write_tables(tmp_path, extract_files=archive)
    narrow = arrow_table(HEADERS.name, []).drop_columns("Freight")
    pq.write_table(narrow, tmp_path / f"{HEADERS.name}.parquet")
    expected = [
        (load, table, False, None, None) for load in (1, 2) for table in SERVED_TABLES
    ]
    assert collect_sorted_rows(check_then_publish(spark, folder)) == sorted(expected)


def test_quarantined_rows_are_saved_with_their_reason_and_not_published(
    spark, warehouse, tmp_path
):
    tables = make_tables_with_orphan()
    tables[HEADERS.name] += [tables[HEADERS.name][0]] * 2 + [{"SalesOrderID": "?"}]
    refresh_with_quarantine(spark, write_tables(tmp_path, **tables), warehouse)

    def quarantined(dataset):
        saved = warehouse.read(quarantine_table_name(dataset))
        return collect_sorted_rows(saved.select("SalesOrderID", "outcome", "copies"))

    assert quarantined(HEADERS) == [(None, "null_key", 1), (10, "repeat", 2)]
    assert quarantined(LINES) == [(99, "no_order", 1)]
    assert collect_sorted_rows(warehouse.read(TOP_COLORS)) == TOP_COLOR_ROWS


def test_analyses_are_presented_in_ascending_order_with_null_first(spark, folders):
    years = [
        row.OrderYear for row in top_color_by_year(spark, folders["supplied"]).collect()
    ]
    assert years == [None, *sorted(years[1:])]


def test_refused_product_files_are_listed_with_their_missing_columns(
    spark, warehouse, folders
):
    land_product_files(spark, folders["awkward"], warehouse)
    refused = warehouse.read(REFUSED_PRODUCT_DROPS)
    assert ("ProductID",) in collect_sorted_rows(refused.select("missing_columns"))


def test_strict_mode_tolerates_bad_dates_and_fails_on_bad_numbers(
    spark, warehouse, tmp_path
):
    dates = write_tables(tmp_path / "dates", sales_order_header=[{"OrderDate": "soon"}])
    assert unreadable_values(spark, dates, strict=True).count() == 1
    numbers = write_tables(tmp_path / "numbers", sales_order_header=[{"Freight": "$5"}])
    with pytest.raises(UnreadableValuesError, match="1 in sales_order_header.Freight"):
        unreadable_values(spark, numbers, warehouse, strict=True)
    assert warehouse.read(REJECTED_VALUES).count() == 1


def test_failing_lines_are_saved_with_every_expectation_they_fail(
    spark, warehouse, tmp_path
):
    tables = make_valid_tables()
    tables[LINES.name][1] |= {"OrderQty": "-1", "UnitPriceDiscount": "9"}
    order_expectations(spark, write_tables(tmp_path, **tables), warehouse)
    saved = warehouse.read(FAILED_LINES).select(
        "SalesOrderDetailID", "failed_expectations"
    )
    assert collect_sorted_rows(saved) == [
        (101, ["quantity_positive", "discount_within_price"])
    ]


def update(warehouse, folder, **feeds):
    """Apply feeds as an application that knows only the location."""
    apply_feeds(
        read_feeds(warehouse.spark, write_tables(folder, **feeds)), warehouse.reopened()
    )


def test_updates_build_on_each_other_and_leave_other_months_alone(warehouse, tmp_path):
    run_refresh(write_csv_folder(tmp_path / "csv", make_valid_tables()), warehouse)
    recoloured = {"product_updates": [change(1, ProductID="2", Color="Teal")]}
    update(warehouse, tmp_path / "monday", **recoloured)
    assert collect_sorted_rows(warehouse.read(TOP_COLORS)) == [
        TOP_COLOR_ROWS[0],
        (2024, "Teal", 8),
    ]
    december = [
        f for f in warehouse.read(PUBLISHED_ORDERS).inputFiles() if "OrderMonth=12" in f
    ]

    deleted = {"detail_updates": [change(1, "delete", SalesOrderDetailID="102")]}
    update(warehouse, tmp_path / "tuesday", **deleted)
    assert collect_sorted_rows(warehouse.read(TOP_COLORS)) == TOP_COLOR_ROWS[:1]
    assert warehouse.read(PUBLISHED_ORDERS).inputFiles() == december
    assert collect_sorted_rows(warehouse.read(PUBLISHED_PRODUCTS).select("Color")) == [
        ("Red",),
        ("Teal",),
    ]

    files = list_table_files(
        warehouse, TABLES + [dataset.raw_feed for dataset in DATASETS]
    )
    update(warehouse, tmp_path / "replayed", **recoloured, **deleted)
    update(warehouse, tmp_path / "empty")
    assert list_table_files(warehouse, files) == files


def test_after_two_updates_every_report_equals_that_of_the_changed_data(
    spark, warehouse, tmp_path
):
    tables = make_valid_tables()
    run_refresh(write_csv_folder(tmp_path / "csv", tables), warehouse)
    product = {"ProductID": "1", "Color": "Teal", "ListPrice": "$5"}
    header = {
        "SalesOrderID": "12",
        "OrderDate": "2025-03",
        "CustomerID": "5",
        "Freight": "3",
    }
    moved = tables[LINES.name][0] | {"SalesOrderID": "12"}
    monday = {PRODUCTS.feed: [change(1, **product)], LINES.feed: [change(2, **moved)]}
    tuesday = {
        HEADERS.feed: [change(1, **header), change(2, "delete", SalesOrderID="11")],
        LINES.feed: [change(1, **moved | {"OrderQty": "99"})],
    }
    update(warehouse, tmp_path / "monday", **monday)
    update(warehouse, tmp_path / "tuesday", **tuesday)

    tables[PRODUCTS.name][:2], tables[HEADERS.name][1] = [product], header
    tables[LINES.name][0] = moved
    feeds = {d.feed: monday.get(d.feed, []) + tuesday.get(d.feed, []) for d in DATASETS}
    changed = write_tables(tmp_path / "changed", **tables, **feeds)
    land_auxiliary_tables(changed, warehouse)
    reports = [
        job
        for job in all_jobs().values()
        if "source" in inspect.signature(job).parameters
    ]

    def differs(report) -> bool:
        return collect_sorted_rows(report(spark, warehouse)) != collect_sorted_rows(
            report(spark, changed)
        )

    assert [
        r.__name__
        for r, wrong in map_concurrently(spark, reports, differs).items()
        if wrong
    ] == []


def test_a_load_that_is_stored_but_not_published_cannot_be_updated(warehouse, tmp_path):
    run_refresh(
        write_csv_folder(tmp_path / "csv", make_tables_with_orphan()), warehouse, "bad"
    )
    with pytest.raises(DataCheckError, match="Load bad is stored but not published"):
        update(
            warehouse, tmp_path / "feeds", product_updates=[change(1, ProductID="2")]
        )


def test_members_of_the_star_keep_their_keys(spark, warehouse, tmp_path):
    tables = make_valid_tables()
    build_sales_star(spark, write_tables(tmp_path / "first", **tables), warehouse)
    tables[PRODUCTS.name] = [{"ProductID": "2", "Color": "Teal"}, {"ProductID": "-7"}]
    tables[LINES.name][0]["ProductID"] = "0"
    build_sales_star(
        spark, write_tables(tmp_path / "second", **tables), warehouse.reopened()
    )
    products = warehouse.read(PRODUCT_DIMENSION)
    assert collect_sorted_rows(
        products["product_key", "ProductID", "Color", "product_inferred"]
    ) == [
        (0, None, None, False),
        (1, 1, "Red", False),
        (2, 2, "Teal", False),
        (3, -7, "N/A", False),
        (4, 0, None, True),
    ]
    days = [key for key, *_ in collect_sorted_rows(warehouse.read(DATE_DIMENSION))]
    assert (days[:2], days[-1], len(days)) == ([0, 20231229], 20240208, 43)


def test_a_restatement_refreshes_the_top_colours(spark, warehouse, tmp_path):
    deleted = [change(1, "delete", SalesOrderDetailID="100")]
    folder = write_tables(tmp_path, **make_valid_tables(), detail_updates=deleted)
    restate_color_revenue(spark, folder, warehouse)
    assert collect_sorted_rows(warehouse.read(TOP_COLORS)) == [
        (2023, "N/A", 4),
        (2024, "N/A", 8),
    ]


def test_a_sample_is_written_as_csv_and_lies_within_a_larger_one(
    spark, folders, tmp_path
):
    small = collect_sorted_rows(
        consistent_order_sample(spark, folders["supplied"], str(tmp_path))
    )
    assert set(small) < set(
        collect_sorted_rows(
            consistent_order_sample(spark, folders["supplied"], share=0.2)
        )
    )
    written = [
        read_csv_dataset(spark, str(tmp_path), d).count() for d in (HEADERS, LINES)
    ]
    assert written == [sum(row[1] for row in small), sum(row[2] for row in small)]
