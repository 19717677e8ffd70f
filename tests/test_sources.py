"""Tests for CSV sources, the warehouse, and in-place table updates."""

import gzip
import os
import uuid
from datetime import datetime
from itertools import count, permutations
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException

from spokehouse.datasets import LINES, PRODUCTS
from spokehouse.errors import MissingColumnsError, UnwritableValuesError
from spokehouse.operators.changes import VERSION_COLUMNS, with_null_version
from spokehouse.sources import csv_folder
from spokehouse.sources.csv_folder import (
    sanitize_for_csv,
    read_csv_dataset,
    unpack_csv_files,
    write_csv_dataset,
)
from spokehouse.sources.deliveries import split_into_deliveries
from spokehouse.sources.exports import read_export
from spokehouse.sources.folders import Folder
from spokehouse.sources.inbox import check_headers, read_records
from spokehouse.sources.keyed_table import Bucketing, KeyedTable
from spokehouse.sources.scratch import materialize, materialized
from spokehouse.sources.warehouse import ManagedWarehouse, Warehouse
from tests.support import create_df, ordered, collect_sorted_rows

LINE_HEADER = ",".join(LINES.columns)


def write_line_files(folder: Path, *contents: str) -> str:
    (folder / LINES.name).mkdir()
    for index, content in enumerate(contents):
        (folder / LINES.name / f"part {index}.csv").write_bytes(content.encode())
    return str(folder)


def test_csv_read_uses_per_file_headers_and_keeps_extra_columns(spark, tmp_path):
    reordered_header = ",".join(["Note", *reversed(LINES.columns)])
    folder = write_line_files(
        tmp_path,
        f'\n \n{LINE_HEADER}\n1, 2 ,"",4\n{LINE_HEADER}\n',
        f'\N{ZERO WIDTH NO-BREAK SPACE}{reordered_header}\r"a,\\"b",6,5,4,3,2,1,surplus\r',
        f"{LINE_HEADER},NOTE\r\n1,2,3,4,5,6,loud\r\n",
    )
    df = read_csv_dataset(spark, folder, LINES)
    assert sorted(df.dtypes) == sorted(
        (name, "string") for name in [*LINES.columns, "Note"]
    )
    assert collect_sorted_rows(df.select(*LINES.columns, "Note")) == [
        ("1", " 2 ", None, "4", None, None, None),
        ("1", "2", "3", "4", "5", "6", 'a,"b'),
        ("1", "2", "3", "4", "5", "6", "loud"),
        (*LINES.columns, None),
    ]


def test_large_csv_file_is_split_into_multiple_partitions(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "4k",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    records = "".join(f"{n},{n},1,ProductID,1,0\n" for n in range(2000))
    (tmp_path / f"{LINES.name}.csv").write_text(f"{LINE_HEADER}\n{records}")
    df = read_csv_dataset(spark, str(tmp_path), LINES)
    assert df.rdd.getNumPartitions() > 5
    assert sorted(int(row[0]) for row in collect_sorted_rows(df)) == list(range(2000))


@pytest.mark.parametrize(
    ("content", "missing"),
    [
        (LINE_HEADER.replace("OrderQty", "orderqty"), ["OrderQty"]),
        (f"{LINE_HEADER},PRODUCTID", ["ProductID"]),
        (f"1,2,3,4,5,6\n{LINE_HEADER}", LINES.columns),
        ("", LINES.columns),
    ],
    ids=["other case", "doubled", "header not first", "empty file"],
)
def test_dataset_is_rejected_if_any_header_is_invalid(
    spark, tmp_path, content, missing
):
    folder = write_line_files(tmp_path, LINE_HEADER, content)
    with pytest.raises(MissingColumnsError) as exc_info:
        read_csv_dataset(spark, folder, LINES)
    assert (exc_info.value.source, exc_info.value.columns) == (LINES.name, missing)


def test_header_validation_does_not_scan_entire_large_file(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(csv_folder, "SMALL_FILE_BYTES", 1000)
    folder = write_line_files(tmp_path, LINE_HEADER)
    # The synthetic file has an invalid checksum, so any reader that reaches EOF fails.
    compressed = gzip.compress(
        f"\n{LINE_HEADER}\n".encode() + b"1,2,3,4,5,6\n" * 2_000_000, 1
    )
    (tmp_path / LINES.name / "large.csv.gz").write_bytes(compressed[:-8] + bytes(8))
    read_csv_dataset(spark, folder, LINES)
    with pytest.raises(Exception, match="large.csv.gz"):
        spark.read.text(f"{folder}/{LINES.name}").count()


def test_multi_split_files_are_validated_once_each(
    spark, configure, monkeypatch, tmp_path
):
    configure({"spark.sql.files.maxPartitionBytes": "4k"})
    monkeypatch.setattr(csv_folder, "SMALL_FILE_BYTES", 1000)
    records = f"\n{LINE_HEADER}" * 300
    contents = (
        LINE_HEADER + records,
        LINE_HEADER[1:] + records,
        LINE_HEADER[1:],
        LINE_HEADER,
    )
    with pytest.raises(MissingColumnsError) as exc_info:
        read_csv_dataset(spark, write_line_files(tmp_path, *contents), LINES)
    assert (exc_info.value.columns, exc_info.value.problems) == (["SalesOrderID"], 2)


def test_line_breaks_become_spaces_in_numbers_and_are_rejected_in_text(spark, tmp_path):
    def make_df(dataset, **values):
        schema = ", ".join(f"{column} string" for column in dataset.columns)
        return create_df(
            spark, [[values.get(column, "1") for column in dataset.columns]], schema
        )

    write_csv_dataset(
        sanitize_for_csv(make_df(LINES, OrderQty="3\n"), LINES), str(tmp_path), LINES
    )
    written_df = read_csv_dataset(spark, str(tmp_path), LINES)
    assert collect_sorted_rows(written_df) == [("1", "1", "3 ", "1", "1", "1")]
    with pytest.raises(UnwritableValuesError, match="1 in products.Color"):
        sanitize_for_csv(make_df(PRODUCTS, Color="Red\r"), PRODUCTS)


def test_missing_dataset_raises_path_not_found(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_csv_dataset(spark, str(tmp_path), LINES)


def test_csv_round_trip_preserves_text(spark, folders, tmp_path):
    products_df = read_export(spark, folders["awkward"], PRODUCTS.name)
    write_csv_dataset(products_df, str(tmp_path), PRODUCTS)
    expected = ordered(
        [value or None for value in row] for row in collect_sorted_rows(products_df)
    )
    assert (
        collect_sorted_rows(read_csv_dataset(spark, str(tmp_path), PRODUCTS))
        == expected
    )


def test_inbox_table_and_csv_folder_yield_same_records(spark, folders):
    files_df = check_headers(
        read_export(spark, folders["awkward"], "inbox_files")
    ).where("passed")
    folder_df = read_csv_dataset(spark, unpack_csv_files(files_df), PRODUCTS)
    table_df = read_records(files_df, PRODUCTS).select(PRODUCTS.columns)
    assert (
        collect_sorted_rows(folder_df.select(PRODUCTS.columns))
        == collect_sorted_rows(table_df)
        != []
    )


def test_deliveries_contain_each_row_once_in_arrival_order(spark, folders):
    feed_df = read_export(spark, folders["supplied"], LINES.feed)
    batches = [
        collect_sorted_rows(batch_df) for batch_df in split_into_deliveries(feed_df, 3)
    ]
    assert ordered(sum(batches, [])) == collect_sorted_rows(feed_df)
    received_at = [
        [row[feed_df.columns.index("received_at")] for row in rows] for rows in batches
    ]
    assert max(received_at[0]) < min(received_at[1]) and max(received_at[1]) < min(
        received_at[2]
    )


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file for file in materialize(spark.range(3)).inputFiles()
    )


def test_materialized_context_cleans_up_files_on_failure(spark):
    with pytest.raises(KeyboardInterrupt), materialized(spark.range(3)) as df:
        files = [Path(urlparse(file).path) for file in df.inputFiles()]
        assert files and all(file.exists() for file in files)
        raise KeyboardInterrupt
    assert not any(file.parent.exists() for file in files)


def test_table_names_are_qualified_with_configured_catalog_and_schema(spark):
    assert Warehouse(spark, "s", "c").name("t") == "`c`.`s`.`t`"
    assert Warehouse(spark, "odd`name").name("t") == "`odd``name`.`t`"
    assert Warehouse(spark, catalog="c").name("t") == "`t`"


@pytest.mark.parametrize("catalog", [None, "spark_catalog"])
def test_open_creates_schema_and_new_session_reuses_its_location(spark, catalog):
    schema = f"sales_{uuid.uuid4().hex}"
    Warehouse.open(spark, schema, catalog).overwrite("t", spark.range(3))
    warehouse = Warehouse.open(spark.newSession(), schema, catalog)
    warehouse.use()
    assert warehouse.spark.table("t").count() == 3

    warehouse.spark.sql("DROP TABLE t")
    warehouse.create_if_absent("t", "id bigint")
    assert collect_sorted_rows(warehouse.row_counts(["t"])) == [("t", 3)]


def test_relative_location_resolves_against_working_directory(spark, tmp_path):
    warehouse = Warehouse.open(
        spark, f"s_{uuid.uuid4().hex}", location=os.path.relpath(tmp_path)
    )
    warehouse.overwrite("t", spark.range(3))
    assert spark.read.parquet(str(tmp_path / "t")).count() == 3


def test_overwrite_replaces_schema_partitions_and_properties(
    spark, warehouse, configure
):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    warehouse.overwrite("t", create_df(spark, [("old", 1)], "a string, p int"), ["p"])
    warehouse.set_property("t", "note", "it's set")
    assert warehouse.get_property("t", "note") == "it's set"
    warehouse.overwrite("t", create_df(spark, [(5, 2)], "b int, p int"), ["p"])
    assert (warehouse.read("t").columns, collect_sorted_rows(warehouse.read("t"))) == (
        ["b", "p"],
        [(5, 2)],
    )
    assert warehouse.get_property("t", "note") is None


def test_empty_tables_and_properties_persist_across_applications(spark, warehouse):
    warehouse.overwrite("t", create_df(spark, [], "p int, v string"), ["p"])
    warehouse.set_property("t", "note", "kept")
    reopened = warehouse.reopened()
    assert reopened.read("t").dtypes == [("v", "string"), ("p", "int")]
    assert reopened.get_property("t", "note") == "kept"


def test_catalog_entry_is_refreshed_after_another_catalog_overwrites_table(
    spark, warehouse
):
    df = create_df(spark, [("a", 1), ("b", 2)], "v string, p int")
    warehouse.overwrite("t", df)
    warehouse.reopened().overwrite("t", df, ["p"])
    warehouse.replace_partitions("t", df.limit(0), [(1,)])
    assert collect_sorted_rows(spark.table(warehouse.name("t"))) == [("b", 2)]


def test_failed_write_leaves_tables_unchanged_and_cleans_up_staging(spark, warehouse):
    warehouse.overwrite_all({"a": spark.range(3), "b": spark.range(4)})
    failing_df = spark.range(100).selectExpr(
        "if(id < 99, id, raise_error('made up')) AS id"
    )
    with pytest.raises(Exception, match="made up"):
        warehouse.overwrite_all({"a": spark.range(9), "b": failing_df})
    assert collect_sorted_rows(warehouse.reopened().row_counts("ab")) == [
        ("a", 3),
        ("b", 4),
    ]
    assert not list(Path(urlparse(warehouse.location).path, "_staging").iterdir())


def test_managed_warehouse_supports_writes_but_rejects_partition_replacement(
    spark, warehouse
):
    managed = ManagedWarehouse(spark, warehouse.schema)
    managed.overwrite_all({"t": spark.range(3)})
    managed.append("t", spark.range(2))
    managed.set_property("t", "note", "set")
    assert (managed.read("t").count(), managed.get_property("t", "note")) == (5, "set")
    with pytest.raises(ValueError, match="file format"):
        managed.replace_partitions("t", spark.range(1))


@pytest.fixture
def partitioned(spark, tmp_path):
    warehouse = Warehouse.open(
        spark, f"s_{uuid.uuid4().hex}", location=f"{tmp_path}/my tables"
    )
    df = create_df(
        spark, [("a", 1), ("b", 2), ("c", 3), ("d", None)], "v string, p int"
    )
    warehouse.overwrite("t", df, ["p"])
    assert collect_sorted_rows(spark.table(warehouse.name("t"))) == collect_sorted_rows(
        df
    )
    return warehouse


def test_replace_partitions_rewrites_or_clears_only_target_partitions(
    spark, partitioned
):
    files_before = partitioned.read("t", [(1,)]).inputFiles()
    df = create_df(spark, [("B", 2), ("E", 5)], "v string, p int")
    partitioned.replace_partitions("t", df, {(2,), (3,), (4,), (None,)})
    for table_df in (partitioned.read("t"), spark.table(partitioned.name("t"))):
        assert collect_sorted_rows(table_df) == [("B", 2), ("E", 5), ("a", 1)]
    assert collect_sorted_rows(partitioned.reopened().read("t")) == [
        ("B", 2),
        ("E", 5),
        ("a", 1),
    ]
    assert partitioned.read("t", [(1,)]).inputFiles() == files_before


@pytest.mark.parametrize("renames", range(7))
def test_transaction_is_atomic_when_interrupted_at_any_rename(
    spark, partitioned, monkeypatch, renames
):
    original_move, move_counter = Folder.move, count()

    def move_or_interrupt(*args):
        if next(move_counter) >= renames:
            raise KeyboardInterrupt
        original_move(*args)

    partitioned.overwrite("u", spark.range(1))
    before = collect_sorted_rows(partitioned.read("t")), 1
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Folder, "move", move_or_interrupt)
        with partitioned.changes() as transaction:
            uppercased_df = partitioned.read("t", [(2,)]).selectExpr(
                "upper(v) AS v", "p"
            )
            transaction.replace_partitions("t", uppercased_df, [(3,)])
            transaction.overwrite("u", spark.range(2))
    reopened = partitioned.reopened()
    after = ([("B", 2), ("a", 1), ("d", None)], 2)
    assert (collect_sorted_rows(reopened.read("t")), reopened.read("u").count()) == (
        after if renames else before
    )


def changes(spark, *rows):
    """Build a CDC DataFrame from (key, value, day, update_id) tuples; a None value is a delete."""
    records = [
        (key, value, datetime(2026, 1, day), update_id, "upsert" if value else "delete")
        for key, value, day, update_id in rows
    ]
    schema = (
        "k long, v string, changed_at timestamp_ntz, update_id long, change_type string"
    )
    return create_df(spark, records, schema)


@pytest.mark.parametrize("order", list(permutations(range(3)))[::2])
def test_merge_is_order_independent_and_idempotent(spark, warehouse, order):
    batches = [
        changes(
            spark,
            (1, "older", 1, 9),
            (12, "stale", 1, 2),
            (23, None, 1, 3),
            (99, None, 1, 4),
        ),
        changes(spark, (1, "tied", 2, 5), (12, None, 2, 6)),
        changes(spark, (1, "newest", 2, 7), (23, "back", 3, 8), (-5, "new", 1, 1)),
    ]
    stored = [
        (1, "a"),
        (1, "b"),
        (2, "kept"),
        (2, "kept"),
        (12, "c"),
        (23, "d"),
        (None, "no key"),
    ]
    table = KeyedTable(
        warehouse, "t", "k", bucketing=Bucketing(keys_per_run=10, buckets=4)
    )
    table.load(with_null_version(create_df(spark, stored, "k long, v string")))
    for batch_index in (*order, order[0]):
        table.merge(batches[batch_index])
    expected = [
        (None, "no key"),
        (-5, "new"),
        (1, "newest"),
        *[(2, "kept")] * 2,
        (23, "back"),
    ]
    assert collect_sorted_rows(warehouse.read("t").select("k", "v")) == expected


def test_merge_rewrites_only_changed_buckets(spark, warehouse):
    def list_bucket_files():
        return [warehouse.read("t", [(bucket,)]).inputFiles() for bucket in range(3)]

    initial_df = with_null_version(
        create_df(spark, [(1, "a"), (12, "b"), (23, "c")], "k long, v string")
    )
    KeyedTable(warehouse, "t", "k", bucketing=Bucketing.parse("10x4")).load(initial_df)
    table = KeyedTable(warehouse.reopened(), "t", "k")
    initial_files = list_bucket_files()
    table.merge(changes(spark, (12, "new", 2, 2)))
    merged_files = list_bucket_files()
    assert [old == new for old, new in zip(initial_files, merged_files)] == [
        True,
        False,
        True,
    ]
    table.merge(changes(spark, (12, "new", 2, 2), (12, None, 1, 1)))
    assert list_bucket_files() == merged_files


def test_deleting_last_row_empties_bucket(spark, warehouse):
    table = KeyedTable(warehouse, "t", "k", VERSION_COLUMNS, Bucketing(10, 4))
    table.load(
        with_null_version(create_df(spark, [(1, "a"), (12, "b")], "k long, v string"))
    )
    table.merge(changes(spark, (12, None, 1, 1), (23, None, 1, 2)))
    assert collect_sorted_rows(table.read().select("k", "v")) == [(1, "a")]


def test_merge_rejects_mismatched_bucketing(spark, warehouse):
    KeyedTable(warehouse, "t", "k").merge(changes(spark, (1, "a", 1, 1)))
    with pytest.raises(ValueError, match="was saved with"):
        KeyedTable(warehouse, "t", "k", bucketing=Bucketing(1, 2)).merge(changes(spark))
