"""Tests for shuffle volume, output size and partition size in the more expensive jobs."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from spokehouse.datasets import LINES
from spokehouse.errors import MissingColumnsError
from spokehouse.models import recommendations
from spokehouse.operators import itemsets
from spokehouse.plans import layers
from spokehouse.plans.quarantine import classify_lines
from spokehouse.plans.star import FACT_TABLE, build_sales_star
from spokehouse.quality.columns import profile_columns
from spokehouse.sources import csv_folder, scratch
from spokehouse.sources.table_folders import TableFolders
from tests.support import create_df, collect_sorted_rows


def explain_formatted(df) -> str:
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")


def count_shuffled_rows(df) -> list[int]:
    """Execute the DataFrame and return the row count of each shuffle stage."""
    df.collect()
    counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([\d.E+]+)", explain_formatted(df)
    )
    return [int(float(count)) for count in counts]


def test_recommendations_do_not_shuffle_one_row_per_candidate(spark):
    sales_df = spark.range(1000).selectExpr(
        "id AS SalesOrderID",
        "id AS CustomerID",
        "id % 50 AS ProductID",
        "1 AS OrderQty",
        "date'2024-01-01' AS order_month",
    )
    products_df = spark.range(50).selectExpr(
        "id AS ProductID", "'Bikes' AS ProductCategoryName"
    )
    recommendations_df = recommendations.recommend(sales_df, products_df)
    assert (
        0
        < sum(count_shuffled_rows(recommendations_df))
        < recommendations_df.count()
        == 10_000
    )


def test_recommendations_are_independent_of_large_customer_threshold(
    spark, folders, monkeypatch
):
    baseline = collect_sorted_rows(
        recommendations.product_recommendations(spark, folders["supplied"])
    )
    monkeypatch.setattr(recommendations, "_FRONT_ROWS", 30)
    assert (
        collect_sorted_rows(
            recommendations.product_recommendations(spark, folders["supplied"])
        )
        == baseline
    )


def test_itemset_support_is_summed_across_partial_counts(spark, monkeypatch):
    monkeypatch.setattr(itemsets, "_PART_BASKETS", 3)
    items_df = create_df(
        spark, [(b, i) for b in range(20) for i in (1, 2)], "basket long, item long"
    )
    assert collect_sorted_rows(itemsets.frequent_sets(items_df, 20, 2)) == [
        ([1, 2], 20)
    ]


@pytest.fixture
def shuffled_columns(monkeypatch):
    """Record the input columns of each shuffle planned for each table's latest write."""
    columns_by_table = {}
    original_write = TableFolders.write

    def record_and_write(self, table, df, partition_by):
        inputs = re.findall(
            r"\) Exchange\nInput \[\d+\]: \[(.*)\]", explain_formatted(df)
        )
        columns_by_table[table] = [
            set(re.findall(r"(\w+)#", columns)) for columns in inputs
        ]
        original_write(self, table, df, partition_by)

    monkeypatch.setattr(TableFolders, "write", record_and_write)
    return columns_by_table


def test_key_lookup_does_not_shuffle_full_fact_rows(
    spark, folders, configure, shuffled_columns
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    build_sales_star(spark, folders["supplied"])
    assert shuffled_columns[FACT_TABLE]
    assert not any(
        {"UnitPrice", "AccountNumber"} <= columns
        for columns in shuffled_columns[FACT_TABLE]
    )


def unpack_line_files(spark, contents: list[str]) -> str:
    rows = [(LINES.name, content) for content in contents]
    files_df = create_df(spark, rows, "dataset string, content string")
    return csv_folder.unpack_csv_files(files_df.coalesce(1))


@pytest.mark.parametrize(("size", "files"), [(10_000, 1), (200, 3)])
def test_unpack_compacts_files_with_same_header(spark, monkeypatch, size, files):
    monkeypatch.setattr(csv_folder, "_MERGED_BYTES", size)
    header = ",".join(LINES.columns)
    folder = unpack_line_files(spark, [f"{header}\r\n{n}" for n in range(100, 200)])
    lines_df = csv_folder.read_csv_dataset(spark, folder, LINES)
    assert (len(lines_df.inputFiles()), lines_df.columns) == (files, LINES.columns)
    assert [int(row[0]) for row in collect_sorted_rows(lines_df)] == list(
        range(100, 200)
    )


def test_invalid_files_are_counted_individually_when_unpacked_together(spark):
    header = ",".join(LINES.columns)
    # The malformed and empty files are synthetic test data.
    invalid_contents = [f"{header[1:]}\n1"] * 3 + ["", "", "\n", None]
    folder = unpack_line_files(spark, [header] * 4 + invalid_contents)
    with pytest.raises(MissingColumnsError) as exc_info:
        csv_folder.read_csv_dataset(spark, folder, LINES)
    assert exc_info.value.problems == 7


def test_tables_and_rewritten_partitions_use_zstd_compression(spark, warehouse):
    df = spark.range(10).selectExpr("id", "int(id % 2) AS part")
    warehouse.overwrite("t", df, ["part"])
    warehouse.replace_partitions("t", df.where("part = 1"))
    assert {file.split(".")[-2] for file in warehouse.read("t").inputFiles()} == {
        "zstd"
    }


def test_lines_with_valid_keys_are_classified_without_shuffle(spark):
    ids_df = spark.range(5000).union(spark.range(2))
    lines_df = ids_df.selectExpr(*[f"id AS {column}" for column in LINES.columns])
    parent_keys_df = spark.range(4999).selectExpr(
        "id AS SalesOrderID", "id + 1 AS ProductID"
    )
    classified_df = classify_lines(lines_df, parent_keys_df, parent_keys_df)
    assert 0 < sum(count_shuffled_rows(classified_df)) < 100
    counts = dict(collect_sorted_rows(classified_df.groupBy("outcome").sum("copies")))
    assert counts == {"accepted": 4998, "no_order": 1, "no_product": 1, "repeat": 2}


def test_cube_partitions_are_not_skewed(spark, folders, monkeypatch):
    monkeypatch.setattr(layers, "_TASK_LINES", 250)
    order_parts_df = layers.Layers(spark, folders["supplied"]).yearly_order_parts(
        "Color"
    )
    partition_sizes_df = order_parts_df.groupBy(spark_partition_id()).count()
    assert max(count for _, count in partition_sizes_df.collect()) < 500


def test_distinct_count_does_not_shuffle_one_row_per_key(spark):
    raw_df = spark.range(-5000, 5000).selectExpr(
        *[f"string(id) AS {c}" for c in LINES.columns[:4]]
    )
    metrics_df = profile_columns(
        raw_df.withColumns(dict.fromkeys(LINES.columns[4:], lit("1"))), LINES
    )
    assert 0 < sum(count_shuffled_rows(metrics_df)) < 2000
    assert (
        collect_sorted_rows(metrics_df.select("distinct_count"))
        == [(1,)] * 2 + [(10_000,)] * 4
    )


def test_distinct_count_preserves_decimal_precision_for_largest_amounts(spark):
    amounts = [f"{sign}99999999999999.999{digit}" for sign in "+-" for digit in "89"]
    schema = ", ".join(f"{column} string" for column in LINES.columns)
    raw_df = create_df(
        spark, [[amount] * len(LINES.columns) for amount in amounts], schema
    )
    price_metrics_df = profile_columns(raw_df, LINES).where("column_name = 'UnitPrice'")
    assert collect_sorted_rows(price_metrics_df.select("distinct_count")) == [(4,)]


def test_infrequent_pairs_are_not_reshuffled_for_larger_itemsets(
    spark, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    shuffle_row_counts = []
    original_write_and_read = scratch._write_and_read

    def record_and_materialize(df, folder):
        shuffle_row_counts.extend(count_shuffled_rows(df))
        return original_write_and_read(df, folder)

    monkeypatch.setattr(scratch, "_write_and_read", record_and_materialize)
    # Each grid row and column is a basket, so all items are frequent but none of 62,400 pairs are.
    basket_expr = "explode(array(id DIV 40, 40 + id % 40)) AS basket"
    grid_df = spark.range(1600).selectExpr(basket_expr, "id AS item")
    bundle_df = spark.range(-3, 0).selectExpr(
        "explode(array(-1L, -2L)) AS basket", "id AS item"
    )
    itemsets_df = itemsets.frequent_sets(
        grid_df.union(bundle_df), min_support=2, max_size=3
    )
    assert [items for items, _ in collect_sorted_rows(itemsets_df)] == [
        [-3, -2],
        [-3, -2, -1],
        [-3, -1],
        [-2, -1],
    ]
    assert (
        len([row_count for row_count in shuffle_row_counts if row_count > 10_000]) == 1
    )
