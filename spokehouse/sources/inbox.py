"""Parse CSV files stored one per row: `file_id`, `dataset`, `file_name`, `received_at`, `content`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    explode,
    expr,
    get,
    size,
    when,
)

from spokehouse.datasets import DATASETS, Dataset
from spokehouse.functions.csv_text import (
    column_names,
    header_line,
    missing_columns,
    split_fields,
    split_lines,
)


def check_headers(files: DataFrame) -> DataFrame:
    """Filter to files of known datasets and add `header_columns`, `missing_columns` and `passed`."""
    missing = coalesce(
        *[
            when(
                col("dataset") == dataset.name,
                missing_columns("_names", dataset.columns),
            )
            for dataset in DATASETS
        ]
    )
    return (
        files.where(col("dataset").isin([dataset.name for dataset in DATASETS]))
        .withColumn("_names", column_names(header_line("content")))
        .withColumns(
            {
                "header_columns": size("_names"),
                "missing_columns": array_join(missing, ","),
            }
        )
        .withColumn("passed", col("missing_columns") == "")
        .drop("_names")
    )


def read_records(files: DataFrame, dataset: Dataset) -> DataFrame:
    """Parse a dataset's files into `file_id`, `source_file`, `received_at` and its string columns.

    Files whose header is missing a required column are skipped. Requires no shuffle.
    """
    audit_cols = ["file_id", "source_file", "received_at"]
    split_df = (
        files.where(col("dataset") == dataset.name)
        .withColumnRenamed("file_name", "source_file")
        .select(*audit_cols, split_lines("content").alias("lines"))
        .withColumn("names", column_names(get("lines", 0)))
    )
    has_valid_header = size(missing_columns("names", dataset.columns)) == 0
    positions = ", ".join(
        f"int(array_position(names, '{name}') - 1)" for name in dataset.columns
    )
    records = split_df.withColumn("positions", expr(f"array({positions})")).select(
        *audit_cols,
        "positions",
        explode(when(has_valid_header, F.slice("lines", 2, size("lines")))).alias(
            "line"
        ),
    )
    return records.withColumn("fields", split_fields(col("line"))).selectExpr(
        *audit_cols,
        *[
            f"nullif(get(fields, positions[{i}]), '') AS {name}"
            for i, name in enumerate(dataset.columns)
        ],
    )
