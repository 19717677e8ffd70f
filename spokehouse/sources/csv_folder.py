"""Read and write datasets as CSV files in a folder. Each file's header defines its columns."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    expr,
    floor,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_extract,
    size,
    transform,
    translate,
    when,
    zeroifnull,
)
from pyspark.sql.types import StringType, StructField, StructType

from spokehouse.datasets import DATASETS, Dataset, ColumnType
from spokehouse.errors import MissingColumnsError, UnwritableValuesError
from spokehouse.functions.csv_text import (
    column_names,
    has_content,
    missing_columns,
    text_through_header,
)
from spokehouse.operators.joins import skew_safe_join
from spokehouse.operators.rows import first_row_per_partition
from spokehouse.sources.folders import Folder
from spokehouse.sources.scratch import materialize, scratch_folder

# Without the second option, the reader would treat a double backslash as an escaped backslash.
CSV_OPTIONS = {"header": True, "charToEscapeQuoteEscaping": "\0"}

# Up to this size, reading a whole file is cheaper than launching a task for its first line.
SMALL_FILE_BYTES = 4 << 20

# Target file size when merging archived files that share a header.
_MERGED_BYTES = 2 << 20

# Partition column that records how many archived files were merged into each output file.
_MERGED_COUNT_COLUMN = "spokehouse_merged_files"
_MERGED_COUNT_PATTERN = rf"/{_MERGED_COUNT_COLUMN}=(\d+)/[^/]*$"

# With these settings, each file of up to a terabyte is read by its own task.
_ONE_FILE_PER_TASK = {
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
    "spark.sql.files.maxPartitionNum": str(2**31 - 1),
}


def read_csv_dataset(spark: SparkSession, folder: str, dataset: Dataset) -> DataFrame:
    """Read all records of a dataset as strings, with the union of the columns in its files.

    Reads `<name>.csv` and the files in `<name>/` or `dataset=<name>/` under `folder`. Headers are
    validated eagerly: raises `MissingColumnsError` if any file is missing a required column.
    Validation reads large files only up to their header.
    """
    path = f"{folder}/{{{dataset.name}.csv,{dataset.name},dataset={dataset.name}}}"
    lines = spark.read.text(path)
    file_count = len(lines._jdf.inputFiles())
    headers = materialize(
        _parse_headers(_first_lines_of_small_files(lines, dataset.columns))
    )
    column_stats = _describe_columns(headers)
    if _find_missing_columns(dataset, column_stats, file_count):
        headers = headers.union(
            materialize(_parse_headers(_first_lines_of_large_files(spark, path)))
        )
        column_stats = _describe_columns(headers)
    if missing := _find_missing_columns(dataset, column_stats, file_count):
        raise MissingColumnsError(
            dataset.name, missing, _count_rejected_files(lines, headers, dataset)
        )

    names = _deduplicate_column_names(
        [column.name for column in column_stats] or dataset.columns
    )
    if all(c.files == file_count and c.leftmost == c.rightmost for c in column_stats):
        return _read_by_position(spark, path, names)
    width = max(column.rightmost for column in column_stats) + 1
    return _read_by_header(spark, path, names, headers, width)


def unpack_csv_files(files: DataFrame) -> str:
    """Write archived files (`dataset`, `content`) to a new scratch folder and return its path.

    Creating, listing and opening a small file costs far more than processing its records, so files
    that are identical through the end of their header are merged, even if the header is invalid.
    """
    spark = files.sparkSession
    folder = scratch_folder(spark, "csv")
    dataset_names = [dataset.name for dataset in DATASETS]
    for name in dataset_names:
        Folder(spark, folder).make(f"dataset={name}")
    merged_df = _merge_files(files.where(col("dataset").isin(dataset_names)))
    writer = merged_df.write.mode("append").partitionBy("dataset", _MERGED_COUNT_COLUMN)
    writer.option("maxRecordsPerFile", 1).text(folder)
    return folder


def sanitize_for_csv(rows: DataFrame, dataset: Dataset) -> DataFrame:
    """Ensure that string rows contain no line breaks, which would split a CSV record in two.

    In numeric and boolean columns, line breaks are replaced with spaces, which cast the same way.
    Line breaks in any other column raise `UnwritableValuesError`, listing the affected columns.
    """
    exact_types = (ColumnType.TEXT, ColumnType.DATE)
    paddable_cols = [
        column for column, dtype in dataset.kinds.items() if dtype not in exact_types
    ]
    other_cols = [column for column in rows.columns if column not in paddable_cols]
    count_exprs = [
        count_if(col(f"`{column}`").rlike(r"[\r\n]")) for column in other_cols
    ]
    counts = rows.select(count_exprs).first() if other_cols else []
    if violations := [
        f"{n} in {dataset.name}.{column}" for column, n in zip(other_cols, counts) if n
    ]:
        raise UnwritableValuesError(
            f"Values with line breaks: {', '.join(violations)}", sum(counts)
        )
    return rows.withColumns(
        {column: translate(column, "\r\n", "  ") for column in paddable_cols}
    )


def write_csv_dataset(rows: DataFrame, folder: str, dataset: Dataset) -> None:
    """Write the output of `sanitize_for_csv` for `read_csv_dataset`. Fails if the dataset exists."""
    no_trim_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    rows.write.options(**CSV_OPTIONS, **no_trim_options).csv(f"{folder}/{dataset.name}")


def _merge_files(files: DataFrame) -> DataFrame:
    """Merge files that share a header, returning `dataset`, the source file count and `content`."""
    split_df = files.withColumn("head", text_through_header("content")).selectExpr(
        "dataset",
        "head",
        "substr(content, length(head) + 1) AS records",
        "spark_partition_id() AS split",
    )
    group_keys = ["dataset", "head", "split"]
    ordered_window = Window.partitionBy(*group_keys).orderBy("records")
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    part_index = floor(
        F.sum(octet_length("records")).over(running_window) / _MERGED_BYTES
    )
    content = concat_ws("", "head", collect_list("records"))
    return (
        split_df.withColumn("part", part_index)
        .groupBy(*group_keys, "part")
        .agg(count("*").alias(_MERGED_COUNT_COLUMN), content.alias("content"))
        .select("dataset", _MERGED_COUNT_COLUMN, "content")
    )


def _count_rejected_files(
    lines: DataFrame, headers: DataFrame, dataset: Dataset
) -> int:
    """Count the files missing a required column. A merged file counts once per source file."""
    matches = [re.search(_MERGED_COUNT_PATTERN, file) for file in lines.inputFiles()]
    valid_headers = headers.where(size(missing_columns("names", dataset.columns)) == 0)
    file_count = coalesce(
        regexp_extract("file", _MERGED_COUNT_PATTERN, 1).try_cast("bigint"), lit(1)
    )
    (valid_count,) = valid_headers.select(zeroifnull(F.sum(file_count))).first()
    return sum(int(match[1]) if match else 1 for match in matches) - valid_count


def _first_lines_of_small_files(lines: DataFrame, required: Sequence[str]) -> DataFrame:
    """Return each small `file` with its first non-blank `line`.

    Like Spark's CSV reader, this checks only the first block of a file. Lines that contain no
    required column name are set to null, so data records aggregate into one row before the shuffle.
    """
    has_required_column = " OR ".join(f"contains(line, '{name}')" for name in required)
    candidates = _filter_first_blocks(
        lines, f"_metadata.file_size <= {SMALL_FILE_BYTES}"
    ).select(
        "file",
        when(expr(has_required_column), col("line")).alias("line"),
        monotonically_increasing_id().alias("position"),
    )
    return (
        candidates.groupBy("file", "line")
        .agg(F.min("position").alias("position"))
        .groupBy("file")
        .agg(min_by("line", "position").alias("line"))
    )


def _first_lines_of_large_files(spark: SparkSession, path: str) -> DataFrame:
    """Return each large file's first non-blank line, using one task per file that stops there."""
    session = spark.newSession()
    settings = spark.conf.getAll | _ONE_FILE_PER_TASK
    for key, value in settings.items() - session.conf.getAll.items():
        # Spark does not allow application-level configs to be set on a session.
        if session.conf.isModifiable(key) or not key.startswith("spark."):
            session.conf.set(key, value)
    lines = _filter_first_blocks(
        session.read.text(path), f"_metadata.file_size > {SMALL_FILE_BYTES}"
    )
    return first_row_per_partition(lines)


def _filter_first_blocks(lines: DataFrame, file_filter: str) -> DataFrame:
    """Return the non-blank lines in each file's first block. Filtered-out files are not opened."""
    first_block_lines = lines.where(file_filter).where("_metadata.file_block_start = 0")
    non_blank_lines = first_block_lines.where(has_content(col("value")))
    return non_blank_lines.selectExpr("_metadata.file_path AS file", "value AS line")


def _parse_headers(first_lines: DataFrame) -> DataFrame:
    return first_lines.select("file", column_names(col("line")).alias("names"))


def _find_missing_columns(
    dataset: Dataset, column_stats: list[Row], file_count: int
) -> list[str]:
    """Return the required columns that are missing from at least one file."""
    file_count_by_column = {column.name: column.files for column in column_stats}
    return [
        name
        for name in dataset.columns
        if file_count_by_column.get(name, 0) < file_count
    ]


def _describe_columns(headers: DataFrame) -> list[Row]:
    """Return the file count and min/max position of each column name, ordered by position."""
    column_stats = (
        headers.select(posexplode("names").alias("position", "name"))
        .groupBy("name")
        .agg(
            count("*").alias("files"),
            F.min("position").alias("leftmost"),
            F.max("position").alias("rightmost"),
        )
    )
    return sorted(
        column_stats.collect(), key=lambda column: (column.leftmost, column.name)
    )


def _deduplicate_column_names(names: Sequence[str]) -> list[str]:
    """Keep the first occurrence of each name, since table columns cannot differ only in case."""
    unique_names: dict[str, str] = {}
    for name in names:
        unique_names.setdefault(name.lower(), name)
    return list(unique_names.values())


def _read_by_position(
    spark: SparkSession, path: str, names: Sequence[str]
) -> DataFrame:
    schema = StructType([StructField(name, StringType()) for name in names])
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .csv(path)
        .drop(_MERGED_COUNT_COLUMN)
    )


def _read_by_header(
    spark: SparkSession, path: str, names: Sequence[str], headers: DataFrame, width: int
) -> DataFrame:
    """Read files with different layouts in one scan, resolving columns by each file's header."""
    records = _read_by_position(spark, path, [f"field_{i}" for i in range(width)])
    records = records.select(
        col("_metadata.file_path").alias("file"),
        array(*records.columns).alias("fields"),
    )
    lower_names = transform("names", lower)
    positions = array(
        *[array_position(lower_names, lower(lit(name))) - 1 for name in names]
    )
    layouts = headers.select("file", positions.cast("array<int>").alias("positions"))
    output_cols = [
        expr(f"get(fields, positions[{i}])").alias(name) for i, name in enumerate(names)
    ]
    return skew_safe_join(records, layouts, ["file"]).select(output_cols)
