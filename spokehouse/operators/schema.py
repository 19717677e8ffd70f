"""Schema validation and type casting for source tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, when

from spokehouse.datasets import Dataset, ColumnType
from spokehouse.errors import MissingColumnsError, UnreadableValuesError
from spokehouse.functions.parsing import is_unparseable, parse
from spokehouse.operators.rows import union_all


def require_columns(df: DataFrame, required: Sequence[str], source: str) -> None:
    """Raise `MissingColumnsError` if a column is missing (case-sensitive). Reads no rows."""
    missing = set(required).difference(df.columns)
    if missing:
        raise MissingColumnsError(source, sorted(missing, key=required.index))


def cast_columns(
    raw_df: DataFrame, dataset: Dataset, keep: Sequence[str] = ()
) -> DataFrame:
    """Cast a dataset's columns and append `keep` unchanged. Unparseable values become null."""
    typed_cols = [
        parse(column, column_type).alias(column)
        for column, column_type in dataset.kinds.items()
    ]
    return raw_df.select(*typed_cols, *keep)


def find_cast_failures(raw_tables: Mapping[Dataset, DataFrame]) -> DataFrame:
    """Return one row for each non-empty source value that cannot be parsed as its expected type."""
    return union_all(
        _find_dataset_cast_failures(df, dataset) for dataset, df in raw_tables.items()
    )


def require_valid_casts(failures: DataFrame) -> None:
    """Raise `UnreadableValuesError` on numeric or boolean failures. Bad dates are tolerated."""
    fatal_failures = failures.where(col("expected_type") != ColumnType.DATE.value)
    if counts := sorted(
        fatal_failures.groupBy("dataset", "column_name").count().collect()
    ):
        summary = ", ".join(
            f"{count} in {dataset}.{column}" for dataset, column, count in counts
        )
        raise UnreadableValuesError(
            f"Unreadable values: {summary}", sum(row[2] for row in counts)
        )


def _find_dataset_cast_failures(raw_df: DataFrame, dataset: Dataset) -> DataFrame:
    failure_exprs = [
        when(
            is_unparseable(column, column_type),
            struct(
                lit(column).alias("column_name"),
                lit(column_type.value).alias("expected_type"),
                col(column).alias("raw_value"),
            ),
        )
        for column, column_type in dataset.kinds.items()
        if column_type is not ColumnType.TEXT
    ]
    return (
        raw_df.select(
            col(dataset.key).alias("record_key"), inline(array(*failure_exprs))
        )
        .where("raw_value IS NOT NULL")
        .select(lit(dataset.name).alias("dataset"), "*")
    )
