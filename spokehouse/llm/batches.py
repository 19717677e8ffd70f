"""Helpers for running NumPy and Arrow code on record batches in Spark tasks."""

import pickle
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, inline
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spokehouse.llm.columns import columns_except

Batches = Iterator[pa.RecordBatch]

# Intermediate arrays are tens of times larger than the input text, so this bounds worker memory.
BATCH_BYTES = 2 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def with_arrow_columns(
    df: DataFrame,
    func: Callable[..., Sequence],
    input_cols: Sequence[Column],
    output_schema: str,
) -> DataFrame:
    """Add the columns in `output_schema`, a DDL string, using an Arrow UDF.

    `func` takes one Arrow array per input column and returns one array or list per output column.
    Each row is evaluated once, even if downstream filters reference the results.
    """
    _limit_batch_bytes(df.sparkSession)
    schema = StructType.fromDDL(output_schema)
    arrow_schema = to_arrow_schema(schema)

    def compute(*arrays):
        return _to_record_batch(func(*arrays), arrow_schema).to_struct_array()

    results = arrow_udf(compute, schema)(*input_cols)
    return df.select(*columns_except(df, schema.names), inline(array(results)))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterator[Sequence]], output_schema: str
) -> DataFrame:
    """Apply `func` to each partition's batches. It yields one array or list per output column."""
    _limit_batch_bytes(df.sparkSession)
    schema = StructType.fromDDL(output_schema)
    arrow_schema = to_arrow_schema(schema)

    def compute(batches):
        return (_to_record_batch(columns, arrow_schema) for columns in func(batches))

    return df.mapInArrow(compute, schema)


def broadcast_model(spark: SparkSession, model) -> Broadcast:
    """Broadcast an object from this package. The caller is responsible for limiting its size."""
    return spark.sparkContext.broadcast(_PickleByValue(cloudpickle.dumps(model)))


class _PickleByValue:
    """Unpickles as the wrapped object, whose class a plain broadcast would pickle by reference."""

    def __init__(self, pickled: bytes):
        self.pickled = pickled

    def __reduce__(self):
        return pickle.loads, (self.pickled,)


def _to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


def _limit_batch_bytes(spark: SparkSession) -> None:
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(BATCH_BYTES))
