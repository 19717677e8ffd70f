"""Shuffle billions of small fixed-size records by packing them into compressed rows.

Stored as one Spark row each, the windows of a corpus would take ten times the space of its text. A
packed row holds all of a batch's records for one bucket. A task loads one bucket at a time.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, pmod

from spokehouse.llm.arrays import run_offsets
from spokehouse.llm.batches import Batches, map_batches

PACKED_RECORDS_SCHEMA = (
    "bucket int, salt long, records int, numbers binary, content binary"
)

# Updates records in place between shuffle stages. May reassign them within the given bucket range.
Combiner = Callable[[np.ndarray, range], None]


@dataclass(frozen=True)
class Buckets:
    """`count` buckets for records whose `layout` has a `bucket` field and may end in `content`.

    A batch is split at most `fan_out` ways, so packed rows stay large enough to compress well.
    With more buckets than that, a packed row is routed to a bucket range and split again there.
    With more than `max_tasks` buckets, each task processes several sequentially, so worker memory
    and the number of shuffle blocks stay bounded as the corpus grows.
    """

    count: int
    layout: np.dtype
    fan_out: int = 1024
    max_tasks: int = 1 << 15

    @property
    def shuffles(self) -> int:
        """The number of shuffle stages needed to route a record to its bucket."""
        stages = 1
        while self.fan_out**stages < self.count:
            stages += 1
        return stages

    def pack(self, records: np.ndarray, width: int | None = None) -> list:
        """Pack records into one compressed row per `width` buckets and return the columns."""
        width = width or self._first_width
        range_ids = records["bucket"] // width
        order = np.argsort((range_ids % self.fan_out).astype(np.uint16), kind="stable")
        range_ids, (numbers, content) = range_ids[order], self._parts(
            records.take(order)
        )
        offsets = run_offsets(range_ids)
        compress = zstandard.ZstdCompressor(level=1).compress
        return [
            range_ids[offsets[:-1]] * width,
            # The salt spreads rows across their bucket range. A sum is independent of record order.
            [
                numbers[a:b].sum(dtype=np.int64) if width > 1 else 0
                for a, b in pairwise(offsets)
            ],
            np.diff(offsets),
            # Transpose for compression: adjacent records have similar bytes at the same position.
            [compress(numbers[a:b].T.copy()) for a, b in pairwise(offsets)],
            [compress(content[a:b].tobytes()) for a, b in pairwise(offsets)],
        ]

    def deliver(
        self, packed_df: DataFrame, combine: Combiner | None = None
    ) -> DataFrame:
        """Shuffle packed rows so that each bucket's rows are contiguous within one partition."""
        width = self._first_width
        while width > 1:
            range_size = least(lit(width), self.count - col("bucket"))
            salted_df = packed_df.withColumn(
                "bucket", col("bucket") + pmod(F.hash("salt"), range_size)
            )
            width //= self.fan_out
            split = partial(self._split, width=width, combine=combine)
            packed_df = map_batches(
                self._gathered(salted_df), split, PACKED_RECORDS_SCHEMA
            )
        return self._gathered(packed_df)

    def unpack(self, batches: Batches) -> Iterator[np.ndarray]:
        """Yield the decompressed records of each bucket in a shuffled partition."""
        packed_rows = (row for batch in batches for row in batch.to_pylist())
        for _, bucket_rows in groupby(packed_rows, itemgetter("bucket")):
            yield self._records(list(bucket_rows))

    def _gathered(self, packed_df: DataFrame) -> DataFrame:
        if self.count <= self.max_tasks:
            return packed_df.repartitionById(self.count, "bucket")
        partition_id = col("bucket") % self.max_tasks
        return packed_df.repartitionById(
            self.max_tasks, partition_id
        ).sortWithinPartitions("bucket")

    def _split(
        self, batches: Batches, width: int, combine: Combiner | None
    ) -> Iterator[list]:
        parent_width = width * self.fan_out
        for records in self.unpack(batches):
            if combine:
                first_bucket = int(records["bucket"][0]) // parent_width * parent_width
                combine(
                    records,
                    range(first_bucket, min(first_bucket + parent_width, self.count)),
                )
            yield self.pack(records, width)

    def _records(self, packed_rows: list[dict]) -> np.ndarray:
        records = np.empty(sum(row["records"] for row in packed_rows), self.layout)
        numbers, content = self._parts(records)
        decompress = zstandard.ZstdDecompressor().decompress
        end = 0
        for row in packed_rows:
            size = row["records"]
            dest, end = slice(end, end + size), end + size
            numbers[dest] = (
                np.frombuffer(decompress(row["numbers"]), np.uint8).reshape(-1, size).T
            )
            content[dest] = np.frombuffer(decompress(row["content"]), np.uint8).reshape(
                size, -1
            )
        return records

    def _parts(self, records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        raw = records.view(np.uint8).reshape(len(records), self.layout.itemsize)
        _, content_offset = self.layout.fields.get(
            "content", (None, self.layout.itemsize)
        )
        return raw[:, :content_offset], raw[:, content_offset:]

    @property
    def _first_width(self) -> int:
        return self.fan_out ** (self.shuffles - 1)


def batch_records(
    arrays: Iterable[np.ndarray], target_bytes: int
) -> Iterator[np.ndarray]:
    """Concatenate consecutive record arrays into batches of about `target_bytes` bytes."""
    buffer, buffered_bytes = [], 0
    for array in arrays:
        buffer.append(array)
        buffered_bytes += array.nbytes
        if buffered_bytes >= target_bytes:
            yield concat_records(buffer)
            buffer, buffered_bytes = [], 0
    if buffered_bytes:
        yield concat_records(buffer)


def concat_records(arrays: list[np.ndarray]) -> np.ndarray:
    """Concatenate record arrays as raw bytes to avoid NumPy's field-by-field copy."""
    return np.concatenate([array.view(np.uint8) for array in arrays]).view(
        arrays[0].dtype
    )
