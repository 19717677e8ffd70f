"""Tiled pairwise comparison within candidate groups, and clustering of the duplicates found."""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from spokehouse.llm.arrays import run_offsets
from spokehouse.llm.batches import Batches, map_batches
from spokehouse.operators.components import connected_components
from spokehouse.operators.joins import skew_safe_join
from spokehouse.operators.rows import hash_repartition
from spokehouse.sources.scratch import materialize

_TILE_KEY_COLUMNS = ["group", "lower_slice", "upper_slice"]


class Tiles(NamedTuple):
    """A batch of complete tiles. Each row in [`starts`, `left_ends`) is compared with the later
    rows in [`right_starts`, `ends`)."""

    rows: pa.RecordBatch
    starts: np.ndarray
    left_ends: np.ndarray
    right_starts: np.ndarray
    ends: np.ndarray


def assign_tiles(
    members: DataFrame, slice_size: int, clique: str | None = None
) -> DataFrame:
    """Assign the members (`node`) of each `group` to tiles so each pair is compared exactly once.

    A group with at most `slice_size` members forms one tile. Larger groups are hashed into slices
    of about that size, with one tile per pair of slices, so no task processes the whole group.

    Members with the same value in the `clique` column need no comparison. A group's largest clique
    gets dedicated slices that are paired only with the remaining slices, so its tile count grows
    linearly rather than quadratically with its size.
    """
    label = col(clique) if clique else lit(None).cast("long")
    clique_size = when(isnotnull("label"), col("count"))
    max_clique_size = zeroifnull(F.max(clique_size))
    label_counts = members.groupBy("group", label.alias("label")).count()
    slice_counts = label_counts.groupBy("group").agg(
        max_by("label", clique_size).alias("largest_clique"),
        ceil(max_clique_size / slice_size).alias("clique_slices"),
        ceil((F.sum("count") - max_clique_size) / slice_size).alias("slices"),
    )
    split_groups = materialize(slice_counts.where("slices > 1 OR clique_slices > 0"))
    joined = skew_safe_join(members, split_groups, ["group"], "left")

    slices = coalesce("slices", lit(1))
    clique_slices = zeroifnull("clique_slices")
    in_clique = label == col("largest_clique")
    node_hash = xxhash64("node")
    other_slice = col("other")
    own_slice = when(in_clique, slices + pmod(node_hash, clique_slices)).otherwise(
        pmod(node_hash, slices)
    )
    num_tiles = when(in_clique, slices).otherwise(slices + clique_slices)
    paired_slices = when(num_tiles > 0, sequence(lit(0), num_tiles - 1))
    return joined.withColumn("other", explode(paired_slices)).select(
        *members.columns,
        least(own_slice, other_slice).alias("lower_slice"),
        greatest(own_slice, other_slice).alias("upper_slice"),
        (own_slice > other_slice).cast("int").alias("side"),
    )


def compare_tiles(
    tiled: DataFrame, compare: Callable[[Tiles], Iterator[Sequence]], output_schema: str
) -> DataFrame:
    """Repartition the output of `assign_tiles` by tile and apply `compare` to each batch."""

    def compare_partition(batches: Batches) -> Iterator[Sequence]:
        for batch in _align_batches_to_tiles(batches):
            yield from compare(_build_tiles(batch))

    sorted_df = hash_repartition(tiled, *_TILE_KEY_COLUMNS).sortWithinPartitions(
        *_TILE_KEY_COLUMNS, "side", "node"
    )
    return map_batches(sorted_df, compare_partition, output_schema)


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each `node` with its connected component in the graph defined by `edges` (`a`, `b`).

    Adds `component`, a representative node, and `component_id`, the component's minimum `first_id`.
    """
    components = connected_components(edges)
    linked = materialize(
        skew_safe_join(nodes.select("node", "first_id"), components, ["node"])
    )
    min_ids = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labelled = skew_safe_join(linked, min_ids, ["component"]).drop("first_id")
    return skew_safe_join(nodes, labelled, ["node"], "left").withColumns(
        {
            "component": coalesce("component", "node"),
            "component_id": coalesce("component_id", "first_id"),
        }
    )


def _align_batches_to_tiles(batches: Batches) -> Batches:
    """Carry each batch's last tile over to the next batch so that no tile spans batches."""
    carryover = []
    for batch in batches:
        combined = pa.concat_batches([*carryover, batch])
        last_tile_start = _tile_offsets(combined)[-2]
        carryover = [combined.slice(last_tile_start)]
        if last_tile_start:
            yield combined.slice(0, last_tile_start)
    yield from carryover


def _tile_offsets(batch: pa.RecordBatch) -> np.ndarray:
    return run_offsets(*[batch[name].to_numpy() for name in _TILE_KEY_COLUMNS])


def _build_tiles(batch: pa.RecordBatch) -> Tiles:
    offsets = _tile_offsets(batch)
    starts, ends = offsets[:-1], offsets[1:]
    left_ends = ends - np.add.reduceat(batch["side"].to_numpy(), starts)
    is_diagonal = (
        batch["lower_slice"].to_numpy()[starts]
        == batch["upper_slice"].to_numpy()[starts]
    )
    return Tiles(
        batch, starts, left_ends, np.where(is_diagonal, starts, left_ends), ends
    )
