"""Detect near-duplicate texts with SimHash, comparing 64 fingerprints at a time on bit planes.

When fingerprints are split into blocks, two within Hamming distance `max_distance` differ in at
most that many blocks. The distinct fingerprints are grouped once per combination of matching blocks
(Manku, Jain and Das Sarma, WWW 2007), so comparing only within groups misses no matching pair.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    min_by,
    struct,
    xxhash64,
)

from spokehouse.llm.arrays import concat_ranges, union_sets
from spokehouse.llm.batches import with_arrow_columns
from spokehouse.llm.columns import (
    left_join_null_safe,
    column,
    row_hash,
    unique_column_name,
    utf8_bytes,
)
from spokehouse.llm.tiles import Tiles, compare_tiles, assign_tiles, with_component_ids
from spokehouse.operators.joins import skew_safe_join
from spokehouse.operators.rows import repartition_small_scan
from spokehouse.sources.scratch import materialize

SEED = 42

_SHINGLES_PER_STEP = 1 << 16
_QUERIES_PER_STEP = 512
_GROUP_SIZE = 1024
# Entry n is the 64-bit mask with the lowest n bits set, for n from 0 to 64.
_LOW_BIT_MASKS = np.array([(1 << bits) - 1 for bits in range(65)], np.uint64)


def with_fingerprints(
    docs: DataFrame, shingle_words: int = 4, text: str = "text"
) -> DataFrame:
    """Add `fingerprint`: the bits that are set in the XXH64 of over half of a text's shingles.

    Text is split on ASCII whitespace, and A-Z is lowercased. A text shorter than `shingle_words`
    is treated as a single shingle. Null texts and texts without words get fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array):
        return [[_fingerprint(text, shingle_words) for text in texts.to_pylist()]]

    return with_arrow_columns(
        docs, compute_fingerprints, [utf8_bytes(text)], "fingerprint long"
    )


def simhash_clusters(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `fingerprint`, `component` and `component_id` per document.

    Documents are connected if their fingerprints differ in at most `max_distance` bits. `component`
    identifies a cluster by one of its fingerprints, and `component_id` by its minimum id, which is
    null only if all its ids are. Null texts and texts without words form an ordinary cluster. Rows
    that share an id are treated as separate documents, distinguished by `text_hash`.
    """
    texts_df = docs.select(column(doc_id).alias("doc_id"), column(text).alias("text"))
    hashed_df = repartition_small_scan(texts_df).withColumn(
        "text_hash", xxhash64("text")
    )
    fingerprints_df = materialize(
        with_fingerprints(hashed_df, shingle_words).drop("text")
    )
    return with_fingerprint_clusters(fingerprints_df, max_distance)


def with_fingerprint_clusters(
    fingerprints_df: DataFrame, max_distance: int = 4, slice_size: int = 4096
) -> DataFrame:
    """Add `component` and `component_id` to a DataFrame with `doc_id` and `fingerprint` columns.

    Fingerprints are deduplicated first. Groups larger than `slice_size` are split across tasks.
    """
    if not 0 <= max_distance < 32:
        raise ValueError(f"max_distance must be from 0 to 31, not {max_distance}")
    nodes_df = materialize(
        fingerprints_df.groupBy(col("fingerprint").alias("node")).agg(
            F.min("doc_id").alias("first_id")
        )
    )
    group_keys = [
        xxhash64(lit(mask_index), col("node").bitwiseAND(lit(mask)))
        for mask_index, mask in enumerate(block_masks(max_distance, nodes_df.count()))
    ]
    members_df = nodes_df.select("node", explode(array(*group_keys)).alias("group"))
    find_edges = partial(_find_spanning_edges, max_distance=max_distance)
    edges_df = compare_tiles(
        assign_tiles(members_df, slice_size), find_edges, "a long, b long"
    )
    clusters_df = with_component_ids(nodes_df, edges_df).drop("first_id")
    return left_join_null_safe(fingerprints_df, clusters_df, node=col("fingerprint"))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Keep exactly one unmodified row per `simhash_clusters` cluster: the one with the minimum id.

    Ties are broken by the text hash, then by the hash of the whole row.
    """
    clusters_df = simhash_clusters(docs, shingle_words, max_distance, text, doc_id)
    representatives_df = materialize(
        clusters_df.where("doc_id <=> component_id")
        .groupBy("component", "doc_id")
        .agg(F.min("text_hash").alias("text_hash"), count("*").alias("rows"))
    )
    join_keys = {
        unique_column_name(docs, "doc_id"): column(doc_id),
        unique_column_name(docs, "text_hash"): xxhash64(column(text)),
    }
    keys_df = representatives_df.select("doc_id", "text_hash").toDF(*join_keys)
    matched_df = skew_safe_join(
        docs.withColumns(join_keys), keys_df, list(join_keys), "semi", nulls_match=True
    )
    if representatives_df.where("rows > 1").isEmpty():
        return matched_df.drop(*join_keys)
    first_row = min_by(struct(*map(column, docs.columns)), row_hash(docs))
    return matched_df.groupBy(*join_keys).agg(first_row.alias("row")).select("row.*")


def block_masks(max_distance: int, num_fingerprints: int) -> list[int]:
    """Return bit masks such that fingerprints within `max_distance` match under at least one.

    More blocks give more masks, each covering more bits. Uses the fewest that keep groups small.
    """
    num_blocks = max_distance + 1
    while (
        num_fingerprints >> (64 * (num_blocks - max_distance) // num_blocks)
        > _GROUP_SIZE
    ):
        num_blocks += 1
    blocks = np.diff(_LOW_BIT_MASKS[np.arange(num_blocks + 1) * 64 // num_blocks]).view(
        np.int64
    )
    return [
        int(np.bitwise_or.reduce(subset))
        for subset in combinations(blocks, num_blocks - max_distance)
    ]


def bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose to bit planes: `planes[b, w]` holds bit `b` of 64 fingerprints starting at `64 * w`."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % 64))
    bits = np.unpackbits(
        padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
    )
    return np.packbits(bits.T.copy(), axis=1, bitorder="little").view(np.uint64)


def lanes_within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    lanes: np.ndarray,
    radius: int,
) -> np.ndarray:
    """Return, per query, a bit mask of the `lanes` in its block within Hamming distance `radius`.

    Each lane counts its differing bits in a bit-sliced counter. A carry-save adder consumes two
    planes at a time, and the counters are biased to overflow when the distance exceeds the radius.
    A block is pruned once all its lanes have overflowed.
    """
    counter_bits = max(1, radius.bit_length())
    bias = (1 << counter_bits) - 1 - radius
    counter = [
        np.full(len(lanes), _LOW_BIT_MASKS[64 * (bias >> d & 1)])
        for d in range(counter_bits)
    ]
    match_masks, active = np.zeros_like(lanes), np.arange(len(lanes))

    def get_mismatches(bit: int) -> np.ndarray:
        return planes[bit][blocks] ^ (queries << (63 - bit) >> 63).view(np.uint64)

    for bit in range(0, 64, 2):
        first = get_mismatches(bit)
        second = get_mismatches(bit + 1)
        parity = first ^ second
        counter[0], carry = counter[0] ^ parity, first & second | counter[0] & parity
        for digit in range(1, counter_bits):
            counter[digit], carry = counter[digit] ^ carry, counter[digit] & carry
        lanes = lanes & ~carry
        if bit % 8 == 6:
            remaining = np.flatnonzero(lanes)
            active, queries, blocks, lanes, *counter = (
                values[remaining]
                for values in (active, queries, blocks, lanes, *counter)
            )
            if not len(remaining):
                break
    match_masks[active] = lanes
    return match_masks


def _find_spanning_edges(tiles: Tiles, max_distance: int) -> Iterator[tuple]:
    """Yield at most one edge per member, enough to connect every near-duplicate pair in the tiles."""
    nodes = tiles.rows["node"].to_numpy()
    planes = bit_planes(nodes)
    roots = np.arange(len(nodes))
    sizes = tiles.left_ends - tiles.starts
    queries = concat_ranges(tiles.starts, sizes)
    lower_bounds = np.maximum(np.repeat(tiles.right_starts, sizes), queries + 1)
    upper_bounds = np.repeat(tiles.ends, sizes)

    for start in range(0, len(queries), _QUERIES_PER_STEP):
        query, low, high = (
            x[start : start + _QUERIES_PER_STEP]
            for x in (queries, lower_bounds, upper_bounds)
        )
        counts = (high + 63) // 64 - low // 64
        blocks = concat_ranges(low // 64, counts)
        query, low, high = (np.repeat(values, counts) for values in (query, low, high))
        lanes = (
            _LOW_BIT_MASKS[(high - 64 * blocks).clip(0, 64)]
            ^ _LOW_BIT_MASKS[(low - 64 * blocks).clip(0, 64)]
        )
        lanes = lanes_within_radius(planes, nodes[query], blocks, lanes, max_distance)
        hits = np.flatnonzero(lanes)
        bits = np.flatnonzero(
            np.unpackbits(lanes[hits].view(np.uint8), bitorder="little")
        )
        union_sets(
            roots, query[hits[bits >> 6]], 64 * blocks[hits[bits >> 6]] + (bits & 63)
        )

    has_edge = nodes != nodes[roots]
    yield nodes[has_edge], nodes[roots[has_edge]]


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    hashes = map(xxhash.xxh64_digest, map(b" ".join, zip(*shifted)), repeat(SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while digests := b"".join(islice(hashes, _SHINGLES_PER_STEP)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.int32)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )
