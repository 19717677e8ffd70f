"""Near-duplicate embeddings, found by a forest of random-projection trees with spill.

Each node of a tree splits its vectors at their median along a random direction. A vector close to
the split spills into both children, which keeps most close pairs together, and further trees catch
the rest. Only vectors that share a leaf are compared.

No tree can split a *crowd*, a group of near copies that would overfill a leaf. But two vectors that
each lie within half the linking angle of one centre are linked. One cosine per member thus proves
all links inside a crowd, and the leaves compare its members only with the vectors outside it.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    broadcast,
    coalesce,
    col,
    exists,
    greatest,
    isnull,
    monotonically_increasing_id,
    posexplode,
    shiftright,
    when,
    xxhash64,
    zeroifnull,
)

from spokehouse.llm.arrays import mix64, sizes_to_offsets, concat_ranges, union_sets
from spokehouse.llm.batches import broadcast_model, with_arrow_columns
from spokehouse.llm.columns import left_join_null_safe, column
from spokehouse.llm.passes import materialize_with_shuffle_cleanup
from spokehouse.llm.tiles import Tiles, compare_tiles, assign_tiles, with_component_ids
from spokehouse.operators.joins import skew_safe_join
from spokehouse.operators.rows import repartition_small_scan, union_all

_NUM_PROJECTIONS = 1024
_MIN_MEDIAN_SAMPLES = 16
_MIN_DENSE_CLUSTER_SIZE = 4
_ROWS_PER_STEP = 256
# Cosines this near the threshold are computed again, by one formula whatever leaf holds the pair.
_ROUNDING_TOLERANCE = 1e-9
_EDGES_SCHEMA = "node long, root long, links long"


@dataclass(frozen=True)
class ForestConfig:
    """More `trees` or more `spill` raise both the recall and the size of the shuffle.

    The trees are deep enough for leaves of `leaf_size` vectors before spill. `spill` is the margin
    around a split, in standard deviations of the gap that a pair at the threshold has along a
    random direction. A path forks at most `max_spills` times. The medians and the centres of crowds
    are fitted on at most `sample_size` vectors. A leaf beyond `slice_size` is shared among tasks,
    which also takes care of a crowd that the sample misses.
    """

    trees: int = 8
    leaf_size: int = 256
    spill: float = 0.35
    max_spills: int = 4
    sample_size: int = 2048
    slice_size: int = 8192


@dataclass
class Forest:
    """The trees for the vectors of one dimension. Node `n` has the children `2n` and `2n + 1`."""

    shape: ForestConfig
    depth: int
    min_cosine: float
    centre: np.ndarray
    crowd_centres: list[np.ndarray] = field(default_factory=list)
    medians: dict[tuple[int, int], pd.Series] = field(default_factory=dict)

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        shape: ForestConfig,
        depth: int,
        min_cosine: float,
        rate: float = 1,
    ) -> "Forest":
        """Fit on unit vectors that were sampled at the given `rate`.

        A node with too few of them splits through their common centre.
        """
        close = sample @ sample.T >= min_cosine
        crowds = _find_dense_cluster_centroids(
            sample, close, max(_MIN_DENSE_CLUSTER_SIZE, rate * shape.leaf_size)
        )
        # Near copies count once, or a large group of them would draw every median into its midst.
        unlike = sample[~np.triu(close, 1).any(axis=0)]
        forest = cls(shape, depth, min_cosine, unlike.mean(axis=0), list(crowds))
        forest.leaves(unlike, fitting=True)
        return forest

    def crowds(self, units: np.ndarray) -> np.ndarray:
        """The first crowd that holds each vector, or -1. Other dimensions get other numbers."""
        centres = np.reshape(self.crowd_centres, (-1, len(self.centre)))
        inside = (
            units @ centres.T
            >= math.sqrt((1 + self.min_cosine) / 2) + _ROUNDING_TOLERANCE
        )
        first = np.column_stack([inside, np.ones(len(units), bool)]).argmax(axis=1)
        return np.where(
            first < len(centres), len(self.centre) * self.shape.sample_size + first, -1
        )

    def leaves(
        self, units: np.ndarray, fitting: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Descend all trees, and return the row and the leaf of each arrival."""
        dimension = len(self.centre)
        directions = _l2_normalize(
            np.random.RandomState(dimension).normal(size=(_NUM_PROJECTIONS, dimension))
        )
        margin = self.shape.spill * math.sqrt(2 * (1 - self.min_cosine) / dimension)
        centred, arrivals = units - self.centre, []
        for tree in range(self.shape.trees):
            rows = np.arange(len(units))
            forks = np.zeros(len(units), np.int64)
            nodes = np.full(len(units), dimension * self.shape.trees + tree)
            for level in range(self.depth):
                direction = directions[
                    mix64(nodes * self.depth + level) % np.uint64(_NUM_PROJECTIONS)
                ]
                along = np.einsum("ij,ij->i", centred[rows], direction)
                if fitting:
                    seen = pd.Series(along).groupby(nodes)
                    self.medians[tree, level] = seen.median()[
                        seen.size() >= _MIN_MEDIAN_SAMPLES
                    ]
                if (tree, level) in self.medians:
                    along -= (
                        self.medians[tree, level]
                        .reindex(nodes, fill_value=0)
                        .to_numpy()
                    )
                spills = (np.abs(along) <= margin) & (forks < self.shape.max_spills)
                nodes = 2 * nodes + (along > 0)
                forks = forks + spills
                rows = np.append(rows, rows[spills])
                forks = np.append(forks, forks[spills])
                nodes = np.append(nodes, nodes[spills] ^ 1)
            arrivals.append(np.stack([rows, nodes]))
        return tuple(np.hstack(arrivals))


def with_embedding_clusters(
    rows: DataFrame,
    min_cosine: float = 0.95,
    shape: ForestConfig = ForestConfig(),
    vector: str = "embedding",
    vec_id: str = "vec_id",
) -> DataFrame:
    """Link rows whose vectors have at least `min_cosine`, and add what follows from the links.

    That is `n_links`, the other rows linked directly; `component_id`, the least id that links
    reach; and `kept`, whether that is the row's own. Every link is verified in double precision
    and counted once. Pairs are never listed, equal vectors are compared once, and the work on a
    crowd of near copies grows only with its size. The disks hold one tree's shuffle at a time.

    A vector that is null, empty or zero, or holds a null or non-finite number, links with nothing,
    and neither do vectors of different lengths. Repeated rows are separate vectors that link. A
    null id is ignored for `component_id`, unless the whole component has no other.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError(f"min_cosine must be from -1 to 1, not {min_cosine}")
    values, own_id = column(vector), column(vec_id)
    distinct = (
        rows.where(_is_valid_vector(values))
        .groupBy(values.alias("vector"))
        .agg(F.count("*").alias("copies"), F.min(own_id).alias("first_id"))
    )
    nodes = materialize_with_shuffle_cleanup(
        distinct.withColumn("node", monotonically_increasing_id())
    )
    found = _find_leaf_edges(nodes, shape, min_cosine)

    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    keyed = nodes.withColumn("key", _key(col("vector"))).drop("vector")
    classes = with_component_ids(keyed, found.selectExpr("node AS a", "root AS b"))
    facts = skew_safe_join(classes, links, ["node"], "left").selectExpr(
        "key", "copies - 1 + coalesce(links, 0) AS n_links", "component_id"
    )
    component_id = coalesce("component_id", own_id)
    return left_join_null_safe(
        rows, facts.where("n_links > 0"), key=_key(values)
    ).withColumns(
        {
            "n_links": zeroifnull("n_links"),
            "component_id": component_id,
            "kept": own_id.eqNullSafe(component_id),
        }
    )


def _find_leaf_edges(
    nodes: DataFrame, shape: ForestConfig, min_cosine: float
) -> DataFrame:
    """Fit the forests, send every `node` down them, and return the links as `_link_tiles` does."""
    count = nodes.count()
    depth = max(1, (count // shape.leaf_size).bit_length())
    sample = (
        nodes.select("vector")
        .orderBy(xxhash64("vector"))
        .limit(shape.sample_size)
        .toArrow()
    )
    forests = {
        vectors.shape[1]: Forest.fit(
            _l2_normalize(vectors), shape, depth, min_cosine, len(sample) / count
        )
        for _, vectors in _group_by_dimension(sample["vector"].combine_chunks())
    }
    descend = partial(
        _route_to_leaves,
        forests=broadcast_model(nodes.sparkSession, forests),
        unfitted=partial(Forest, shape, depth, min_cosine),
    )
    vectors = repartition_small_scan(nodes.drop("first_id"))
    routed = materialize_with_shuffle_cleanup(
        with_arrow_columns(
            vectors, descend, [col("vector")], "leaves array<long>, crowd long"
        )
    )
    earlier_leaves = F.slice("leaves", 1, "rank").alias("earlier_leaves")
    arrivals = routed.select("*", posexplode("leaves").alias("rank", "group"))
    members = arrivals.select(
        "node", "group", "vector", "copies", "crowd", earlier_leaves
    )
    tiled = assign_tiles(members, shape.slice_size, clique="crowd")
    tree = shiftright("group", depth) % shape.trees
    compare = partial(_find_tile_edges, min_cosine=min_cosine)
    in_trees = [
        materialize_with_shuffle_cleanup(
            compare_tiles(tiled.where(tree == number), compare, _EDGES_SCHEMA)
        )
        for number in range(shape.trees)
    ]
    return union_all([*in_trees, _find_dense_cluster_edges(routed)])


def _find_dense_cluster_edges(routed: DataFrame) -> DataFrame:
    """Link each member of a crowd to all the others. There are fewer crowds than sampled rows."""
    members = routed.where("crowd IS NOT NULL").select("crowd", "node", "copies")
    root = F.min("node").alias("root")
    size = F.sum("copies").alias("size")
    crowds = broadcast(members.groupBy("crowd").agg(root, size))
    return members.join(crowds, "crowd").selectExpr(
        "node", "root", "size - copies AS links"
    )


def _find_dense_cluster_centroids(
    sample: np.ndarray, close: np.ndarray, least: float
) -> Iterator[np.ndarray]:
    """The mean direction of each group of at least `least` near copies, the densest first."""
    free = np.ones(len(sample), bool)
    for seed in np.argsort(-close.sum(axis=1), kind="stable"):
        members = close[seed] & free
        if (
            free[seed]
            and members.sum() >= least
            and (total := sample[members].sum(axis=0)).any()
        ):
            free &= ~members
            yield total / np.linalg.norm(total)


def _key(vector: Column) -> Column:
    """128 bits that stand for a usable vector in joins, and null for any other."""
    return when(
        _is_valid_vector(vector),
        array(xxhash64(vector), xxhash64(F.size(vector), vector)),
    )


def _is_valid_vector(vector: Column) -> Column:
    """NaN sorts above infinity, so one comparison rules out both."""
    numbers = vector.cast("array<double>")
    largest = greatest(array_max(numbers), -array_min(numbers))
    return (largest > 0) & (largest < math.inf) & ~exists(vector, isnull)


def _group_by_dimension(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    lengths = vectors.value_lengths().to_numpy()
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        yield rows, _to_scaled_matrix(vectors.take(rows))


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length, each scaled by a power of two so that no square overflows."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _route_to_leaves(vectors: pa.Array, forests: Broadcast, unfitted):
    arrivals = [np.zeros((2, 0), np.int64)]
    crowds = np.full(len(vectors), -1)
    for rows, matrix in _group_by_dimension(vectors):
        forest = forests.value.get(matrix.shape[1]) or unfitted(
            np.zeros(matrix.shape[1])
        )
        units = _l2_normalize(matrix)
        reached, leaves = forest.leaves(units)
        arrivals.append(np.stack([leaves, rows[reached]]))
        crowds[rows] = forest.crowds(units)
    leaves, rows = np.hstack(arrivals)
    offsets = sizes_to_offsets(np.bincount(rows, minlength=len(vectors)))
    listed = pa.LargeListArray.from_arrays(offsets, leaves[np.lexsort((leaves, rows))])
    return listed, pa.array(crowds, mask=crowds < 0)


def _find_tile_edges(tiles: Tiles, min_cosine: float) -> Iterator[tuple]:
    """For each linked member, its number of links here and a member that it is connected to."""
    nodes = tiles.rows["node"].to_numpy()
    copies = tiles.rows["copies"].to_numpy()
    crowds = tiles.rows["crowd"].fill_null(-1).to_numpy()
    links = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for start, left_end, right_start, end in zip(*tiles[1:]):
        vectors = _to_scaled_matrix(tiles.rows["vector"][start:end])
        strips = _find_similar_pairs(
            vectors, left_end - start, right_start - start, min_cosine
        )
        for left, right, linked in strips:
            left, right = left + start, right + start
            linked &= (crowds[left, None] != crowds[right]) | (crowds[right] < 0)
            linked &= ~_shares_earlier_leaf(tiles.rows["earlier_leaves"], left, right)
            links[left] += linked @ copies[right]
            links[right] += copies[left] @ linked
            # One link per member connects most of a dense block, which leaves few to add.
            while (open_links := linked & (roots[left, None] != roots[right])).any():
                reached = open_links.any(axis=0)
                union_sets(
                    roots, left[open_links.argmax(axis=0)[reached]], right[reached]
                )
                reached = open_links.any(axis=1)
                union_sets(
                    roots, left[reached], right[open_links.argmax(axis=1)[reached]]
                )
    yield nodes[links > 0], nodes[roots[links > 0]], links[links > 0]


def _find_similar_pairs(
    vectors: np.ndarray, left_end: int, right_start: int, min_cosine: float
):
    """A tile's links in strips: the left and right rows that have any, and the matrix of them."""
    units = _l2_normalize(vectors)
    squares = (vectors * vectors).sum(axis=1)
    for top in range(0, left_end, _ROWS_PER_STEP):
        first = max(right_start, top + 1)
        cosines = units[top : min(top + _ROWS_PER_STEP, left_end)] @ units[first:].T
        close = np.triu(cosines >= min_cosine - _ROUNDING_TOLERANCE, top + 1 - first)
        left = np.flatnonzero(close.any(axis=1))
        right = np.flatnonzero(close.any(axis=0))
        if len(left):
            close = close[left][:, right]
            cosines = cosines[left][:, right]
            left, right = left + top, right + first
            doubtful = np.nonzero(close & (cosines < min_cosine + _ROUNDING_TOLERANCE))
            a, b = left[doubtful[0]], right[doubtful[1]]
            products = (vectors[a] * vectors[b]).sum(axis=1)
            close[doubtful] = products / np.sqrt(squares[a] * squares[b]) >= min_cosine
            yield left, right, close


def _shares_earlier_leaf(
    earlier_leaves: pa.Array, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Which pairs share a leaf with a smaller number, where their link is counted instead."""
    offsets = earlier_leaves.offsets.to_numpy()
    leaves = earlier_leaves.values.to_numpy()

    def listed(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sizes = offsets[rows + 1] - offsets[rows]
        return (
            np.repeat(np.arange(len(rows)), sizes),
            leaves[concat_ranges(offsets[rows], sizes)],
        )

    (left_rows, left_leaves), (right_rows, right_leaves) = listed(left), listed(right)
    left_codes, known = pd.factorize(left_leaves)
    visitors = np.zeros((len(known) + 1, len(right)), bool)
    visitors[pd.Index(known).get_indexer(right_leaves), right_rows] = True
    visitors = np.packbits(visitors, axis=1)
    met = np.zeros((len(left), visitors.shape[1]), np.uint8)
    rows, firsts = np.unique(left_rows, return_index=True)
    met[rows] = np.bitwise_or.reduceat(visitors[left_codes], firsts)
    return np.unpackbits(met, axis=1, count=len(right)).view(bool)
