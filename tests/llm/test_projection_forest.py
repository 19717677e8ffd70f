"""Tests for embedding near-duplicate detection against brute-force pairwise cosine similarity."""

import math
from collections import defaultdict
from itertools import combinations, product

import numpy as np
import pytest

from spokehouse.llm.projection_forest import (
    Forest,
    ForestConfig,
    with_embedding_clusters,
)
from spokehouse.llm.queries import embedding_near_dedup
from spokehouse.llm.tiles import assign_tiles
from tests.llm.support import read_export_rows, min_component_ids
from tests.support import create_df, ordered, collect_sorted_rows

RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def generate_vectors_at_cosine(rng, unit_vectors, cosine):
    """Return one random vector per unit vector, with exactly the given cosine similarity to it."""
    noise = rng.normal(size=unit_vectors.shape)
    orthogonal = normalize_vectors(
        noise - unit_vectors * (noise * unit_vectors).sum(axis=-1, keepdims=True)
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_components(ids, vectors) -> list[tuple]:
    unit_vectors = normalize_vectors(np.array(vectors, np.float64))
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    degrees = (adjacency.sum(axis=1) - 1).tolist()
    component_ids = min_component_ids(ids, adjacency)
    return ordered(
        (vec_id, n, min_id, vec_id == min_id)
        for vec_id, n, min_id in zip(ids, degrees, component_ids)
    )


@pytest.mark.parametrize("depth, least_recall", [(8, 0.999), (20, 0.98)])
def test_recall_at_similarity_threshold(depth, least_recall):
    rng = np.random.default_rng(0)
    vectors = normalize_vectors(rng.normal(size=(2000, 64)))
    forest = Forest.fit(vectors[:500], ForestConfig(), depth, 0.95)
    leaves, neighbour_leaves = (
        set(zip(*forest.leaves(v)))
        for v in (vectors, generate_vectors_at_cosine(rng, vectors, 0.95))
    )
    assert len({row for row, _ in leaves & neighbour_leaves}) >= least_recall * len(
        vectors
    )


def test_counts_each_edge_once_in_dense_clusters_chains_and_duplicates(spark):
    rng = np.random.default_rng(1)
    base = normalize_vectors(rng.normal(size=(400, 24)))
    cluster = generate_vectors_at_cosine(
        rng, np.tile(base[0], (350, 1)), rng.uniform(0.96, 0.999, (350, 1))
    )
    chain = [base[1]]
    for _ in range(12):
        chain.append(generate_vectors_at_cosine(rng, chain[-1], 0.96))
    matches = generate_vectors_at_cosine(rng, base[2:40], 0.9501)
    near_misses = generate_vectors_at_cosine(rng, base[40:80], 0.9499)
    vectors = (
        np.vstack([base, cluster, chain, 3 * matches, near_misses, cluster[:20]])
        .astype("f4")
        .tolist()
    )
    ids = rng.permutation(len(vectors)).tolist()
    df = create_df(spark, zip(ids, vectors), "vec_id long, embedding array<float>")
    for config in (ForestConfig(leaf_size=32, slice_size=100), ForestConfig()):
        result = with_embedding_clusters(df, shape=config)
        assert collect_sorted_rows(result[RESULT_COLUMNS]) == brute_force_components(
            ids, vectors
        )


def test_finds_edges_within_between_and_around_dense_clusters(spark):
    rng = np.random.default_rng(2)
    base = normalize_vectors(rng.normal(size=(200, 24)))

    def generate_cluster(centre, size, min_cosine, max_cosine):
        return generate_vectors_at_cosine(
            rng,
            np.tile(centre, (size, 1)),
            rng.uniform(min_cosine, max_cosine, (size, 1)),
        )

    core = generate_cluster(base[0], 400, 0.985, 1)
    border = generate_cluster(base[0], 30, 0.94, 0.985)
    adjacent_cluster = generate_cluster(
        generate_vectors_at_cosine(rng, base[0], 0.94), 150, 0.99, 1
    )
    vectors = (
        np.vstack([base, core, border, adjacent_cluster, core[:9]])
        .astype("f4")
        .tolist()
    )
    low_dim_vectors = (
        generate_cluster(normalize_vectors(np.ones(5)), 60, 0.999, 1)
        .astype("f4")
        .tolist()
    )
    ids = rng.permutation(len(vectors)).tolist()
    low_dim_ids = list(range(1000, 1060))
    rows = zip(ids + low_dim_ids, vectors + low_dim_vectors)
    df = create_df(spark, rows, "vec_id long, embedding array<float>")
    result = with_embedding_clusters(
        df, shape=ForestConfig(leaf_size=32, slice_size=100)
    )
    expected = brute_force_components(ids, vectors) + brute_force_components(
        low_dim_ids, low_dim_vectors
    )
    assert collect_sorted_rows(result[RESULT_COLUMNS]) == expected


def test_farthest_members_of_dense_cluster_meet_similarity_threshold():
    angles = np.linspace(-0.6, 0.6, 1001) * math.acos(0.95)
    unit_vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    members = unit_vectors[
        Forest.fit(unit_vectors, ForestConfig(), 1, 0.95).crowds(unit_vectors) >= 0
    ]
    assert 0.95 <= (members @ members.T).min() < 0.951


@pytest.mark.parametrize("outsiders", [0, 3, 25])
def test_tiles_cover_all_pairs_except_within_clique(spark, outsiders):
    rows = [(node, 1, 7 if node < 200 else None) for node in range(200 + outsiders)]
    tiled_df = assign_tiles(
        create_df(spark, rows, "node long, group long, crowd long"), 10, clique="crowd"
    )
    tiles = defaultdict(lambda: ([], []))
    for lower, upper, side, node in collect_sorted_rows(
        tiled_df["lower_slice", "upper_slice", "side", "node"]
    ):
        tiles[lower, upper][side].append(node)
    candidate_pairs = [
        tuple(sorted(pair))
        for (lower, upper), (left, right) in tiles.items()
        for pair in (combinations(left, 2) if lower == upper else product(left, right))
    ]
    assert sorted(candidate_pairs) == [
        (a, b) for a, b in combinations(range(len(rows)), 2) if b >= 200
    ]


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ] * 2
    valid_rows = [(20, [1e300, 1e300]), (21, [1e-300, 1e-300]), (21, [1e-300, 1e-300])]
    other_rows = [(None, [2.0, 2.0]), (None, [-1.0, 0.0]), (22, [1.0, 1.0, 0.0])]
    rows = [
        (*row, "mine", "mine")
        for row in [*enumerate(invalid_vectors), *valid_rows, *other_rows]
    ]
    df = create_df(
        spark, rows, "vec_id long, embedding array<double>, kept string, vector string"
    )
    result = with_embedding_clusters(df, shape=ForestConfig(sample_size=1))
    connected = [
        (20, 3, 20, True),
        (21, 3, 20, False),
        (21, 3, 20, False),
        (None, 3, 20, False),
    ]
    singletons = [(vec_id, 0, vec_id, True) for vec_id in [*range(12), 22, None]]
    assert collect_sorted_rows(result[(*RESULT_COLUMNS, "vector")]) == ordered(
        (*r, "mine") for r in connected + singletons
    )
    assert with_embedding_clusters(df.limit(0)).isEmpty()


def test_query_matches_reference_on_corpus(spark, corpus):
    rows = read_export_rows(corpus, "embeddings")
    expected = brute_force_components(
        [row["vec_id"] for row in rows], [row["embedding"] for row in rows]
    )
    assert collect_sorted_rows(embedding_near_dedup(spark, corpus)) == expected
