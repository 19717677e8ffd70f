"""Tests for SimHash fingerprints and clustering against brute-force pairwise comparison."""

import random
import re

import numpy as np
import pytest
import xxhash

from spokehouse.llm.queries import simhash_near_dedup
from spokehouse.llm.simhash import (
    bit_planes,
    block_masks,
    drop_near_duplicates,
    lanes_within_radius,
    with_fingerprint_clusters,
    with_fingerprints,
)
from tests.llm.support import (
    create_docs_df,
    read_export_rows,
    min_component_ids,
    generate_text,
    records,
)
from tests.support import create_df, ordered, collect_sorted_rows


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[n : n + 4]) for n in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def reference_clusters(ids: list, fingerprints: list[int]) -> list:
    bits = np.array([fingerprint % 2**64 for fingerprint in fingerprints], np.uint64)
    return min_component_ids(ids, np.bitwise_count(bits[:, None] ^ bits) <= 4)


def flip_random_bits(rng: random.Random, fingerprint: int, num_bits: int) -> int:
    flipped = fingerprint ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))
    return (flipped + 2**63) % 2**64 - 2**63


def test_fingerprints_match_reference_for_edge_case_texts(spark):
    texts = [
        None,
        "",
        " \t",
        "One",
        "a b\vc",
        "É a\u00a0b\x1cC d e",
        "a b c d e",
        generate_text(1, 70_000),
    ]
    docs = create_docs_df(spark, list(enumerate(texts)), "fingerprint")
    for row in records(with_fingerprints(docs)):
        assert row["fingerprint"] % 2**64 == reference_fingerprint(row["text"])


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 8, 31])
def test_vertical_counters_match_popcount(radius):
    rng = random.Random(radius)
    values = np.array(
        [flip_random_bits(rng, 12345, rng.randint(0, radius + 1)) for _ in range(128)]
    )
    queries = np.repeat(values, 2)
    blocks = np.tile([0, 1], 128)
    lanes = lanes_within_radius(
        bit_planes(values), queries, blocks, ~np.zeros(256, np.uint64), radius
    )
    within_radius = np.unpackbits(lanes.view(np.uint8), bitorder="little").reshape(
        128, 128
    )
    distances = np.bitwise_count((values[:, None] ^ values).view(np.uint64))
    assert np.array_equal(within_radius, distances <= radius)


@pytest.mark.parametrize(
    "fingerprints, masks", [(0, 5), (10**6, 5), (10**9, 15), (10**11, 35)]
)
def test_block_masks_tolerate_four_bit_flips_at_any_corpus_size(fingerprints, masks):
    rng = random.Random(0)
    actual_masks = block_masks(4, fingerprints)
    assert len(actual_masks) == masks
    for flipped_bits in (flip_random_bits(rng, 0, 4) for _ in range(2000)):
        assert any(flipped_bits & mask == 0 for mask in actual_masks)


def test_clusters_are_transitive_and_span_slices_of_large_buckets(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    rng, chain = random.Random(1), [-1]
    for _ in range(40):
        chain.append(flip_random_bits(rng, chain[-1], rng.choice([4, 4, 4, 5])))
    dense_cluster = [flip_random_bits(rng, 77, rng.randint(3, 5)) for _ in range(700)]
    fingerprints = chain + dense_cluster + dense_cluster[:9]
    ids = rng.sample(range(5000), len(fingerprints))
    df = create_df(spark, zip(ids, fingerprints), "doc_id long, fingerprint long")
    result = with_fingerprint_clusters(df, slice_size=70).select(
        "doc_id", "component_id"
    )
    assert collect_sorted_rows(result) == ordered(
        zip(ids, reference_clusters(ids, fingerprints))
    )


def test_keeps_exactly_one_row_per_cluster(spark):
    first, second, third, fourth = (generate_text(seed, 900) for seed in range(4))
    expected = [(1, first), (1, second), (None, third), (None, fourth), (7, None)]
    duplicates = [
        (1, first),
        (2, first + " more"),
        (None, second),
        (None, third),
        (8, ""),
        (9, " "),
    ]
    result = drop_near_duplicates(
        create_docs_df(spark, expected + duplicates, "fingerprint", "_doc_id", "row")
    )
    assert collect_sorted_rows(result) == ordered(
        (*row, "mine", "mine", "mine") for row in expected
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(create_docs_df(spark, [])).isEmpty()


def test_query_matches_reference_on_corpus(spark, corpus):
    docs = read_export_rows(corpus, "documents")
    ids = [doc["doc_id"] for doc in docs]
    fingerprints = [reference_fingerprint(doc["text"]) for doc in docs]
    expected = zip(
        ids,
        [f"{value:016x}" for value in fingerprints],
        reference_clusters(ids, fingerprints),
    )
    assert collect_sorted_rows(simhash_near_dedup(spark, corpus)) == ordered(expected)
