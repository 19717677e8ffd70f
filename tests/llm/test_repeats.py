"""Tests for suffix-array and substring deduplication against a brute-force index of all windows."""

import random
from functools import partial
from hashlib import sha256
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spokehouse.llm import repeats, suffix_dedup
from spokehouse.llm.arrays import sizes_to_offsets, window_hashes
from spokehouse.llm.buckets import PACKED_RECORDS_SCHEMA, Buckets
from spokehouse.llm.queries import substring_dedup, suffix_array_dedup
from spokehouse.llm.reference_sql import SUBSTRING_DEDUP_SQL
from spokehouse.llm.substring_dedup import remove_repeated_passages
from spokehouse.llm.suffix_dedup import remove_repeated_bytes
from spokehouse.llm.suffix_sort import suffix_array
from tests.llm.support import (
    run_duckdb_query,
    create_docs_df,
    read_export_rows,
    pairs,
    generate_text,
    records,
    find_true_ranges,
)
from tests.support import assert_same_table, create_df, ordered, collect_sorted_rows


def reference_removal_flags(rows: list[tuple], window: int) -> dict[tuple, list[bool]]:
    """For each (doc_id, tokens) row, flag tokens in windows that also occur under a lower doc_id."""
    first_doc_ids = {}
    for doc_id, tokens in sorted(row for row in rows if row[0] is not None):
        for start in range(len(tokens) - window + 1):
            first_doc_ids.setdefault(tokens[start : start + window], doc_id)
    flags = {row: [False] * len(row[1]) for row in rows}
    for (doc_id, tokens), removed in flags.items():
        for start in range(len(tokens) - window + 1):
            if (
                doc_id is not None
                and first_doc_ids[tokens[start : start + window]] < doc_id
            ):
                removed[start : start + window] = [True] * window
    return flags


def generate_overlapping_docs() -> list[tuple]:
    """Generate synthetic documents with shared passages, exact duplicates and edge cases."""
    rng = random.Random(5)
    source = generate_text(0, 600)
    boilerplate = generate_text(1, 60)
    passage = generate_text(2, 55)
    rows = [(10, source), (11, source), (9, source[500:1500]), (-(2**63), boilerplate)]
    for doc_id in range(20, 140):
        start = rng.randrange(len(source))
        excerpt = source[
            start : start + rng.choice([30, 38, 42, 50, 90, 290, 330, 800])
        ]
        rows.append(
            (
                doc_id,
                f"{generate_text(doc_id, 5)}{excerpt} {boilerplate}\t{generate_text(-doc_id - 0.5, 8)}",
            )
        )
    return rows + [
        (200, None),
        (201, ""),
        (202, " \n\t "),
        (None, source),
        (None, passage),
        (203, f"{passage} one {passage} two {passage}"),
        (204, f"\n{passage}  three {passage}\r\nfour {passage}\n"),
        *[(205, generate_text(3, 70) + boilerplate)] * 3,
        (205, generate_text(3, 70)),
        (206, "\0" * 49),
        (207, "\0" * 51),
        (208, "\0" * 50),
        (209, "ab " * 60),
        (210, "x" + "ab " * 50_000 + "y"),
        (211, generate_text(4, 30_000)),
        (2**63 - 1, generate_text(4, 30_000)[1000:].replace("kakakaka", "!")),
    ]


@given(st.data())
@settings(deadline=None, max_examples=60)
def test_hash_based_mergesort_matches_builtin_sort(data):
    text = bytes(
        data.draw(st.lists(st.sampled_from(b"\0a\xff"), min_size=12, max_size=90))
    )
    depth = data.draw(st.integers(1, 12))
    positions = st.lists(st.integers(0, len(text) - depth), min_size=1, max_size=40)
    groups = data.draw(st.lists(positions, min_size=1, max_size=4))
    starts = np.concatenate(groups)
    offsets = sizes_to_offsets([len(group) for group in groups])
    sorted_starts, lcp = suffix_array(
        np.frombuffer(text, np.uint8), starts, offsets, depth
    )
    for group, offset in zip(groups, offsets):
        expected = sorted(text[start : start + depth] for start in group)
        assert sorted(sorted_starts[offset:][: len(group)]) == sorted(group)
        assert [
            text[start : start + depth]
            for start in sorted_starts[offset:][: len(group)]
        ] == expected
        expected_lcp = [
            len(commonprefix(pair)) for pair in zip([b"", *expected], expected)
        ]
        assert list(lcp[offset:][: len(group)]) == expected_lcp


def test_sort_detects_hash_collision_and_retries():
    # With base 1 the hash is the sum of the bytes, so "ba" collides with "ab".
    args = np.frombuffer(b"baab", np.uint8), np.array([0, 2]), np.array([0, 2]), 2
    with pytest.raises(ArithmeticError):
        suffix_array(*args, bases=[1])
    sorted_starts, lcp = suffix_array(*args, bases=[1, 257])
    assert (list(sorted_starts), list(lcp)) == ([2, 0], [0, 0])


def test_rolling_hashes_match_polynomial_definition():
    values = [5, 2**64 - 1, 0, 77, 5]
    base = 0x9E3779B97F4A7C15
    expected = [
        sum(v * base**i for i, v in enumerate(values[n : n + 3])) % 2**64
        for n in range(3)
    ]
    assert window_hashes(np.array(values, np.uint64), 3, base).tolist() == expected
    assert len(window_hashes(np.array(values, np.uint64), 9, base)) == 0


def test_multi_stage_shuffle_routes_records_to_their_buckets(spark):
    dtype = np.dtype([("bucket", "i4"), ("value", "i8"), ("content", "u1", (3,))])
    buckets = Buckets(11, dtype, fan_out=3)
    inputs = np.zeros(500, dtype)
    inputs["value"], inputs["bucket"] = np.arange(500), np.arange(500) % 11
    inputs["content"] = inputs["value"][:, None] % [7, 5, 3]
    columns = [np.asarray(values, object).tolist() for values in buckets.pack(inputs)]
    assert len(columns[0]) <= 3
    shuffled_df = buckets.deliver(
        create_df(spark, zip(*columns), PACKED_RECORDS_SCHEMA)
    )
    table = shuffled_df.selectExpr("*", "spark_partition_id() AS partition").toArrow()
    for bucket in range(11):
        partition = table.filter(pa.compute.field("partition") == bucket)
        (unpacked,) = buckets.unpack(partition.to_batches())
        assert np.array_equal(unpacked, inputs[bucket::11])


def test_passage_repeated_in_every_batch_does_not_skew_its_bucket(spark):
    dtype = repeats.segment_dtype(4)
    buckets = Buckets(16, dtype, fan_out=8)
    segments = np.zeros(800, dtype)
    segments["bucket"], segments["doc"], segments["back"], segments["count"] = (
        11,
        np.arange(800),
        -1,
        1,
    )
    batches = [buckets.pack(segments[n : n + 1]) for n in range(800)]
    packed_rows = [
        tuple(np.asarray(values, object).item() for values in batch)
        for batch in batches
    ]
    shuffled_df = buckets.deliver(
        create_df(spark, packed_rows, PACKED_RECORDS_SCHEMA), repeats.settle_on_the_way
    )
    unpacked = list(buckets.unpack(shuffled_df.toArrow().to_batches()))
    assert sorted(np.concatenate(unpacked)["doc"]) == list(range(800))
    assert max(map(len, unpacked)) < 200


@pytest.mark.parametrize(
    "gigabytes, wanted", [(5, (2, 1)), (30, (4, 2)), (100_000, (6, 3))]
)
def test_disk_fraction_per_pass_is_independent_of_corpus_size(gigabytes, wanted):
    passes, buckets = repeats.plan_passes(
        gigabytes * 10**9, 2, 8, repeats.segment_dtype(12)
    )
    assert (passes, buckets.shuffles) == wanted


@pytest.mark.parametrize(
    "remove, units",
    [
        (remove_repeated_bytes, bytes),
        (remove_repeated_passages, lambda data: tuple(data.split())),
    ],
)
def test_large_corpus_plan_removes_same_spans(spark, monkeypatch, remove, units):
    monkeypatch.setattr(repeats, "_TEXT_BYTES_PER_BUCKET", 10_000)
    monkeypatch.setattr(repeats, "Buckets", partial(Buckets, fan_out=3, max_tasks=4))
    rows = generate_overlapping_docs()
    flags = reference_removal_flags(
        [(doc_id, units((text or "").encode())) for doc_id, text in rows], 50
    )
    actual = records(remove(create_docs_df(spark, rows), passes=1))
    assert len(actual) == len(rows)
    for row in actual:
        removed = flags[row["doc_id"], units((row["text"] or "").encode())]
        assert pairs(row["removed_spans"]) == find_true_ranges(removed), row["doc_id"]


@pytest.mark.parametrize("passes, crowded_from", [(1, 10**9), (3, 3)])
def test_removes_repeated_bytes_regardless_of_partitioning(
    spark, monkeypatch, passes, crowded_from
):
    monkeypatch.setattr(suffix_dedup, "_ONE_TEXT_IN", 1)
    monkeypatch.setattr(suffix_dedup, "_CROWDED_IN_SAMPLE", crowded_from)
    monkeypatch.setattr(suffix_dedup, "_STRETCHES_PER_SORT", 50)
    rows = generate_overlapping_docs()
    flags = reference_removal_flags(
        [(doc_id, (text or "").encode()) for doc_id, text in rows], 50
    )
    docs = create_docs_df(
        spark, rows, "Removed_Spans", "doc", "variant", "_key_doc", "a.b"
    )
    actual = records(remove_repeated_bytes(docs, passes=passes))
    assert ordered((row["doc_id"], row["text"]) for row in actual) == ordered(rows)
    for row in actual:
        data = (row["text"] or "").encode()
        removed = flags[row["doc_id"], data]
        assert pairs(row["removed_spans"]) == find_true_ranges(removed), row["doc_id"]
        assert row["kept_bytes"] == bytes(
            b for b, is_removed in zip(data, removed) if not is_removed
        )
        assert {row[name] for name in ("doc", "variant", "_key_doc", "a.b")} == {"mine"}


def test_whole_characters_drops_partially_removed_utf8_characters(spark):
    docs = create_docs_df(
        spark, [(1, "é" + "x" * 48 + "é"), (2, "a©" + "x" * 48 + "èb")]
    )
    row = (
        remove_repeated_bytes(docs, whole_characters=True, passes=1)
        .where("doc_id = 2")
        .first()
    )
    assert (row.removed_spans, row.kept_bytes) == ([(2, 52)], b"ab")


def test_removes_repeated_passages(spark):
    def tokenize(text):
        return tuple((text or "").encode().split())

    rows = generate_overlapping_docs()
    flags = reference_removal_flags(
        [(doc_id, tokenize(text)) for doc_id, text in rows], 50
    )
    actual = records(
        remove_repeated_passages(create_docs_df(spark, rows, "n_words", "doc"))
    )
    assert ordered((row["doc_id"], row["text"]) for row in actual) == ordered(rows)
    for row in actual:
        removed = flags[row["doc_id"], tokenize(row["text"])]
        expected_words = tuple(
            word
            for word, is_removed in zip(tokenize(row["text"]), removed)
            if not is_removed
        )
        assert pairs(row["removed_spans"]) == find_true_ranges(removed), row["doc_id"]
        assert (row["n_words"], tokenize(row["kept_text"]), row["doc"]) == (
            len(removed),
            expected_words,
            "mine",
        )
        assert any(removed) or row["kept_text"] == row["text"]


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_passages])
@pytest.mark.parametrize("rows", [[], [(1, None), (None, None)]])
def test_handles_empty_input_and_null_text(spark, remove, rows):
    assert collect_sorted_rows(
        remove(create_docs_df(spark, rows), passes=1)["doc_id", "text"]
    ) == ordered(rows)


def test_suffix_array_query_matches_reference_on_corpus(spark, corpus):
    rows = [
        (doc["doc_id"], doc["text"].encode())
        for doc in read_export_rows(corpus, "documents")
    ]
    expected = []
    for (doc_id, data), removed in reference_removal_flags(rows, 50).items():
        digest = sha256(
            bytes(b for b, is_removed in zip(data, removed) if not is_removed)
        ).hexdigest()
        expected.append(
            (doc_id, len(data), sum(removed), len(find_true_ranges(removed)), digest)
        )
    assert collect_sorted_rows(suffix_array_dedup(spark, corpus)) == ordered(expected)


def test_substring_query_matches_duckdb_on_corpus(spark, corpus):
    assert_same_table(
        substring_dedup(spark, corpus).toArrow(),
        run_duckdb_query(corpus, SUBSTRING_DEDUP_SQL),
    )
