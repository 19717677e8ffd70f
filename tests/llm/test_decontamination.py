"""Tests for benchmark decontamination, using brute-force n-gram search as a reference."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spokehouse.llm.decontamination import with_contamination
from spokehouse.llm.queries import benchmark_contamination
from spokehouse.llm.reference_sql import BENCHMARK_CONTAMINATION_SQL
from spokehouse.llm.suffix_automaton import SuffixAutomaton
from tests.llm.support import (
    run_duckdb_query,
    create_docs_df,
    pairs,
    generate_text,
    records,
    find_true_ranges,
)
from tests.support import assert_same_table, create_df, ordered

ITEMS_SCHEMA = "item_id long, text string"
ITEM_WORDS = st.lists(st.lists(st.integers(0, 2), max_size=14), max_size=5)


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def find_matching_spans(item: list, words: list, window: int) -> list[tuple[int, int]]:
    width = min(window, len(item))
    ngrams = {tuple(item[i : i + width]) for i in range(len(item) - width + 1) if item}
    return [
        (i, i + width)
        for i in range(len(words))
        if tuple(words[i : i + width]) in ngrams
    ]


@given(ITEM_WORDS, st.lists(st.integers(0, 3), max_size=30), st.integers(1, 5))
@settings(max_examples=400, deadline=None)
def test_automaton_finds_all_ngrams_and_longest_match(items, words, window):
    automaton = SuffixAutomaton(items, window)
    actual = []
    for end, state, length in automaton.matches(words):
        actual += [
            (i, end - automaton.widths[state], end) for i in automaton.items_with(state)
        ]
        starts = [
            i
            for i in range(end)
            if any(bytes(words[i:end]) in bytes(item) for item in items)
        ]
        assert length == end - starts[0]
    assert sorted(actual) == [
        (i, *span)
        for i, item in enumerate(items)
        for span in find_matching_spans(item, words, window)
    ]


@pytest.mark.parametrize("index_bytes, per_scan", [(1 << 20, 4), (600, 1), (300, 2)])
def test_hits_match_reference_with_single_or_sharded_index(
    spark, index_bytes, per_scan
):
    # Synthetic benchmark items, some sharing a passage, and documents that quote parts of them.
    rng = random.Random(3)
    long_texts = [generate_text(seed, 40) for seed in range(4)]
    items = [
        *zip([2, 10, 33, None], long_texts),
        (4, long_texts[0][40:] + " end"),
        (2, long_texts[0]),
    ]
    items += [(5, "Short, item!"), (6, "ITEM"), (7, None), (8, "?!")]
    rows = [
        (None, long_texts[1].title()),
        (1, None),
        (2, ""),
        (3, "a short-item"),
        (3, "a short-item"),
    ]
    rows += [
        (4, "item " + "x " * 19),
        (5, "item " + "x " * 20),
        (6, generate_text(9, 50_000) + " item"),
    ]
    for doc_id in range(10, 60):
        quote = rng.choice(long_texts).split()[rng.randrange(20) :][
            : rng.choice([12, 13, 14, 30])
        ]
        rows.append(
            (
                doc_id,
                f"{generate_text(doc_id, rng.randrange(400))} {', '.join(quote)}. The end",
            )
        )

    docs = create_docs_df(spark, rows, "n_hit", "_hits", "contaminated", "item_id")
    index_options = {"index_bytes": index_bytes, "indexes_per_scan": per_scan}
    actual = records(
        with_contamination(docs, create_df(spark, items, ITEMS_SCHEMA), **index_options)
    )
    assert ordered((row["doc_id"], row["text"]) for row in actual) == ordered(rows)
    for row in actual:
        words = tokenize(row["text"])
        hit_mask, matched_ids = [False] * len(words), set()
        for item_id, text in items:
            for start, end in find_matching_spans(tokenize(text), words, 13):
                hit_mask[start:end] = [True] * (end - start)
                matched_ids.add(item_id)
        assert (row["n_words"], row["n_hit"], row["_hits"]) == (
            len(words),
            sum(hit_mask),
            "mine",
        )
        assert pairs(row["hit_spans"]) == find_true_ranges(hit_mask)
        assert row["item_ids"] == sorted(map(str, matched_ids - {None}))
        assert row["contaminated"] == (
            any(hit_mask) and 20 * sum(hit_mask) >= len(words)
        )
        assert tokenize(row["kept_text"]) == [
            w for w, is_hit in zip(words, hit_mask) if not is_hit
        ]
        assert any(hit_mask) or row["kept_text"] == row["text"]


def test_empty_tables(spark):
    docs = create_docs_df(spark, [(1, "two words")])
    items = create_df(spark, [(1, "two")], ITEMS_SCHEMA)
    assert with_contamination(docs.limit(0), items).isEmpty()
    assert with_contamination(docs, items.limit(0))[
        "n_words", "contaminated"
    ].first() == (2, False)


def test_benchmark_contamination_matches_duckdb_on_corpus(spark, corpus):
    actual = benchmark_contamination(spark, corpus).toArrow()
    assert any(actual["contaminated"].to_pylist())
    assert_same_table(actual, run_duckdb_query(corpus, BENCHMARK_CONTAMINATION_SQL))
