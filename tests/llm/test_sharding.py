"""Tests for weighted hash-tree sharding: key distribution, rebalancing and slot assignment."""

import zlib
from collections import Counter

import numpy as np
import pytest

from spokehouse.llm.queries import hash_tree_shards
from spokehouse.llm.sharding import ShardTree, with_placement, with_slots, write_shards
from tests.llm.support import create_docs_df, read_export_rows, records
from tests.support import ordered, physical_plan, collect_sorted_rows

NUM_KEYS = 60_000


def assign_and_check_shards(spark, tree: ShardTree) -> np.ndarray:
    """Return each key's shard, asserting that every shard is within 5 sigma of its expected size."""
    shards = (
        with_placement(spark.range(NUM_KEYS), tree, "id").toArrow()["shard"].to_numpy()
    )
    expected = NUM_KEYS * np.array(tree.weights) / sum(tree.weights)
    counts = np.bincount(shards, minlength=len(expected))
    assert (np.abs(counts - expected) <= 5 * np.sqrt(expected)).all()
    return shards


def assert_contiguous_slots(rows: list[dict]) -> None:
    sizes = Counter(row["shard"] for row in rows)
    expected = [
        (shard, slot) for shard in sorted(sizes) for slot in range(sizes[shard])
    ]
    assert sorted((row["shard"], row["slot"]) for row in rows) == expected


@pytest.mark.parametrize("count", [1, 16, 40, 41])
def test_adding_shard_moves_rows_only_to_new_shard(spark, count):
    tree = ShardTree.even(count)
    before = assign_and_check_shards(spark, tree)
    after = assign_and_check_shards(spark, tree.grown())
    assert set(after[before != after]) == {count}


@pytest.mark.parametrize("weight", [0.0, 4.0])
def test_reweighting_shard_moves_rows_only_along_its_tree_path(spark, weight):
    weights = [1.0 + shard % 3 for shard in range(38)]
    before = assign_and_check_shards(spark, ShardTree(weights))
    after = assign_and_check_shards(
        spark, ShardTree([*weights[:21], weight, *weights[22:]])
    )
    at_higher_weight = after if weight else before
    for subtree_size in (16, 4, 1):
        moved = before // subtree_size != after // subtree_size
        assert set(at_higher_weight[moved] // subtree_size) == {21 // subtree_size}
        before = before[~moved]
        after = after[~moved]
        at_higher_weight = at_higher_weight[~moved]


def test_slots_are_independent_of_hot_key_splitting(spark, many_slices, configure):
    configure({"spark.sql.shuffle.partitions": "16"})
    rows = [(n, "a") for n in range(200)] + [(7, str(n % 9)) for n in range(300)]
    rows += [(None, None), (None, ""), (1, "x" * 10**6)]
    docs = create_docs_df(spark, rows, "Shard", "slot", "lane", "row").selectExpr(
        "*", "map(1, 2) AS m"
    )
    sharded_df = with_placement(docs, ShardTree.even(6))
    unsplit_df = with_slots(sharded_df)
    split_df = with_slots(sharded_df.repartition(3), small_lane=1)
    assert_contiguous_slots(records(unsplit_df))
    assert collect_sorted_rows(unsplit_df) == collect_sorted_rows(split_df)
    assert collect_sorted_rows(unsplit_df["doc_id", "text", "lane"]) == ordered(
        (*row, "mine") for row in rows
    )
    assert with_slots(sharded_df.limit(0)).isEmpty()


def test_output_is_partitioned_by_region_rack_and_shard(spark, tmp_path):
    tree = ShardTree.even(5, shards_per_rack=2, racks_per_region=2)
    write_shards(with_placement(spark.range(200), tree, "id"), str(tmp_path / "out"))
    partition_dirs = {
        str(path.relative_to(tmp_path / "out")) for path in tmp_path.glob("out/*/*/*/")
    }
    assert partition_dirs == {
        f"region={n // 4}/rack={n // 2}/shard={n}" for n in range(5)
    }
    assert spark.read.parquet(str(tmp_path / "out")).count() == 200


def test_query_shards_corpus_without_python_udfs(spark, corpus):
    result = hash_tree_shards(spark, corpus)
    texts = {
        doc["doc_id"]: doc["text"].encode()
        for doc in read_export_rows(corpus, "documents")
    }
    rows = records(result)
    assert_contiguous_slots(rows)
    assert sorted(row["doc_id"] for row in rows) == sorted(texts)
    for row in rows:
        text = texts[row["doc_id"]]
        assert (row["size"], row["text_crc32"]) == (len(text) + 16, zlib.crc32(text))
        assert row["law"] == "key" and row["grown_shard"] in (row["shard"], 40)
    assert "Python" not in physical_plan(result) and "Arrow" not in physical_plan(
        result
    )
