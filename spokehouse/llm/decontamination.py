"""Detect and remove passages in a training corpus that overlap with test items."""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, flatten, lit, struct

from spokehouse.llm.arrays import (
    Words,
    flatten_bytes,
    merge_spans,
    split_words,
    remove_spans,
)
from spokehouse.llm.batches import broadcast_model, with_arrow_columns
from spokehouse.llm.columns import (
    SPANS_TYPE,
    left_join_null_safe,
    column,
    digest,
    unique_column_name,
    utf8_bytes,
)
from spokehouse.llm.suffix_automaton import SuffixAutomaton
from spokehouse.operators.rows import repartition_small_scan, union_all

# Every non-alphanumeric ASCII character is a word separator.
SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_HITS_SCHEMA = f"hit_spans {SPANS_TYPE}, item_ids array<string>, longest_match int"
_OUTPUT_SCHEMA = f"n_words long, n_hit long, {_HITS_SCHEMA}, kept_text binary"


class ItemIndex:
    """An index over one shard of test items: their ids, vocabulary and suffix automaton."""

    def __init__(self, ids: list[str | None], texts: list[bytes], window: int):
        words = _normalised_words(pa.array(texts, pa.large_binary()))
        encoded = words.values.dictionary_encode()
        items = pa.LargeListArray.from_arrays(
            words.offsets, encoded.indices
        ).to_pylist()
        self.ids = ids
        self.vocabulary = encoded.dictionary
        self.automaton = SuffixAutomaton(items, window)
        self.shortest_window = min([window, *filter(None, map(len, items))])

    def matches(self, words: Words) -> Iterator[tuple[int, int, int, int]]:
        """Yield (text index, end word offset, window id, match length) for each window match.

        An out-of-vocabulary word resets the automaton, so the runs between such words are scanned
        independently. Runs too short to contain a window are skipped.
        """
        word_ids = pc.index_in(words.values, self.vocabulary).fill_null(-1).to_numpy()
        is_boundary = np.zeros(len(word_ids) + 1, bool)
        is_boundary[words.offsets] = True
        is_boundary[:-1] |= word_ids < 0
        is_boundary[1:] |= word_ids < 0
        bounds = np.flatnonzero(is_boundary)
        is_candidate = (np.diff(bounds) >= self.shortest_window) & (
            word_ids[bounds[:-1]] >= 0
        )
        starts = bounds[:-1][is_candidate]
        ends = bounds[1:][is_candidate]
        rows = np.searchsorted(words.offsets, starts, "right") - 1
        offsets = starts - words.offsets[rows]
        for row, offset, start, end in np.column_stack(
            [rows, offsets, starts, ends]
        ).tolist():
            for match_end, window, length in self.automaton.matches(
                word_ids[start:end].tolist()
            ):
                yield row, offset + match_end, window, length


def with_contamination(
    docs: DataFrame,
    items: DataFrame,
    window: int = 13,
    max_percent: float = 5,
    index_bytes: int = 4 << 20,
    indexes_per_scan: int = 4,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Find the words in each text covered by an n-gram of `window` words from any test item.

    Shorter items must match in full. A-Z is lowercased and ASCII punctuation separates words. Adds
    `n_words`; `n_hit`; `hit_spans`, as word offsets; `item_ids`, distinct and sorted as strings;
    `longest_match`, in words; `kept_text`, with the spans removed; and `contaminated`, which is
    true if there are hits and they cover at least `max_percent` of the words.

    Items are sharded into broadcast automata, each covering about `index_bytes` of text. One pass
    over the corpus checks `indexes_per_scan` of them. Any others require additional passes, from
    which only the hits are retained.

    A null text has no words and stays null. Items without words match nothing, item ids are
    deduplicated, and an item with a null id is matched but omitted from `item_ids`.
    """
    if window < 1:
        raise ValueError(f"A window needs at least one word, not {window}")
    distinct_items = items.select(
        column(item_id).cast("string"), utf8_bytes(item_text)
    ).distinct()
    *earlier_groups, last_group = batched(
        _broadcast_indexes(distinct_items, window, index_bytes), indexes_per_scan
    )
    docs, hits_col = repartition_small_scan(docs), unique_column_name(docs, "hits")
    null_hits = lit(None).cast(f"struct<{_HITS_SCHEMA}>")
    if earlier_groups:
        texts_df = docs.select(
            digest(text).alias("digest"), utf8_bytes(text).alias("text")
        )
        hits_df = union_all(
            _scan(texts_df, indexes, col("text"), null_hits)
            for indexes in earlier_groups
        )
        docs = left_join_null_safe(
            docs, _merge_hits(hits_df).toDF("digest", hits_col), digest=digest(text)
        )
    scanned_df = _scan(
        docs,
        last_group,
        utf8_bytes(text),
        col(hits_col) if earlier_groups else null_hits,
    ).drop(hits_col)
    n_hit, n_words = col("n_hit"), col("n_words")
    return scanned_df.withColumns(
        {
            "kept_text": coalesce(col("kept_text").cast("string"), column(text)),
            "contaminated": (n_hit > 0) & (100 * n_hit >= max_percent * n_words),
        }
    )


def _broadcast_indexes(
    items: DataFrame, window: int, index_bytes: int
) -> Iterator[Broadcast]:
    """Build and broadcast one index per shard of items, keeping one shard in memory at a time."""
    ids, texts, shard_bytes = [], [], 0
    for item_id, text in items.toLocalIterator():
        if texts and shard_bytes + len(text) > index_bytes:
            yield broadcast_model(items.sparkSession, ItemIndex(ids, texts, window))
            ids, texts, shard_bytes = [], [], 0
        ids.append(item_id)
        texts.append(bytes(text))
        shard_bytes += len(text)
    yield broadcast_model(items.sparkSession, ItemIndex(ids, texts, window))


def _merge_hits(scanned_df: DataFrame) -> DataFrame:
    """Aggregate hits across index shards by text digest, dropping texts without hits."""
    hits_df = scanned_df.where("n_hit > 0").select(
        "digest", "hit_spans", "item_ids", "longest_match"
    )
    merged_hits = struct(
        flatten(collect_list("hit_spans")).alias("hit_spans"),
        flatten(collect_list("item_ids")).alias("item_ids"),
        F.max("longest_match").alias("longest_match"),
    )
    return hits_df.distinct().groupBy("digest").agg(merged_hits)


def _scan(
    df: DataFrame, shared: Sequence[Broadcast], text: Column, earlier: Column
) -> DataFrame:
    return with_arrow_columns(
        df, partial(_scan_batch, shared), [text, earlier], _OUTPUT_SCHEMA
    )


def _scan_batch(shared: Sequence[Broadcast], texts: pa.Array, earlier: pa.Array):
    words = _normalised_words(texts)
    spans, windows, ids = ([factory() for _ in texts] for factory in (list, set, set))
    longest_match = [0] * len(texts)
    for row, hits in enumerate(earlier.to_pylist()):
        if hits:
            spans[row] += [(span["start"], span["end"]) for span in hits["hit_spans"]]
            ids[row], longest_match[row] = set(hits["item_ids"]), hits["longest_match"]
    for index in (index_bc.value for index_bc in shared):
        for row, end, window, length in index.matches(words):
            spans[row].append((end - index.automaton.widths[window], end))
            windows[row].add((index, window))
            longest_match[row] = max(longest_match[row], length)

    text_offsets = flatten_bytes(texts)[1]
    n_hit = np.zeros(len(texts), np.int64)
    cleaned_texts = [None] * len(texts)
    for row in filter(spans.__getitem__, range(len(texts))):
        starts, ends = merge_spans(*np.array(spans[row]).T)
        spans[row], n_hit[row] = (
            list(zip(starts.tolist(), ends.tolist())),
            (ends - starts).sum(),
        )
        for index, window in windows[row]:
            ids[row].update(
                index.ids[item] for item in index.automaton.items_with(window)
            )
        byte_starts = words.starts[words.offsets[row] + starts] - text_offsets[row]
        byte_ends = words.ends[words.offsets[row] + ends - 1] - text_offsets[row]
        cleaned_texts[row] = remove_spans(texts[row].as_py(), byte_starts, byte_ends)
    sorted_ids = [sorted(matched_ids - {None}) for matched_ids in ids]
    return (
        np.diff(words.offsets),
        n_hit,
        spans,
        sorted_ids,
        longest_match,
        cleaned_texts,
    )


def _normalised_words(texts: pa.Array) -> Words:
    data, offsets = flatten_bytes(texts)
    return split_words(
        np.frombuffer(data.tobytes().lower(), np.uint8), offsets, SEPARATORS
    )
