"""Remove byte strings that occur in an earlier document, using a partitioned suffix array.

Only the first `min_bytes` bytes of a suffix (its window) determine whether it is a duplicate. A
window's anchor is its minimiser: the shorter, fixed-length substring with the smallest hash.
Identical windows have the same anchor at the same offset, so partitioning the suffix array by
anchor and offset keeps them co-located. Adjacent windows usually share an anchor and are shuffled
together as one text segment, which costs four bytes per suffix instead of fifty.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, size, when, xxhash64

from spokehouse.llm.arrays import (
    flatten_bytes,
    mix64,
    concat_ranges,
    offsets_to_run_ids,
    run_offsets,
    window_hashes,
    remove_spans,
)
from spokehouse.llm.batches import (
    Batches,
    map_batches,
    broadcast_model,
    with_arrow_columns,
)
from spokehouse.llm.columns import utf8_bytes
from spokehouse.llm.repeats import (
    SegmentBatch,
    DedupStrategy,
    HashFilter,
    occurs_in_earlier_doc,
    validate_window,
    segment_dtype,
    with_repeated_spans,
)
from spokehouse.llm.suffix_sort import suffix_array

_BASE = 0x9E3779B97F4A7C15
_SLICE_BITS = 17
_STRETCHES_PER_SORT = 8192

# An anchor is hot once about 16,000 segments share it, as estimated from a 1-in-256 text sample.
# The estimate only affects how windows are routed, never which of them match.
_ONE_TEXT_IN = 256
_CROWDED_IN_SAMPLE = 64
_MAX_HOT_ANCHORS = 1_000_000


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 50,
    whole_characters: bool = False,
    passes: int = 2,
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Remove every sequence of `min_bytes` bytes that also occurs in a document with a smaller id.

    Adds `removed_spans` (the maximal removed ranges of the UTF-8 text) and `kept_bytes`. A span may
    split a multi-byte character; `whole_characters` also removes the rest of that character, so
    `kept_bytes` is valid UTF-8. More `passes` use less disk and give the same result.

    Ids must be integers, and all strings are matched against the original input. A null text is
    treated as empty. Rows that share an id are not deduplicated against each other, and each is
    evaluated on its own text. Rows with a null id are excluded from matching and kept intact.
    Texts of any length are hashed in slices.
    """
    validate_window(min_bytes)
    max_segment_bytes = 2 * min_bytes - _anchor_bytes(min_bytes)
    layout = segment_dtype(max_segment_bytes, ("anchor", "u4"), ("anchor_at", "i2"))
    hot_anchors = broadcast_model(
        docs.sparkSession, _find_hot_anchors(docs, min_bytes, text)
    )
    strategy = DedupStrategy(
        min_bytes,
        layout,
        partial(
            _extract_segments, window=min_bytes, layout=layout, crowded=hot_anchors
        ),
        partial(_find_repeated_suffixes, window=min_bytes),
    )
    spans_df = with_repeated_spans(docs, strategy, passes, text, doc_id)

    spans = col("removed_spans")
    inputs = [when(size(spans) > 0, utf8_bytes(text)), spans["start"], spans["end"]]
    remove_bytes = partial(_remove_byte_spans, whole_characters=whole_characters)
    deduped_df = with_arrow_columns(spans_df, remove_bytes, inputs, "kept_bytes binary")
    return deduped_df.withColumn("kept_bytes", coalesce("kept_bytes", utf8_bytes(text)))


def _anchor_bytes(window: int) -> int:
    return max(1, window * 2 // 5)


def _iter_anchored_segments(
    data: np.ndarray, offsets: np.ndarray, window: int
) -> Iterator[tuple]:
    """Yield runs of windows sharing an anchor: row, position, count, anchor offset and anchor hash."""
    anchor_bytes = _anchor_bytes(window)
    num_candidates = window - anchor_bytes + 1
    position_mask = np.uint64((1 << _SLICE_BITS) - 1)
    step = (1 << _SLICE_BITS) - window
    # A segment ends after a text's last complete window, and at the start of the next text.
    boundaries = np.sort(np.concatenate([offsets, offsets - window + 1]))
    for begin in range(0, len(data) - window + 1, step):
        hashes = window_hashes(
            data[begin : begin + step + window - 1], anchor_bytes, _BASE
        )
        minima = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while width < num_candidates:
            shift = min(width, num_candidates - width)
            minima = np.minimum(minima[:-shift], minima[shift:])
            width = width + shift

        is_start = np.append(True, minima[1:] != minima[:-1])
        is_start[
            boundaries[
                slice(*np.searchsorted(boundaries, [begin, begin + len(minima)]))
            ]
            - begin
        ] = True
        starts = np.flatnonzero(is_start)
        counts = np.diff(starts, append=len(minima))
        rows = np.searchsorted(offsets, begin + starts, "right") - 1
        in_bounds = begin + starts + window <= offsets[rows + 1]
        starts = starts[in_bounds]
        anchor_starts = (minima[starts] & position_mask).astype(np.int64)
        yield rows[in_bounds], begin + starts, counts[
            in_bounds
        ], anchor_starts - starts, mix64(hashes[anchor_starts])


def _find_hot_anchors(docs: DataFrame, window: int, text: str) -> np.ndarray:
    """Return the sorted hashes of anchors frequent enough to cause bucket skew."""

    def count_anchors(batches: Batches):
        for batch in batches:
            for *_, anchors in _iter_anchored_segments(
                *flatten_bytes(batch["text"]), window
            ):
                yield np.unique(anchors.view(np.int64), return_counts=True)

    texts_df = docs.select(utf8_bytes(text).alias("text"))
    sample_df = texts_df.where(xxhash64("text") % _ONE_TEXT_IN == 0).distinct()
    hot_anchors_df = (
        map_batches(sample_df, count_anchors, "anchor long, stretches long")
        .groupBy("anchor")
        .agg(F.sum("stretches").alias("stretches"))
        .where(col("stretches") >= _CROWDED_IN_SAMPLE)
        .orderBy(desc("stretches"), "anchor")
        .limit(_MAX_HOT_ANCHORS)
    )
    return np.sort(hot_anchors_df.toArrow()["anchor"].to_numpy().view(np.uint64))


def _extract_segments(
    texts: pa.Array,
    wanted: HashFilter,
    window: int,
    layout: np.dtype,
    crowded: Broadcast,
) -> Iterator[SegmentBatch]:
    data, offsets = flatten_bytes(texts)
    width = layout["content"].itemsize
    content_view = sliding_window_view(np.pad(data, (0, width)), width)
    prefix_masks = np.tri(width + 1, width, -1, np.uint8) * np.uint8(255)

    def build_segments(
        rows, positions, counts, anchor_offsets, routing_hashes
    ) -> SegmentBatch:
        selected = np.flatnonzero(wanted(routing_hashes))
        rows, positions, counts, routing_hashes = (
            x[selected] for x in (rows, positions, counts, routing_hashes)
        )
        records = np.empty(len(selected), layout)
        records["start"], records["count"] = positions - offsets[rows], counts
        records["anchor"], records["anchor_at"] = (
            routing_hashes.astype(np.uint32),
            anchor_offsets[selected],
        )
        records["content"] = content_view[positions] & prefix_masks[counts + window - 1]
        return records, rows, routing_hashes

    for segment_fields in _iter_anchored_segments(data, offsets, window):
        rows, positions, counts, _, anchors = segment_fields
        is_hot = np.searchsorted(crowded.value, anchors) < np.searchsorted(
            crowded.value, anchors, "right"
        )
        yield build_segments(*(values[~is_hot] for values in segment_fields))
        if is_hot.any():
            # To avoid skew, route each window with a hot anchor separately, as its own anchor.
            hot_starts = concat_ranges(positions[is_hot], counts[is_hot])
            hashes = window_hashes(
                data[hot_starts[0] : hot_starts[-1] + window], window, _BASE
            )
            ones, routing_hashes = np.ones_like(hot_starts), mix64(
                hashes[hot_starts - hot_starts[0]]
            )
            yield build_segments(
                np.repeat(rows[is_hot], counts[is_hot]),
                hot_starts,
                ones,
                ones,
                routing_hashes,
            )


def _find_repeated_suffixes(
    stretches: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find a bucket's repeated windows by sorting its suffixes, one batch of anchors at a time."""
    order = np.argsort(stretches["anchor"])
    anchor_ids = offsets_to_run_ids(run_offsets(stretches["anchor"][order]))
    in_multiple_docs = np.zeros(len(order), bool)
    in_multiple_docs[
        anchor_ids[occurs_in_earlier_doc(stretches["doc"][order], anchor_ids)]
    ] = True
    order = order[in_multiple_docs[anchor_ids]]
    anchor_ids = anchor_ids[in_multiple_docs[anchor_ids]]

    batch_starts = np.unique(
        np.searchsorted(anchor_ids, anchor_ids[::_STRETCHES_PER_SORT])
    )
    matches = [np.zeros((2, 0), np.int64)]
    for start, end in pairwise([*batch_starts, len(order)]):
        segment_indices, window_offsets = _find_repeats_in_suffix_array(
            stretches.take(order[start:end]), window
        )
        matches.append(np.stack([order[start:end][segment_indices], window_offsets]))
    return tuple(np.hstack(matches))


def _find_repeats_in_suffix_array(
    stretches: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the segment index and offset of each window that also occurs in an earlier document."""
    width = stretches.dtype["content"].itemsize
    starts = concat_ranges(np.arange(len(stretches)) * width, stretches["count"])
    segment_indices, window_offsets = np.divmod(starts, width)
    group_keys = (stretches["anchor"].astype(np.int64) << 16 | stretches["anchor_at"])[
        segment_indices
    ] - window_offsets
    order = np.argsort(group_keys)
    data = stretches["content"].ravel()
    suffixes, lcp = suffix_array(
        data, starts[order], run_offsets(group_keys[order]), window
    )
    run_ids = np.cumsum(lcp < window) - 1
    return np.divmod(
        suffixes[occurs_in_earlier_doc(stretches["doc"][suffixes // width], run_ids)],
        width,
    )


def _remove_byte_spans(
    texts: pa.Array, starts: pa.Array, ends: pa.Array, whole_characters: bool
):
    def align_to_char_boundary(text: bytes, position: int, step: int) -> int:
        while (
            whole_characters
            and 0 < position < len(text)
            and text[position] & 0xC0 == 0x80
        ):
            position += step
        return position

    def remove_row_spans(text: bytes, starts: list[int], ends: list[int]) -> bytes:
        starts = [align_to_char_boundary(text, start, -1) for start in starts]
        return remove_spans(
            text, starts, [align_to_char_boundary(text, end, 1) for end in ends]
        )

    rows = zip(texts.to_pylist(), starts.to_pylist(), ends.to_pylist())
    return [
        [
            None if text is None else remove_row_spans(text, *spans)
            for text, *spans in rows
        ]
    ]
