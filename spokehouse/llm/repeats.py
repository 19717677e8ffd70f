"""Find the windows in each document that also occur in a document with a smaller id.

Suffix-array and substring deduplication share this pipeline:

1. Each task splits its texts into segments of consecutive windows, such that identical windows are
   routed to the same bucket. Identical segments are deduplicated map-side, so a passage found in a
   third of the corpus reaches its bucket once per batch, not once per document. In a multi-stage
   shuffle, each stage deduplicates such a passage again.
2. Each bucket finds the segments, or parts of segments, that also occur in an earlier document.
3. The matches are shuffled by document, merged into spans, and joined back to the texts.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    lit,
    octet_length,
    xxhash64,
    zeroifnull,
)

from spokehouse.llm.arrays import (
    MAX_HASH_WINDOW,
    merge_spans,
    mix64,
    concat_ranges,
    offsets_to_run_ids,
    run_offsets,
)
from spokehouse.llm.batches import Batches, map_batches
from spokehouse.llm.buckets import (
    PACKED_RECORDS_SCHEMA,
    Buckets,
    batch_records,
    concat_records,
)
from spokehouse.llm.columns import SPANS_TYPE, left_join_null_safe, column, utf8_bytes
from spokehouse.llm.passes import materialize_with_shuffle_cleanup
from spokehouse.operators.rows import repartition_small_scan, union_all
from spokehouse.sources.scratch import materialize

# A record covers `count` windows from `start`. `variant` distinguishes texts that share an id.
# A positive `back` is a back-reference: each window inherits the duplicate status of the identical
# window that many positions earlier.
_LOCATION_FIELDS = [
    ("bucket", "i4"),
    ("doc", "i8"),
    ("variant", "i8"),
    ("start", "i4"),
    ("back", "i4"),
]
_MATCH_DTYPE = np.dtype([*_LOCATION_FIELDS, ("count", "i4")])
_UNDECIDED, _REPEATED = -1, 0

_TEXT_BYTES_PER_BUCKET = 3 << 20
_RECORD_BATCH_BYTES = 12 << 20

# Returns a mask of the 64-bit routing hashes that belong to the current pass.
HashFilter = Callable[[np.ndarray], np.ndarray]
# Segments with `start`, `count` and `content` populated, their row indices, and routing hashes.
SegmentBatch = tuple[np.ndarray, np.ndarray, np.ndarray]


def segment_dtype(content_bytes: int, *fields: tuple[str, str]) -> np.dtype:
    """Build the segment record dtype. Equal `count` and `content` imply identical windows."""
    return np.dtype(
        [
            *_LOCATION_FIELDS,
            *fields,
            ("count", "i4"),
            ("content", "u1", (content_bytes,)),
        ]
    )


@dataclass(frozen=True)
class DedupStrategy:
    """Defines how windows of `window` bytes or words are extracted and compared.

    `compare` takes a bucket's segments that are not exact duplicates and returns the repeated
    windows within them, as segment indices and offsets into those segments.
    """

    window: int
    layout: np.dtype
    cut: Callable[[pa.Array, HashFilter], Iterator[SegmentBatch]]
    compare: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]] | None = None


def validate_window(window: int) -> None:
    if not 1 <= window <= MAX_HASH_WINDOW:
        raise ValueError(
            f"A window must be from 1 to {MAX_HASH_WINDOW} long, not {window}"
        )


def with_repeated_spans(
    docs: DataFrame, method: DedupStrategy, passes: int, text: str, doc_id: str
) -> DataFrame:
    """Add `removed_spans`: the maximal ranges covered by windows found in an earlier document.

    Each of the `passes` scans the corpus, shuffles its share of the windows, and cleans up the
    shuffle files before the next starts. More passes use less disk and give the same result. If
    the corpus needs a multi-stage shuffle, the pass count is multiplied by the number of stages.
    """
    id_col = column(doc_id).cast("long")
    id_stats_df = docs.groupBy(id_col).agg(
        F.count("*").alias("rows"), F.sum(octet_length(utf8_bytes(text))).alias("size")
    )
    max_rows_per_id, total_bytes = id_stats_df.agg(
        F.max("rows"), zeroifnull(F.sum("size"))
    ).first()
    variant = (
        lit(0).cast("long") if max_rows_per_id == 1 else xxhash64(utf8_bytes(text))
    )
    texts_df = docs.select(
        id_col.alias("doc"), variant.alias("variant"), utf8_bytes(text).alias("text")
    )
    # A task's shuffle output depends on row order, so sort to keep retries deterministic.
    texts_df = repartition_small_scan(
        texts_df.where("doc IS NOT NULL")
    ).sortWithinPartitions("doc", "variant")

    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    passes, by_window = plan_passes(total_bytes, passes, parallelism, method.layout)
    by_doc = Buckets(by_window.count, _MATCH_DTYPE)
    match_dfs = []
    for pass_index in range(passes):
        emit_segments = partial(
            _emit_segments,
            method=method,
            buckets=by_window,
            turn=pass_index,
            passes=passes,
        )
        emit_matches = partial(
            _emit_matches, method=method, by_window=by_window, by_doc=by_doc
        )
        segments_df = by_window.deliver(
            map_batches(texts_df, emit_segments, PACKED_RECORDS_SCHEMA),
            settle_on_the_way,
        )
        match_dfs.append(
            materialize_with_shuffle_cleanup(
                map_batches(segments_df, emit_matches, PACKED_RECORDS_SCHEMA)
            )
        )

    spans_df = map_batches(
        by_doc.deliver(union_all(match_dfs)),
        partial(_emit_spans, buckets=by_doc, window=method.window),
        f"doc long, variant long, removed_spans {SPANS_TYPE}",
    )
    # Spans grow with the corpus, so never broadcast them. A hash join avoids sorting the corpus.
    joined_df = left_join_null_safe(
        docs, materialize(spans_df).hint("shuffle_hash"), doc=id_col, variant=variant
    )
    return joined_df.withColumn(
        "removed_spans", coalesce("removed_spans", array().cast(SPANS_TYPE))
    )


def plan_passes(
    size: int, min_passes: int, parallelism: int, layout: np.dtype
) -> tuple[int, Buckets]:
    """Return the fewest passes, and their buckets, that each shuffle at most 1/`min_passes` of the data."""
    passes = min_passes
    while True:
        buckets = Buckets(
            max(parallelism, size // (passes * _TEXT_BYTES_PER_BUCKET)), layout
        )
        if buckets.shuffles * min_passes <= passes:
            return passes, buckets
        passes += 1


def _emit_segments(
    batches: Batches, method: DedupStrategy, buckets: Buckets, turn: int, passes: int
):
    def in_current_pass(routing_hashes: np.ndarray) -> np.ndarray:
        return (routing_hashes >> np.uint64(56)).astype(np.uint16) % passes == turn

    def iter_segments() -> Iterator[np.ndarray]:
        for batch in batches:
            for records, rows, routing_hashes in method.cut(
                batch["text"], in_current_pass
            ):
                records["doc"] = batch["doc"].to_numpy()[rows]
                records["variant"] = batch["variant"].to_numpy()[rows]
                records["bucket"] = (routing_hashes >> np.uint64(24)).astype(
                    np.uint32
                ) % buckets.count
                records["back"] = _UNDECIDED
                yield records

    for segments in batch_records(iter_segments(), _RECORD_BATCH_BYTES):
        group_ids = _factorize_segments(segments)
        is_repeated = occurs_in_earlier_doc(segments["doc"], group_ids)
        segments["back"][is_repeated] = _REPEATED
        duplicate_rows = _set_back_references(
            segments, group_ids, np.flatnonzero(~is_repeated)
        )
        is_undecided = segments["back"] == _UNDECIDED
        matches = _merged(segments.compress(~is_undecided), buckets)
        is_undecided[duplicate_rows] = False
        yield buckets.pack(concat_records([segments.compress(is_undecided), matches]))


def settle_on_the_way(stretches: np.ndarray, buckets: range) -> None:
    """Mark segments also found in an earlier document and redistribute them across `buckets`."""
    rows = np.flatnonzero(stretches["back"] == _UNDECIDED)
    rows = rows[
        occurs_in_earlier_doc(
            stretches["doc"][rows], _factorize_segments(stretches.take(rows))
        )
    ]
    stretches["back"][rows] = _REPEATED
    stretches["bucket"][rows] = buckets.start + mix64(stretches["doc"][rows]) % len(
        buckets
    )


def _emit_matches(
    batches: Batches, method: DedupStrategy, by_window: Buckets, by_doc: Buckets
):
    for records in by_window.unpack(batches):
        yield by_doc.pack(_merged(_find_repeats(records, method), by_doc))


def _find_repeats(records: np.ndarray, method: DedupStrategy) -> np.ndarray:
    is_undecided = records["back"] == _UNDECIDED
    matches = [_build_matches(records, ~is_undecided)]
    records = records.compress(is_undecided)
    records["back"] = _REPEATED
    is_repeated = occurs_in_earlier_doc(records["doc"], _factorize_segments(records))
    matches.append(_build_matches(records, is_repeated))
    if method.compare:
        records = records.compress(~is_repeated)
        segment_indices, window_offsets = method.compare(records)
        window_matches = _build_matches(records, segment_indices)
        window_matches["start"] += window_offsets
        window_matches["count"] = 1
        matches.append(window_matches)
    return concat_records(matches)


def _emit_spans(batches: Batches, buckets: Buckets, window: int):
    for records in buckets.unpack(batches):
        matches = _merged(records, buckets)
        offsets = run_offsets(matches["doc"], matches["variant"])
        # A document's confirmed matches sort first. Without one, back-references have no effect.
        runs = [(a, b) for a, b in pairwise(offsets) if matches["back"][a] == _REPEATED]
        first_matches = matches[[a for a, _ in runs]]
        yield first_matches["doc"], first_matches["variant"], [
            _covered_spans(matches[a:b], window) for a, b in runs
        ]


def _covered_spans(matches: np.ndarray, window: int) -> list[tuple[int, int]]:
    """Return the spans covered by one document's repeated windows."""
    is_confirmed = matches["back"] == _REPEATED
    starts = matches["start"][is_confirmed]
    counts = matches["count"][is_confirmed]
    if not is_confirmed.all():
        is_repeated = np.zeros((matches["start"] + matches["count"]).max(), bool)
        is_repeated[concat_ranges(starts, counts)] = True
        for start, distance, count in sorted(
            matches[~is_confirmed][["start", "back", "count"]].tolist()
        ):
            pattern = is_repeated[start - distance : start][:count]
            is_repeated[start : start + count] |= np.tile(
                pattern, -(-count // len(pattern))
            )[:count]
        boundaries = np.flatnonzero(np.diff(is_repeated, prepend=False, append=False))
        starts = boundaries[::2]
        counts = boundaries[1::2] - boundaries[::2]
    starts, ends = merge_spans(starts, starts + counts + window - 1)
    return list(zip(starts.tolist(), ends.tolist()))


def occurs_in_earlier_doc(doc_ids: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Return a mask of the occurrences whose group also appears in a document with a smaller id.

    `kinds` holds the group ids, each of which must be less than the number of occurrences.
    """
    doc_ids = np.ascontiguousarray(doc_ids)
    min_doc_ids = np.full(len(doc_ids), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, kinds, doc_ids)
    return doc_ids > min_doc_ids[kinds]


def _factorize_segments(stretches: np.ndarray) -> np.ndarray:
    """Dictionary-encode the segments so that identical ones share a group id."""
    dtype = stretches.dtype
    raw_bytes = stretches.view(np.uint8).reshape(len(stretches), dtype.itemsize)
    keys = raw_bytes[:, dtype.fields["count"][1] :].copy()
    values = pa.Array.from_buffers(
        pa.binary(keys.shape[1]), len(keys), [None, pa.py_buffer(keys)]
    )
    return values.dictionary_encode().indices.to_numpy()


def _set_back_references(
    segments: np.ndarray, kinds: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Point each segment that repeats within a text at its previous occurrence.

    Returns the indices of records with the same location as another, as duplicate input rows produce.
    """
    rows = rows[np.bincount(kinds[rows])[kinds[rows]] > 1]
    rows = rows[
        np.lexsort((segments["start"][rows], segments["variant"][rows], kinds[rows]))
    ]
    same_as_previous = (np.diff(kinds[rows]) == 0) & (
        np.diff(segments["variant"][rows]) == 0
    )
    rows, distances = (
        rows[1:][same_as_previous],
        np.diff(segments["start"][rows])[same_as_previous],
    )
    segments["back"][rows[distances > 0]] = distances[distances > 0]
    return rows[distances == 0]


def _build_matches(records: np.ndarray, selection: np.ndarray) -> np.ndarray:
    matches = np.empty(len(records["doc"][selection]), _MATCH_DTYPE)
    for field in _MATCH_DTYPE.names:
        matches[field] = records[field][selection]
    return matches


def _merged(matches: np.ndarray, buckets: Buckets) -> np.ndarray:
    """Sort matches, merge adjacent ones, and assign each to its document's bucket."""
    fields = ("doc", "variant", "back")
    order = np.lexsort([matches[field] for field in reversed(fields)])
    keys = [matches[field][order] for field in fields]
    offsets = run_offsets(*keys)
    starts = offsets_to_run_ids(offsets) << 32 | matches["start"][order]
    starts, ends = merge_spans(starts, starts + matches["count"][order])

    merged = np.zeros(len(starts), buckets.layout)
    for field, values in zip(fields, keys):
        merged[field] = values[offsets[starts >> 32]]
    merged["start"], merged["count"] = starts & 0xFFFFFFFF, ends - starts
    merged["bucket"] = mix64(merged["doc"] ^ merged["variant"]) % np.uint64(
        buckets.count
    )
    return merged
