"""Remove passages that occur in an earlier document, using Rabin-Karp hashes of word windows."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from spokehouse.llm.arrays import (
    WHITE_SPACE,
    flatten_bytes,
    mix64,
    concat_ranges,
    split_words,
    window_hashes,
    remove_spans,
)
from spokehouse.llm.batches import with_arrow_columns
from spokehouse.llm.columns import column, utf8_bytes
from spokehouse.llm.repeats import (
    SegmentBatch,
    DedupStrategy,
    HashFilter,
    validate_window,
    segment_dtype,
    with_repeated_spans,
)

# A window's fingerprint combines 64 and 32 bits from two independent hashes.
_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
_FINGERPRINT_BYTES = 12


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    passes: int = 2,
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Remove every sequence of `window` words that also occurs in a document with a smaller id.

    Adds `n_words`, `removed_spans` (the maximal removed ranges, as word offsets) and `kept_text`
    (the remaining words with their trailing whitespace). Words are split on ASCII whitespace and
    compared exactly. Every window is hashed and counted. Fingerprints are 96 bits, so the chance
    of a single false match in 100 TB of text is about 1 in 600. More `passes` use less disk and
    give the same result.

    Ids must be integers, and all windows are matched against the original input. A null text has
    no words and stays null. Rows that share an id are not deduplicated against each other, and each
    is evaluated on its own text. Rows with a null id are excluded from matching and kept intact.
    """
    validate_window(window)
    layout = segment_dtype(_FINGERPRINT_BYTES)
    strategy = DedupStrategy(
        window, layout, partial(_fingerprint_windows, window=window, layout=layout)
    )
    spans_df = with_repeated_spans(docs, strategy, passes, text, doc_id)

    spans = col("removed_spans")
    inputs = [utf8_bytes(text), spans["start"], spans["end"]]
    deduped_df = with_arrow_columns(
        spans_df, _remove_word_spans, inputs, "n_words long, kept_text binary"
    )
    return deduped_df.withColumn(
        "kept_text", coalesce(col("kept_text").cast("string"), column(text))
    )


def _fingerprint_windows(
    texts: pa.Array, wanted: HashFilter, window: int, layout: np.dtype
) -> Iterator[SegmentBatch]:
    words = split_words(*flatten_bytes(texts), WHITE_SPACE)
    encoded = words.values.dictionary_encode()
    digests = b"".join(map(xxhash.xxh3_128_digest, encoded.dictionary.to_numpy(False)))
    digest_halves = np.frombuffer(digests, np.uint64).reshape(-1, 2).T
    indices = encoded.indices.to_numpy()
    hashes_a, hashes_b = (
        window_hashes(h[indices], window, base)
        for h, base in zip(digest_halves, _BASES)
    )

    counts = np.maximum(np.diff(words.offsets) - window + 1, 0)
    positions = concat_ranges(words.offsets[:-1], counts)
    in_pass = wanted(hashes_a[positions])
    positions = positions[in_pass]
    rows = np.repeat(np.arange(len(texts)), counts)[in_pass]

    records = np.empty(len(positions), layout)
    records["start"], records["count"] = positions - words.offsets[rows], 1
    fingerprints = np.column_stack([hashes_a[positions], mix64(hashes_b[positions])])
    records["content"] = fingerprints.view(np.uint8)[:, :_FINGERPRINT_BYTES]
    yield records, rows, fingerprints[:, 0]


def _remove_word_spans(texts: pa.Array, starts: pa.Array, ends: pa.Array):
    data, offsets = flatten_bytes(texts)
    words = split_words(data, offsets, WHITE_SPACE)

    def remove_row_spans(row: int, starts: list[int], ends: list[int]) -> bytes:
        text = data[offsets[row] : offsets[row + 1]].tobytes()
        word_starts = (
            words.starts[words.offsets[row] : words.offsets[row + 1]] - offsets[row]
        )
        positions = np.append(word_starts, len(text))
        return remove_spans(text, positions[starts], positions[ends])

    spans = enumerate(zip(starts.to_pylist(), ends.to_pylist()))
    return np.diff(words.offsets), [
        remove_row_spans(row, a, b) if a else None for row, (a, b) in spans
    ]
