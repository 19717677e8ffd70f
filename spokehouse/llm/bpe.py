"""Byte-level byte-pair encoding (BPE), with long texts pre-tokenised in overlapping chunks.

The split pattern has no lookbehind, so two scans that share one boundary share all later ones. A
chunk can therefore be scanned from any position, on any executor: the result is correct from the
first boundary it shares with the scan of the preceding text.
"""

import base64
import heapq
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, length, lit, sort_array, struct

from spokehouse.llm.arrays import to_binary_array, flatten_bytes, sizes_to_offsets
from spokehouse.llm.batches import (
    Batches,
    map_batches,
    broadcast_model,
    with_arrow_columns,
)
from spokehouse.llm.columns import (
    left_join_null_safe,
    column,
    digest,
    unique_column_name,
    utf8_bytes,
)
from spokehouse.operators.rows import repartition_small_scan

# Pre-tokens: contractions; letters, digits or symbols after an optional space; whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits added after Unicode 16. As in tiktoken, rank files are applied with that
# version's character classes, so these are treated as symbols.
_AFTER_UNICODE_16 = (
    r"\u0558\u058B-\u058C\u088F\u0C5C\u0CDC\u208F\u209D-\u209F\uA7CE-\uA7CF\uA7D2\uA7D4"
    r"\uA7DD\uA7E2\uA7F1\uAB6C-\uAB6D\U000107BB-\U000107BF\U00010940-\U00010959"
    r"\U00010EC5-\U00010EC7\U00010ED9-\U00010EEE\U00011B0A\U00011DB0-\U00011DDB"
    r"\U00011DE0-\U00011DE9\U00011DF1\U0001246F\U00012475-\U0001247F\U00012550-\U00012686"
    r"\U00016EA0-\U00016EB8\U00016EBB-\U00016ED3\U00016FF2-\U00016FF6\U000187F8-\U000187FF"
    r"\U00018CD6-\U00018CDA\U00018D09-\U00018D20\U00018D80-\U00018DF2\U00018E00-\U00019191"
    r"\U000191A0-\U000191D2\U0001B123-\U0001B128\U0001B168\U0001D6A6\U0001DF1F-\U0001DF24"
    r"\U0001DF2B-\U0001DF81\U0001DF90-\U0001DF96\U0001DFCD-\U0001DFFF\U0001E6C0-\U0001E6DE"
    r"\U0001E6E0-\U0001E6E2\U0001E6E4-\U0001E6E5\U0001E6E7-\U0001E6ED\U0001E6F0-\U0001E6F4"
    r"\U0001E6FE-\U0001E6FF\U0002B73A-\U0002B73F\U0002B81E\U0002CEA2-\U0002CEAD"
    r"\U000323B0-\U00033479\U0003D000-\U0003FC3F"
)

_SPLIT = regex.compile(SPLIT_PATTERN)
# The broad range is a prefilter, so most characters skip the check against all the narrow ranges.
_UNSUPPORTED_CHARS = re.compile(rf"[\u0558-\U0010FFFF](?<=[{_AFTER_UNICODE_16}])")
# Truncating a chunk can invalidate its last two matches, e.g. when `'ll` is read as `'` and `l`.
_UNSTABLE_MATCH_COUNT = 2
_NO_MERGE = np.iinfo(np.int32).max
_MAX_VECTORIZED_LENGTH = 48
_PIECES_PER_STEP = 1 << 20


class Vocabulary:
    """A BPE vocabulary. A token's rank is its id, and the lowest-ranked pair is merged first."""

    def __init__(self, ranks: dict[bytes, int]):
        self.tokens = pa.array(ranks, pa.large_binary())
        self.ids = pd.Index(list(ranks.values()), np.int32)
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self.merges = merges
        self.pairs = pd.Index(list(merges), np.int64)
        self.merged_ids = np.array([*merges.values(), _NO_MERGE], np.int32)

    @classmethod
    def read(cls, path: str | Path) -> "Vocabulary":
        """Load a rank file with one base64-encoded token and its rank per line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(self, pieces: pa.Array) -> pa.Array:
        """Encode each pre-token as a list of token ids. Duplicates are encoded only once."""
        encoded = pieces.dictionary_encode()
        data, offsets = flatten_bytes(encoded.dictionary)
        starts, sizes = offsets[:-1], np.diff(offsets)
        # Write each piece's ids at its byte offset, then compact the unused slots at the end.
        ids = np.full(len(data), -1, np.int32)

        vocab_idx = (
            pc.index_in(encoded.dictionary, self.tokens).fill_null(-1).to_numpy()
        )
        ids[starts[vocab_idx >= 0]] = self.ids[vocab_idx[vocab_idx >= 0]]
        is_short, is_long = (vocab_idx < 0) & [
            sizes <= _MAX_VECTORIZED_LENGTH,
            sizes > _MAX_VECTORIZED_LENGTH,
        ]
        self._merge_in_lockstep(data, starts[is_short], sizes[is_short], ids)
        for start, size in zip(starts[is_long], sizes[is_long]):
            merged = self._merge_by_heap(self.byte_ids[data[start : start + size]])
            ids[start : start + len(merged)] = merged

        id_lists = pa.LargeListArray.from_arrays(
            sizes_to_offsets(ids >= 0)[offsets], ids[ids >= 0]
        )
        return id_lists.take(encoded.indices)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to its concatenated raw bytes."""
        vocab_idx = self.ids.get_indexer(id_lists.flatten().fill_null(-1).to_numpy())
        if (vocab_idx < 0).any():
            raise ValueError("A token id is null or not in the vocabulary")
        data, offsets = flatten_bytes(self.tokens.take(vocab_idx))
        return to_binary_array(
            data, offsets[sizes_to_offsets(id_lists.value_lengths().fill_null(0))]
        )

    def _merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        return self.merged_ids[self.pairs.get_indexer(pairs.ravel())].reshape(
            pairs.shape
        )

    def _merge_in_lockstep(
        self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, out: np.ndarray
    ) -> None:
        """Apply one merge per step to the longest pieces, then batch them with the next length."""
        max_width = int(sizes.max(initial=1))
        offsets = np.zeros(0, np.int64)
        parts, ranks = np.zeros((0, max_width), np.int32), np.zeros(
            (0, max_width - 1), np.int32
        )
        for width in range(max_width, 1, -1):
            new_offsets = starts[sizes == width]
            new_parts = self.byte_ids[data[new_offsets[:, None] + np.arange(width)]]
            offsets, parts = np.append(offsets, new_offsets), np.vstack(
                [parts, new_parts]
            )
            ranks = np.vstack(
                [ranks, self._merged(new_parts[:, :-1], new_parts[:, 1:])]
            )

            merge_pos = ranks.argmin(axis=1)
            min_rank = ranks[np.arange(len(offsets)), merge_pos]
            done = min_rank == _NO_MERGE
            out[offsets[done, None] + np.arange(width)] = parts[done]
            active = np.flatnonzero(~done)
            offsets, parts, ranks, merge_pos, min_rank = (
                arr.take(active, axis=0)
                for arr in (offsets, parts, ranks, merge_pos, min_rank)
            )

            before_merge = np.arange(width - 1) < merge_pos[:, None]
            parts = np.where(before_merge, parts[:, :-1], parts[:, 1:])
            ranks = np.where(before_merge[:, :-1], ranks[:, :-1], ranks[:, 1:])
            parts[np.arange(len(offsets)), merge_pos] = min_rank
            for pair_pos in (merge_pos - 1, merge_pos):
                rows = np.flatnonzero((pair_pos >= 0) & (pair_pos < width - 2))
                pair_pos = pair_pos[rows]
                ranks[rows, pair_pos] = self._merged(
                    parts[rows, pair_pos], parts[rows, pair_pos + 1]
                )
        out[offsets] = parts[:, 0]

    def _merge_by_heap(self, byte_ids: np.ndarray) -> np.ndarray:
        """Merge one long piece in O(n log n), using a linked list and a heap of candidate pairs."""
        parts = np.append(byte_ids, np.int32(-1))
        size, ids = len(byte_ids), memoryview(parts)
        prev_idx, next_idx = (
            memoryview(np.arange(n, size + n + 1, dtype="i4")) for n in (-1, 1)
        )

        def make_heap_entry(left: int) -> int | None:
            rank = (
                self.merges.get(ids[left] << 32 | ids[next_idx[left]])
                if left >= 0
                else None
            )
            return None if rank is None else rank << 32 | left

        heap = sorted(
            entry for entry in map(make_heap_entry, range(size)) if entry is not None
        )
        while heap:
            min_entry = heapq.heappop(heap)
            left = min_entry & 0xFFFFFFFF
            if make_heap_entry(left) == min_entry:
                right = next_idx[left]
                ids[left], ids[right] = min_entry >> 32, -1
                next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
                for entry in (make_heap_entry(prev_idx[left]), make_heap_entry(left)):
                    if entry is not None:
                        heapq.heappush(heap, entry)
        return parts[parts >= 0]


def pre_tokenize(text: str) -> list[str]:
    """Split the text into pre-tokens in a single scan from its start."""
    masked = _mask_unsupported_chars(text)
    pieces = _SPLIT.findall(masked)
    if masked == text:
        return pieces
    return [text[a:b] for a, b in pairwise(sizes_to_offsets(list(map(len, pieces))))]


def _mask_unsupported_chars(text: str) -> str:
    """Replace letters and digits added after Unicode 16 with U+FFFD so they match as symbols."""
    return (
        text
        if text.isascii()
        else _UNSUPPORTED_CHARS.sub("\N{REPLACEMENT CHARACTER}", text)
    )


@dataclass(frozen=True)
class ChunkConfig:
    """Chunks start every `size` characters and extend `overlap` characters into the next chunk."""

    size: int = 1 << 16
    overlap: int = 256

    def cut(self, text: str) -> list[str]:
        return [
            text[a : a + self.size + self.overlap]
            for a in range(0, len(text), self.size)
        ]

    @staticmethod
    def scan(chunk: str) -> bytes:
        """Return a bitmap of the chunk's match starts, omitting those truncation could affect."""
        boundaries = sizes_to_offsets(list(map(len, pre_tokenize(chunk))))
        is_boundary = np.zeros(len(chunk), bool)
        is_boundary[boundaries[:-_UNSTABLE_MATCH_COUNT]] = True
        return np.packbits(is_boundary).tobytes()

    def stitch(self, text: str, scans: Sequence[bytes]) -> Iterator[list[str]]:
        """Yield the text's pre-tokens in batches, using the boundary bitmaps of its chunks.

        A scan is used from its first boundary that matches a true one. If the overlap has none,
        e.g. inside a pre-token longer than the overlap, the text is rescanned until one is found.
        """
        masked = _mask_unsupported_chars(text)
        position = 0
        chunk_idx = None
        boundaries = None
        while position < len(text):
            if chunk_idx != position // self.size:
                chunk_idx = position // self.size
                is_boundary = np.unpackbits(np.frombuffer(scans[chunk_idx], np.uint8))
                boundaries = chunk_idx * self.size + np.flatnonzero(is_boundary)
            remaining = boundaries[np.searchsorted(boundaries, position) :]
            is_aligned = len(remaining) > 1 and remaining[0] == position
            offsets = (
                remaining.tolist()
                if is_aligned
                else _SPLIT.match(masked, position).span()
            )
            yield [text[a:b] for a, b in pairwise(offsets)]
            position = offsets[-1]


def with_token_ids(
    docs: DataFrame,
    vocabulary: Vocabulary,
    chunking: ChunkConfig = ChunkConfig(),
    text: str = "text",
) -> DataFrame:
    """Add `token_ids`, the encoding of the full text. Special tokens are treated as ordinary text.

    Single-chunk texts are encoded directly. Longer texts are split into chunks, which are
    deduplicated and scanned across the cluster. The ids do not depend on the chunking. Null or
    empty texts produce no ids, and invalid UTF-8 bytes are decoded as U+FFFD.
    """
    output_schema = "token_ids array<int>"
    return with_encoding(
        docs, vocabulary, lambda _, ids: [ids], output_schema, chunking, text
    )


def with_encoding(
    docs: DataFrame,
    vocabulary: Vocabulary,
    postprocess: Callable[[Vocabulary, pa.Array], Sequence],
    output_schema: str,
    chunking: ChunkConfig = ChunkConfig(),
    text: str = "text",
) -> DataFrame:
    """Encode as in `with_token_ids` and add the columns `postprocess` computes from the id lists.

    `postprocess` runs in the worker that encodes the text. A separate step would need its own.
    """
    vocab_bc = broadcast_model(docs.sparkSession, vocabulary)
    scans_col = unique_column_name(docs, "scans")

    def encode(texts: pa.Array, scans: pa.Array):
        return postprocess(
            vocab_bc.value, _encode_texts(vocab_bc.value, chunking, texts, scans)
        )

    is_long = length(utf8_bytes(text)) > chunking.size
    long_docs = docs.where(is_long)
    scans_df = _scan_chunks(long_docs, chunking, text).withColumnRenamed(
        "scans", scans_col
    )
    df = repartition_small_scan(docs.where(~is_long)).withColumn(
        scans_col, lit(None).cast("array<binary>")
    )
    df = df.union(left_join_null_safe(long_docs, scans_df, digest=digest(text)))
    return with_arrow_columns(
        df, encode, [utf8_bytes(text), col(scans_col)], output_schema
    ).drop(scans_col)


def with_decoded_bytes(
    df: DataFrame, vocabulary: Vocabulary, ids: str = "token_ids"
) -> DataFrame:
    """Add `decoded`, the tokens' raw bytes. Null lists decode to empty bytes; unknown ids raise."""
    vocab_bc = broadcast_model(df.sparkSession, vocabulary)
    return with_arrow_columns(
        df,
        lambda id_lists: [vocab_bc.value.decode(id_lists)],
        [column(ids)],
        "decoded binary",
    )


def _scan_chunks(docs: DataFrame, chunking: ChunkConfig, text: str) -> DataFrame:
    """Return each distinct text's `digest` and `scans`, its boundary bitmaps in chunk order."""

    def split_into_chunks(batches: Batches):
        for batch in batches:
            for key, full_text in zip(
                batch["digest"].to_pylist(), _decode_texts(batch["text"])
            ):
                chunks = chunking.cut(full_text)
                yield [key] * len(chunks), range(len(chunks)), chunks

    def scan(chunks: pa.Array):
        return [[chunking.scan(chunk) for chunk in chunks.to_pylist()]]

    texts_df = docs.select(digest(text).alias("digest"), utf8_bytes(text).alias("text"))
    chunks_df = map_batches(
        texts_df, split_into_chunks, "digest binary, number int, chunk string"
    ).distinct()
    ordered_scans = sort_array(collect_list(struct("number", "scan")))["scan"]
    scans_df = with_arrow_columns(chunks_df, scan, [col("chunk")], "scan binary")
    return scans_df.groupBy("digest").agg(ordered_scans.alias("scans"))


def _encode_texts(
    vocabulary: Vocabulary,
    chunking: ChunkConfig,
    texts: pa.Array,
    scans_per_text: pa.Array,
) -> pa.Array:
    piece_arrays = [pa.array([], pa.large_string())]
    pieces_per_text = []
    for text, scans in zip(_decode_texts(texts), scans_per_text.to_pylist()):
        pieces = chunking.stitch(text, scans) if scans else [pre_tokenize(text)]
        text_arrays = [pa.array(batch, pa.large_string()) for batch in pieces]
        piece_arrays += text_arrays
        pieces_per_text.append(sum(map(len, text_arrays)))
    pieces = pa.concat_arrays(piece_arrays).cast(pa.large_binary())
    starts = range(0, len(pieces) + 1, _PIECES_PER_STEP)
    id_lists = pa.concat_arrays(
        [vocabulary.encode(pieces.slice(n, _PIECES_PER_STEP)) for n in starts]
    )
    offsets = id_lists.offsets.take(sizes_to_offsets(pieces_per_text))
    return pa.LargeListArray.from_arrays(offsets, id_lists.values)


def _decode_texts(texts: pa.Array) -> Iterator[str]:
    return (text.as_py().decode(errors="replace") for text in texts)
