"""NumPy utilities shared by operators that process batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

WHITE_SPACE = b" \t\n\v\f\r"

# Modulo 2^64, some pairs of strings of 1024 symbols collide under every base (Thue-Morse words).
MAX_HASH_WINDOW = 512


class Words(NamedTuple):
    """The words in a batch. Text `i` contains `values[offsets[i]:offsets[i + 1]]`."""

    values: pa.Array
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and each text's start offset, followed by the total length."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of `flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_words(data: np.ndarray, offsets: np.ndarray, separators: bytes) -> Words:
    """Split each text into words, defined as maximal runs of bytes not in `separators`."""
    lookup_table = bytes(byte not in separators for byte in range(256))
    is_word_byte = np.frombuffer(data.tobytes().translate(lookup_table), bool)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    values = to_binary_array(data[is_word_byte], sizes_to_offsets(ends - starts))
    return Words(values, starts, ends, np.searchsorted(starts, offsets))


def sizes_to_offsets(sizes) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + size)` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the row count."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [values[1:] != values[:-1] for values in columns]
    )
    return np.flatnonzero(is_boundary)


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the run that each row belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them sorted."""
    starts, ends = np.sort(starts), np.sort(ends)
    has_gap = np.ones(len(starts) + 1, bool)
    has_gap[1:-1] = starts[1:] > ends[:-1]
    return starts[has_gap[:-1]], ends[has_gap[1:]]


def remove_spans(text: bytes, starts, ends) -> bytes:
    """Remove the given spans from `text`. The spans must be sorted."""
    return b"".join(text[a:b] for a, b in zip([0, *ends], [*starts, len(text)]))


def powers(base: int, count: int) -> np.ndarray:
    """Return `base` raised to the powers 0 through `count - 1`, modulo 2^64."""
    factors = np.full(count, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, out=factors)


def prefix_hashes(values: np.ndarray, base_powers: np.ndarray) -> np.ndarray:
    """Compute the polynomial hash of every prefix, starting with the empty prefix."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.multiply(values, base_powers, out=sums[1:])
    return np.cumsum(sums, out=sums)


def window_hashes(values: np.ndarray, width: int, base: int) -> np.ndarray:
    """Hash each window of `width` values with Rabin-Karp, modulo 2^64. `base` must be odd."""
    count = max(len(values) - width + 1, 0)
    base_powers = powers(base, len(values) + 1)
    sums = prefix_hashes(values, base_powers[:-1])
    # Window i has a factor of base^i. Scale all to base^count so one modular inverse removes it.
    hashes = sums[width:] - sums[:count]
    hashes *= base_powers[count:0:-1]
    hashes *= np.uint64(pow(base, -count, 1 << 64))
    return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit integers with the SplitMix64 finaliser, which is a bijection."""
    bits = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        bits ^= bits >> np.uint64(shift)
        bits *= np.uint64(factor)
    return bits ^ (bits >> np.uint64(31))


def union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Add edges to a union-find in place. `roots` maps each element to the minimum of its set."""
    while len(a):
        a, b = roots[a], roots[b]
        is_disjoint = a != b
        a, b = a[is_disjoint], b[is_disjoint]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
