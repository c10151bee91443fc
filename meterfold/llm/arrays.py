"""Vectorized NumPy helpers for processing batches of texts within a task.

Texts are concatenated into one flat array. ``offsets`` has one more entry than there are texts, and
text ``i`` is ``values[offsets[i]:offsets[i + 1]]``. The API also refers to offsets as *bounds*.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MIX = 0xBF58476D1CE4E5B9
_SECOND_MIX = 0x94D049BB133111EB


class Spans(NamedTuple):
    """Sorted byte ranges ``[starts, ends)``. ``bounds`` holds the offsets of each text's ranges."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def to_utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def substrings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Extract the byte string for each range. Ranges may overlap."""
    content = data.tobytes()
    spans = zip(starts.tolist(), ends.tolist())
    return pa.array([content[start:end] for start, end in spans], pa.binary())


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive groups to offsets."""
    return np.cumulative_sum(sizes, dtype=np.int64, include_initial=True)


def group_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the group index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of all the ranges."""
    offsets = sizes_to_bounds(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def range_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` that is true inside any range. Ranges may overlap."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:-1]) > 0


def find_runs(mask: np.ndarray, offsets: np.ndarray) -> Spans:
    """Find the maximal runs of true values, split at text boundaries."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    return Spans(
        starts,
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
        np.searchsorted(starts, offsets),
    )


def find_word_spans(data: np.ndarray, offsets: np.ndarray) -> Spans:
    """Find the spans of words delimited by ASCII whitespace."""
    return find_runs((data != 0x20) & ((data < 0x09) | (data > 0x0D)), offsets)


def is_char_start(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a UTF-8 code point."""
    return (data & 0xC0) != 0x80


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    values = values.astype(np.uint64, copy=False) + np.uint64(_GOLDEN)
    for shift, multiplier in ((30, _FIRST_MIX), (27, _SECOND_MIX)):
        values ^= values >> shift
        values *= np.uint64(multiplier)
    return values ^ (values >> 31)


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read a zero-padded little-endian uint64 at every byte offset, including the end offset."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte range."""
    windows = uint64_windows(data)
    sizes = ends - starts
    hashes = mix64(
        windows[starts] & _LOW_BYTE_MASKS.take(sizes, mode="clip")
    ) + sizes.astype(np.uint64)
    long_spans = np.flatnonzero(sizes > 8)
    if len(long_spans):
        chunk_counts = (sizes[long_spans] - 1) // 8
        chunk_offsets = 8 * expand_ranges(np.ones_like(chunk_counts), chunk_counts)
        span_indices = np.repeat(long_spans, chunk_counts)
        chunks = windows[starts[span_indices] + chunk_offsets] & _LOW_BYTE_MASKS.take(
            sizes[span_indices] - chunk_offsets, mode="clip"
        )
        salted_chunks = chunks + chunk_offsets.astype(np.uint64) * np.uint64(_GOLDEN)
        hashes[long_spans] += np.add.reduceat(
            mix64(salted_chunks), sizes_to_bounds(chunk_counts)[:-1]
        )
    return hashes


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
