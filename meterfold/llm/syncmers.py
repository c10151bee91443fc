"""Document fingerprinting with closed syncmers.

A k-mer (a substring of ``k`` bytes) is an *anchor* if its smallest s-mer (a substring of ``s``
bytes), in a fixed hash order, is its first or last one (Edgar, "Syncmers are more sensitive than
minimizers", 2021). Selection depends only on those ``k`` bytes, so a passage has the same anchors
in every document and at every position. Anchor density is about ``2 / (k - s + 1)``, and any
passage of ``2k - s`` bytes contains at least one.
"""

from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterfold.llm import arrays
from meterfold.llm.documents import or_empty
from meterfold.llm.tasks import apply_in_slices

FINGERPRINT_TYPE = "struct<hashes: array<bigint>, positions: array<int>>"
_MATCHES_TYPE = "array<struct<first: int, last: int, shift: int, anchors: int>>"
_SLICE_BYTES = 1 << 17


def with_fingerprints(
    df: DataFrame, texts: Mapping[str, str] | None = None, k: int = 24, s: int = 8
) -> DataFrame:
    """Add syncmer fingerprint columns.

    ``texts`` maps output names to input columns; by default, ``fingerprint`` is computed from
    ``text``. A fingerprint lists the anchors' ``hashes`` and their ``positions`` as UTF-8 byte
    offsets. A text with no anchor, including a null or empty one, is treated as a single anchor.
    Long texts are not truncated, and a first or last s-mer that ties for the minimum qualifies.

    Rows are processed independently, including duplicates. Other columns pass through unless they
    share a name with an output column. Empty input produces no rows.
    """
    if not 1 <= s <= 8 or k <= s:
        raise ValueError("s must be from 1 to 8 bytes, and k greater than s")
    texts = texts or {"fingerprint": "text"}
    fields = [f"_{i}" for i in range(len(texts))]
    fingerprint_batch = partial(_compute_fingerprints, k=k, s=s)
    fingerprints = apply_in_slices(
        lambda *columns: pa.StructArray.from_arrays(
            list(map(fingerprint_batch, columns)), fields
        ),
        f"struct<{', '.join(f'{field}: {FINGERPRINT_TYPE}' for field in fields)}>",
        *map(or_empty, texts.values()),
        size=_SLICE_BYTES,
    )
    return df.withColumns(
        {name: fingerprints[field] for name, field in zip(texts, fields)}
    )


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' anchor sets, from 0 to 1."""
    intersection_size = F.size(F.array_intersect(left["hashes"], right["hashes"]))
    return intersection_size / F.size(F.array_union(left["hashes"], right["hashes"]))


def matching_regions(left: Column, right: Column) -> Column:
    """Find the matching regions of two texts using only their fingerprints.

    Each region is a run of consecutive ``anchors`` in the left text, from position ``first`` to
    ``last``, that all occur in the right text offset by ``shift`` bytes. The n-th occurrence of a
    repeated anchor is paired with its n-th occurrence in the other text.
    """
    fields = (
        side[field] for side in (left, right) for field in ("hashes", "positions")
    )
    return apply_in_slices(_matching_regions, _MATCHES_TYPE, *fields)


def _compute_fingerprints(texts: pa.Array, k: int, s: int) -> pa.Array:
    data, bounds = arrays.to_utf8(texts)
    smer_hashes = (
        arrays.mix64(arrays.uint64_windows(data) << (64 - 8 * s)) >> 32
    ).astype(np.uint32)
    minima = arrays.sliding_minimum(smer_hashes, k - s + 1)
    starts = np.flatnonzero(
        (minima == smer_hashes[: len(minima)]) | (minima == smer_hashes[k - s :])
    )
    text_ends = np.repeat(bounds[1:], np.diff(np.searchsorted(starts, bounds)))
    starts = starts[starts + k <= text_ends]

    anchor_bounds = np.searchsorted(starts, bounds)
    anchorless_rows = np.flatnonzero(np.diff(anchor_bounds) == 0)
    ends = np.insert(
        starts + k, anchor_bounds[anchorless_rows], bounds[anchorless_rows + 1]
    )
    starts = np.insert(starts, anchor_bounds[anchorless_rows], bounds[anchorless_rows])
    counts = np.maximum(np.diff(anchor_bounds), 1)
    hashes = arrays.span_hashes(data, starts, ends).view(np.int64)
    positions = (starts - np.repeat(bounds[:-1], counts)).astype(np.int32)
    return arrays.to_struct_array(
        hashes=arrays.to_list_array(hashes, arrays.sizes_to_bounds(counts)),
        positions=arrays.to_list_array(positions, arrays.sizes_to_bounds(counts)),
    )


def _matching_regions(
    hashes: pa.Array,
    positions: pa.Array,
    other_hashes: pa.Array,
    other_positions: pa.Array,
) -> pa.Array:
    rows, keys = _occurrence_keys(hashes)
    _, left_idx, right_idx = np.intersect1d(
        keys, _occurrence_keys(other_hashes)[1], return_indices=True
    )
    left_idx, right_idx = np.sort(left_idx), right_idx[np.argsort(left_idx)]
    left_positions = positions.flatten().to_numpy()[left_idx]
    shifts = other_positions.flatten().to_numpy()[right_idx] - left_positions
    is_run_start = np.ones(len(left_idx), bool)
    is_run_start[1:] = (
        (np.diff(left_idx) > 1)
        | (np.diff(shifts) != 0)
        | (np.diff(rows[left_idx]) != 0)
    )
    run_starts = np.flatnonzero(is_run_start)
    counts = np.diff(run_starts, append=len(left_idx))
    regions = arrays.to_struct_array(
        first=left_positions[run_starts],
        last=left_positions[run_starts + counts - 1],
        shift=shifts[run_starts],
        anchors=counts.astype(np.int32),
    )
    return arrays.to_list_array(
        regions, np.searchsorted(rows[left_idx[run_starts]], np.arange(len(hashes) + 1))
    )


def _occurrence_keys(hashes: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each anchor's row index and a hash of (row, anchor, occurrence index in that row)."""
    rows = arrays.group_indices(
        arrays.sizes_to_bounds(hashes.value_lengths().fill_null(0).to_numpy())
    )
    keys = arrays.mix64(
        hashes.flatten().to_numpy().view(np.uint64) ^ arrays.mix64(rows)
    )
    order = np.argsort(keys, kind="stable")
    occurrence_indices = np.arange(len(keys)) - np.searchsorted(
        keys[order], keys[order]
    )
    keys[order] += occurrence_indices.astype(np.uint64)
    return rows, keys
