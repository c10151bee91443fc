"""Count tokens per document span from a single encoding of the full text.

Encoding each span separately gives wrong counts, because tokenization at its boundaries depends on
the surrounding text. Instead, the full text is encoded once, each token is mapped to its character
range, and those ranges are joined to the spans. Both sides of this interval join are in the same
row, so it runs as a binary search within the task and needs no shuffle.

A token that crosses a boundary is assigned to the span containing its anchor character. The *rule*
selects the anchor: ``first``, ``last``, or ``middle`` (the earlier one if there are two).
"""

import re
from collections.abc import Sequence
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterfold.llm import arrays
from meterfold.llm.byte_bpe import SLICE_BYTES, ByteLevelBpe
from meterfold.llm.documents import readable
from meterfold.llm.tasks import apply_in_slices

AttributionRule = Literal["first", "middle", "last"]

_HALVES_TO_SKIP = {"first": 0, "middle": 1, "last": 2}
_COUNTS_SCHEMA = (
    "n_tokens long, n_unassigned long,"
    " parts array<struct<start: long, end: long, n_tokens: long, n_crossing: long>>"
)


def count_span_tokens(
    documents: DataFrame,
    tokenizer: ByteLevelBpe,
    spans: Column,
    rule: AttributionRule = "middle",
) -> DataFrame:
    """Count the tokens of ``text`` in each of ``spans``, an array of ``start``/``end`` structs.

    Spans are zero-based, end-exclusive code point ranges; they may overlap and leave gaps. Adds
    ``n_tokens`` for the full text, ``n_unassigned`` for tokens in no span, and ``parts``: each span
    in input order with its ``n_tokens`` and ``n_crossing`` (tokens only partly inside it).

    Null text is treated as empty and has no tokens, and long texts are not truncated. Spans are
    clipped to the text, a null bound defaults to the text's start or end, a reversed span is empty
    and a null array has no spans. Rows are processed independently, including duplicates. Other
    columns pass through unless they share a name with an output column. Empty input gives empty
    output.
    """
    return _count_tokens(documents, tokenizer, readable("text"), spans, rule)


def count_section_tokens(
    documents: DataFrame,
    tokenizer: ByteLevelBpe,
    section_end: str = r"\n+",
    rule: AttributionRule = "middle",
) -> DataFrame:
    """Like ``count_span_tokens``, for sections terminated by the ``section_end`` regex.

    The sections cover the full text, so their counts sum to its total. Empty text has no sections.
    """
    pattern = re.compile(section_end)
    halves_to_skip = _HALVES_TO_SKIP[rule]

    def count_batch(texts: pa.Array) -> pa.Array:
        boundaries = [
            sorted({0, len(text), *(match.end() for match in pattern.finditer(text))})
            for text in texts.to_pylist()
        ]
        starts = np.array([pos for row in boundaries for pos in row[:-1]], np.int64)
        ends = np.array([pos for row in boundaries for pos in row[1:]], np.int64)
        bounds = arrays.sizes_to_bounds(np.array([len(row) - 1 for row in boundaries]))
        return _attribute_tokens(
            tokenizer, texts, arrays.Spans(starts, ends, bounds), halves_to_skip
        )

    return _with_counts(
        documents,
        apply_in_slices(
            count_batch, _COUNTS_SCHEMA, readable("text"), size=SLICE_BYTES
        ),
    )


def count_field_tokens(
    records: DataFrame,
    tokenizer: ByteLevelBpe,
    fields: Sequence[str],
    separator: str = "\n",
    rule: AttributionRule = "middle",
) -> DataFrame:
    """Like ``count_span_tokens``, for text columns concatenated with ``separator`` as model input.

    ``parts`` is in the same order as ``fields``. Null fields are treated as empty, and separator
    tokens are unassigned.
    """
    spans, start = [], F.lit(0)
    for field in fields:
        end = start + F.length(readable(field))
        spans.append(F.struct(start.alias("start"), end.alias("end")))
        start = end + len(separator)
    text = F.concat_ws(separator, *map(readable, fields))
    return _count_tokens(records, tokenizer, text, F.array(*spans), rule)


def _count_tokens(
    df: DataFrame,
    tokenizer: ByteLevelBpe,
    text: Column,
    spans: Column,
    rule: AttributionRule,
) -> DataFrame:
    halves_to_skip = _HALVES_TO_SKIP[rule]

    def count_batch(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        batch_spans = arrays.Spans(
            starts.flatten().fill_null(0).to_numpy(),
            ends.flatten().fill_null(np.iinfo(np.int64).max).to_numpy(),
            arrays.sizes_to_bounds(starts.value_lengths().fill_null(0).to_numpy()),
        )
        return _attribute_tokens(tokenizer, texts, batch_spans, halves_to_skip)

    bound_cols = (spans[name].cast("array<long>") for name in ("start", "end"))
    return _with_counts(
        df,
        apply_in_slices(
            count_batch, _COUNTS_SCHEMA, text, *bound_cols, size=SLICE_BYTES
        ),
    )


def _with_counts(df: DataFrame, counts: Column) -> DataFrame:
    return df.withColumns(
        {name: counts[name] for name in ("n_tokens", "n_unassigned", "parts")}
    )


def _attribute_tokens(
    tokenizer: ByteLevelBpe, texts: pa.Array, spans: arrays.Spans, halves_to_skip: int
) -> pa.Array:
    data, bounds = arrays.to_utf8(texts)
    ids, id_bounds = tokenizer.encode(data, bounds)
    char_offsets = np.cumulative_sum(
        arrays.is_char_start(data), dtype=np.int32, include_initial=True
    )
    token_bounds = arrays.sizes_to_bounds(tokenizer.token_bytes[ids])
    # A token containing only part of a multi-byte character still covers that character.
    first_chars = char_offsets[token_bounds[:-1] + 1] - 1
    last_chars = char_offsets[token_bounds[1:]] - 1
    anchors = first_chars + (last_chars - first_chars) * halves_to_skip // 2

    row_ids = arrays.group_indices(spans.bounds)
    text_starts = char_offsets[bounds][row_ids]
    text_lengths = np.diff(char_offsets[bounds])[row_ids]
    starts = np.clip(spans.starts, 0, text_lengths)
    ends = np.clip(spans.ends, starts, text_lengths)
    edges = (np.stack([starts, ends]) + text_starts).astype(np.int32)
    assigned, n_started, n_ended = (
        np.searchsorted(pos, edges) for pos in (anchors, first_chars, last_chars)
    )
    n_overlapping = np.where(starts < ends, n_started[1] - n_ended[0], 0)
    n_contained = np.maximum(n_ended[1] - n_started[0], 0)
    unassigned = np.flatnonzero(~arrays.range_mask(len(ids), *assigned))
    span_counts = arrays.to_struct_array(
        start=starts,
        end=ends,
        n_tokens=assigned[1] - assigned[0],
        n_crossing=n_overlapping - n_contained,
    )
    return arrays.to_struct_array(
        n_tokens=np.diff(id_bounds),
        n_unassigned=np.diff(np.searchsorted(unassigned, id_bounds)),
        parts=arrays.to_list_array(span_counts, spans.bounds),
    )
