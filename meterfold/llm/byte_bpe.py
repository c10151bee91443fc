"""Exact byte-level BPE tokenization of full texts that only encodes their distinct words."""

import json
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from meterfold.llm import arrays

# Slices of this many bytes are large enough to amortize the word cache lookup.
SLICE_BYTES = 1 << 22
_REMEMBERED_BYTES = 1 << 24
_MAX_PLAIN_WORD_LENGTH = 1024
# UTF-8 lead bytes of whitespace: ASCII control characters and space, then non-ASCII whitespace.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)
# The byte-level pre-tokenization regex, and the bytes that map to themselves in the vocabulary.
# All other bytes map, in order, to the characters starting at U+0100.
_SPLIT_PATTERN = (
    r"(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)
_PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


class ByteLevelBpe:
    """A byte-level BPE encoder for a ``tokenizers`` file, whose content is serialized with tasks.

    Byte-level BPE never merges a word's leading space with the preceding text, so texts are split
    there and each task keeps a bounded cache of token ids per word. The output matches
    ``Tokenizer.encode(text, add_special_tokens=False)``.
    """

    def __init__(self, path: str | Path) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        definition = json.loads(self._definition)
        if not _is_plain_byte_level(definition):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        sizes = {
            token_id: len(token)
            for token, token_id in definition["model"]["vocab"].items()
        }
        for token in definition["added_tokens"]:
            sizes[token["id"]] = len(token["content"].encode())
        self.token_bytes = np.zeros(max(sizes) + 1, np.int32)
        self.token_bytes[list(sizes)] = list(sizes.values())
        self._forget()

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of each text's ids."""
        is_boundary = _word_start_mask(data, offsets)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = arrays.from_utf8(data, word_offsets).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        id_offsets = ids.offsets.to_numpy()[np.searchsorted(word_offsets, offsets)]
        return ids.values.to_numpy(), id_offsets.astype(np.int64)

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes > _REMEMBERED_BYTES:
            self._forget()
        input_indices = (
            pc.index_in(self._words, value_set=words).fill_null(len(words)).to_numpy()
        )
        cache_indices = np.full(len(words) + 1, -1)
        cache_indices[input_indices] = np.arange(len(self._words))
        cache_misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        new_words = words.take(cache_misses)
        self._ids = pa.concat_arrays([self._ids, self._encode_words(new_words)])
        self._words = pa.concat_arrays([self._words, new_words])
        return self._ids.take(cache_indices[:-1])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words, batching those with a leading space into a single tiktoken call.

        tiktoken is five times faster with the same vocabulary. The first word of each text and
        words over the length limit are encoded individually.
        """
        data, offsets = arrays.to_utf8(words)
        sizes = np.diff(offsets)
        is_batchable = _word_start_mask(data, offsets)[offsets[:-1]] & (
            sizes <= _MAX_PLAIN_WORD_LENGTH
        )
        batch_text = data[np.repeat(is_batchable, sizes)].tobytes().decode()
        unbatched_words = words.filter(~is_batchable).to_pylist()
        unbatched_ids = [
            token_id
            for word in unbatched_words
            for token_id in self._encode_alone(word)
        ]
        ids = np.concatenate(
            [
                self._ranks.encode_to_numpy(batch_text, allowed_special="all"),
                np.array(unbatched_ids, np.uint32),
            ]
        ).view(np.int32)
        order = np.argsort(~is_batchable, kind="stable")
        token_offsets = arrays.sizes_to_bounds(self.token_bytes[ids])
        ids_by_word = arrays.to_list_array(
            ids, np.searchsorted(token_offsets, arrays.sizes_to_bounds(sizes[order]))
        )
        return ids_by_word.take(np.argsort(order, kind="stable"))

    def _encode_alone(self, word: bytes) -> list[int]:
        """Encode a single word.

        The ``tokenizers`` fallback loads a second copy of the vocabulary, so it is only used for
        words long enough to exceed the limits of tiktoken's regex engine.
        """
        if len(word) <= _MAX_PLAIN_WORD_LENGTH:
            return self._ranks.encode(word.decode(), allowed_special="all")
        return self._tokenizer.encode(word.decode(), add_special_tokens=False).ids

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    @cached_property
    def _ranks(self) -> tiktoken.Encoding:
        definition = json.loads(self._definition)
        added_tokens = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        unicode_to_byte = dict(
            enumerate(sorted(set(range(256)) - _PRINTABLE_BYTES), start=0x100)
        )
        ranks = {
            token.translate(unicode_to_byte).encode("latin-1"): token_id
            for token, token_id in definition["model"]["vocab"].items()
            if token not in added_tokens
        }
        return tiktoken.Encoding(
            "words",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=added_tokens,
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Each task has one core, so a thread pool would only add contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _word_start_mask(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces followed by non-whitespace in the same text.

    The mask has one extra entry for the end offset.
    """
    is_word_start = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == 0x20)
    is_word_start[spaces] = ~_IS_WHITESPACE_LEAD_BYTE[data[spaces + 1]]
    is_word_start[offsets - 1] = False
    return is_word_start


def _is_plain_byte_level(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model["type"] == "BPE"
        and not model["dropout"]
        and _are_merges_sorted_by_id(model)
        and not any(
            token["lstrip"] or token["rstrip"] or " " in token["content"]
            for token in definition["added_tokens"]
        )
    )


def _are_merges_sorted_by_id(model: dict) -> bool:
    ids = [model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]]
    return ids == sorted(ids)
