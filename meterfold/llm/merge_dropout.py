"""SentencePiece BPE encoding with seeded merge dropout, and decoding.

Encoding keeps an *agenda* of the neighbouring symbols that could be merged, and takes the merge
with the best score first, the leftmost on a tie. With dropout, a merge that comes up is skipped if
a hash of the seed, the row's key, its position and its piece falls below the dropout rate
(Provilkov et al., "BPE-Dropout", 2020). One text thus gets many segmentations, each decodes to the
text, and none depends on partitioning or on a task being run again.

No merge crosses two characters that stand together in no piece. Texts are cut there into *runs*,
whose agendas are independent and are worked off side by side in NumPy.
"""

import heapq
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from meterfold.llm import arrays
from meterfold.llm.documents import readable
from meterfold.llm.tasks import apply_in_slices

# How SentencePiece writes a space in a piece, and an unknown piece in a text.
_SPACE_MARK, _UNKNOWN_SURFACE = "▁", " ⁇ "
# The least code points that take two, three and four bytes in UTF-8.
_UTF8_LENGTH_THRESHOLDS = [0x80, 0x800, 0x10000]
# Runs are padded to the next of these lengths. Longer ones are rare and get a heap each.
_RUN_WIDTHS = [1, 3, 4, 6, 8, 11, 16, 32, 64]
_NO_PIECE, _MERGED = -1, -2
_SLICE_BYTES = 1 << 19


class PieceModel:
    """A SentencePiece BPE model with byte fallback that leaves text unnormalized.

    Only such a model can give every text back. Its tables travel with the tasks.
    """

    def __init__(self, path: str | Path) -> None:
        model = SentencePieceProcessor(model_file=str(path))
        numbers = range(model.get_piece_size())
        self._byte_ids = np.array(
            [number for number in numbers if model.is_byte(number)], np.int32
        )
        probe = " ﬁ  Ａ\n"
        unchanged = f" {probe}".replace(" ", _SPACE_MARK)
        if len(self._byte_ids) != 256 or model.normalize(probe) != unchanged:
            raise ValueError(
                f"{path} loses text: it normalizes it or lacks byte fallback"
            )
        self._unknown_id = model.unk_id()
        surfaces = [_piece_to_bytes(model, number) for number in numbers]
        self._surfaces = pa.array(surfaces, pa.large_binary())
        special = (model.is_byte, model.is_control, model.is_unknown, model.is_unused)
        pieces = {
            model.id_to_piece(number).replace(_SPACE_MARK, " "): number
            for number in numbers
            if not any(test(number) for test in special)
        }
        characters = {
            ord(piece): number for piece, number in pieces.items() if len(piece) == 1
        }
        self._character_ids = np.full(max(characters) + 2, _NO_PIECE)
        self._character_ids[list(characters)] = list(characters.values())
        # The last entry of the next two tables answers for an unknown pair and for no piece.
        pairs = _build_merge_table(pieces)
        self._pairs = pd.Index([left << 32 | right for left, right in pairs])
        self._merges = np.array([*pairs.values(), _NO_PIECE])
        costs = [*(-model.get_score(number) for number in numbers), np.inf]
        self._ranks = np.unique(costs, return_inverse=True)[1].astype(np.int32)

    def encode(
        self, text: Column | str, key: Column | str, dropout: float = 0.0, seed: int = 0
    ) -> Column:
        """The piece ids of a text. Without dropout they are those of the SentencePiece library.

        The one exception is a literal ``▁``, which is spelled in bytes so that it does not come
        back as a space. Null and empty texts have no ids, and long ones are encoded whole. Rows
        with the same text and ``key``, which may be null, get the same ids; use a new ``seed`` for
        each epoch of training. No other column matters, and a table without rows needs nothing.
        """
        if not 0 <= dropout <= 1:
            raise ValueError("dropout must be from 0 to 1")
        return apply_in_slices(
            lambda texts, keys: self._encode(texts, keys.to_numpy(), dropout),
            "array<int>",
            readable(text),
            F.xxhash64(F.lit(seed), key),
            size=_SLICE_BYTES,
        )

    def decode(self, ids: Column | str) -> Column:
        """The text of piece ids.

        A null or empty array is the empty text. Control pieces are silent, null and unknown ids
        read `` ⁇ ``, and bytes that are not UTF-8 become the replacement character.
        """
        return apply_in_slices(self._decode, "string", ids)

    def _decode(self, ids: pa.Array) -> pa.Array:
        numbers = ids.flatten().fill_null(self._unknown_id).to_numpy()
        known = (numbers >= 0) & (numbers < len(self._surfaces))
        data, bounds = arrays.to_utf8(
            self._surfaces.take(np.where(known, numbers, self._unknown_id))
        )
        id_bounds = arrays.sizes_to_bounds(ids.value_lengths().fill_null(0).to_numpy())
        contents = arrays.from_utf8(data, bounds[id_bounds]).to_pylist()
        texts = [
            content.removeprefix(b" ").decode(errors="replace") for content in contents
        ]
        return pa.array(texts, pa.string())

    def _encode(self, texts: pa.Array, keys: np.ndarray, dropout: float) -> pa.Array:
        spaced = [text and f" {text}" for text in texts.to_pylist()]
        points = np.frombuffer("".join(spaced).encode("utf-32-le"), "<u4")
        sizes = np.array(list(map(len, spaced)))
        bounds = arrays.sizes_to_bounds(sizes)
        ids = self._character_ids.take(points, mode="clip")
        dice = arrays.expand_ranges(keys, sizes)

        opens = np.ones(len(ids) + 1, bool)
        opens[1:-1] = self._pairs.get_indexer(ids[:-1] << 32 | ids[1:]) < 0
        opens[bounds] = True
        cuts = np.flatnonzero(opens)
        starts, lengths = cuts[:-1], np.diff(cuts)
        for narrower, width in zip(_RUN_WIDTHS, _RUN_WIDTHS[1:]):
            chosen = np.flatnonzero((narrower < lengths) & (lengths <= width))
            if len(chosen):
                steps = np.arange(width + 1)[:, None]
                places = starts[chosen] + steps
                inside = steps < lengths[chosen]
                grid = np.where(inside, ids.take(places, mode="clip"), _NO_PIECE)
                self._merge_side_by_side(grid, dice.take(places, mode="clip"), dropout)
                ids[places[inside]] = grid[inside]
        for run in np.flatnonzero(lengths > _RUN_WIDTHS[-1]):
            span = slice(cuts[run], cuts[run + 1])
            ids[span] = self._merge_alone(ids[span].tolist(), dice[span], dropout)
        return self._with_byte_fallback(ids, points, bounds)

    def _merge_alone(
        self, ids: list[int], dice: np.ndarray, dropout: float
    ) -> list[int]:
        """Work off the agenda of one run. A symbol that was merged into its left is ``_MERGED``."""
        size, agenda = len(ids), []
        after = list(range(1, size + 1))
        before = list(range(-1, size))

        def propose(left: int) -> None:
            if left >= 0 and after[left] < size:
                pair = ids[left] << 32 | ids[after[left]]
                if (
                    pair in self._pairs
                    and (piece := self._merges[self._pairs.get_loc(pair)]) >= 0
                ):
                    heapq.heappush(
                        agenda, (int(self._ranks[piece]), left, pair, int(piece))
                    )

        for left in range(size):
            propose(left)
        while agenda:
            _, left, pair, piece = heapq.heappop(agenda)
            right = after[left]
            is_current = right < size and pair == ids[left] << 32 | ids[right]
            if (
                is_current
                and _dropout_keep_mask(dice[left : left + 1], piece, dropout)[0]
            ):
                ids[left], ids[right] = piece, _MERGED
                after[left], before[after[right]] = after[right], left
                propose(before[left])
                propose(left)
        return ids

    def _merge_side_by_side(
        self, grid: np.ndarray, dice: np.ndarray, dropout: float
    ) -> None:
        """Do in place what ``_merge_alone`` does, for runs in columns that end in padding."""
        height, runs = grid.shape
        ids = grid.ravel()
        dice = dice.ravel()
        cells = np.arange(grid.size)
        after, before = cells + runs, cells - runs
        # An entry of the agenda holds the rank of a merge in its high half and its cell in the low.
        nothing = int(self._ranks[_NO_PIECE]) << 32
        agenda = np.full(grid.size, nothing)
        offers = np.empty(grid.size, np.int64)

        def propose(left: np.ndarray | slice, right: np.ndarray | slice) -> None:
            pieces = self._merges[self._pairs.get_indexer(ids[left] << 32 | ids[right])]
            offers[left] = pieces
            agenda[left] = self._ranks[pieces].astype(np.int64) << 32 | cells[left]

        propose(slice(None, -runs), slice(runs, None))
        while len(
            best := (best := agenda.reshape(height, runs).min(axis=0))[best < nothing]
        ):
            left = best & 0xFFFFFFFF
            agenda[left] = nothing
            left = left[_dropout_keep_mask(dice[left], offers[left], dropout)]
            right = after[left]
            beyond, earlier = after[right], before[left]
            ids[left], ids[right], agenda[right] = offers[left], _MERGED, nothing
            after[left], before[beyond] = beyond, left
            propose(left, beyond)
            # Before a run's first symbol lies a negative cell, which wraps round to its padding.
            propose(earlier, left)

    def _with_byte_fallback(
        self, ids: np.ndarray, points: np.ndarray, bounds: np.ndarray
    ) -> pa.Array:
        left_over = np.flatnonzero(ids != _MERGED)
        ids = ids[left_over].astype(np.int32)
        unknown = np.flatnonzero(ids == _NO_PIECE)
        spelled = points[left_over[unknown]]
        more_bytes = np.searchsorted(_UTF8_LENGTH_THRESHOLDS, spelled, side="right")
        ids = np.insert(ids, np.repeat(unknown, more_bytes), _NO_PIECE)
        data = np.frombuffer(spelled.tobytes().decode("utf-32-le").encode(), np.uint8)
        ids[ids == _NO_PIECE] = self._byte_ids[data]
        bounds = np.searchsorted(left_over, bounds)
        inserted = arrays.sizes_to_bounds(more_bytes)[np.searchsorted(unknown, bounds)]
        return arrays.to_list_array(ids, bounds + inserted)


def _dropout_keep_mask(
    dice: np.ndarray, pieces: np.ndarray | int, dropout: float
) -> np.ndarray:
    """Whether each merge escapes dropout; ``dice`` holds the row's key plus the position."""
    return arrays.mix64(dice ^ (pieces << 32)) >> 32 >= round(dropout * 2**32)


def _piece_to_bytes(model: SentencePieceProcessor, number: int) -> bytes:
    piece = model.id_to_piece(number)
    if model.is_byte(number):
        return bytes([int(piece[1:-1], 16)])
    if model.is_unknown(number):
        return _UNKNOWN_SURFACE.encode()
    return b"" if model.is_control(number) else piece.replace(_SPACE_MARK, " ").encode()


def _build_merge_table(pieces: dict[str, int]) -> dict[tuple[int, int], int]:
    """What each pair of pieces merges into; characters that only meet inside a piece give none."""
    pairs = {}
    for piece, number in pieces.items():
        for cut in range(1, len(piece)):
            pairs.setdefault((pieces[piece[cut - 1]], pieces[piece[cut]]), _NO_PIECE)
            if piece[:cut] in pieces and piece[cut:] in pieces:
                pairs[pieces[piece[:cut]], pieces[piece[cut:]]] = number
    return pairs
