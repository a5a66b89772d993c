"""Tokenize text with a Viterbi search vectorized across words of the same length.

In a unigram model the best path is the one with the highest sum of scores. A BPE model defines its
output by merges, but a sequence of pieces equals that output if and only if every adjacent pair is
the BPE encoding of its own characters (Berglund and van der Merwe, 2023). The search therefore
disallows all other transitions, and the only remaining path is the BPE tokenization.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from threadmill.llm.buffers import (
    HASH_MULTIPLIER,
    run_start_mask,
    get_string_buffers,
    list_array,
    list_offsets,
    code_point_start_mask,
    string_array,
)
from threadmill.llm.vocabulary import BYTE, CONTROL, NORMAL, UNKNOWN, Vocabulary

# SentencePiece's penalty for an out-of-vocabulary character, and its decoded text for the unknown piece.
_UNKNOWN_PENALTY = 10.0
_UNKNOWN_TEXT = " \N{DOUBLE QUESTION MARK} "

# Number of high-order hash bits used to index the lookup tables.
_SLOT_BITS = 20
_SLOT_SHIFT = np.uint64(64 - _SLOT_BITS)

# Characters per lattice: enough to amortize NumPy call overhead while using only a few megabytes.
_LATTICE_CHARACTERS = 1 << 17


def _hash_text(text: str) -> int:
    value = 0
    for character in text:
        value = (value + ord(character) + 1) * int(HASH_MULTIPLIER) % 2**64
    return value


class _PieceHashIndex:
    """Sorted index from 64-bit hash to piece id. Assumes there are no hash collisions."""

    def __init__(self, hashes: np.ndarray, ids: np.ndarray, missing_id: int) -> None:
        order = np.argsort(hashes)
        self._keys = np.append(hashes[order], np.uint64(2**64 - 1))
        self._ids = np.append(ids[order], missing_id)
        self._missing = missing_id
        slot_starts = np.arange(1 << _SLOT_BITS, dtype=np.uint64) << _SLOT_SHIFT
        self._first_in_slot = np.searchsorted(self._keys, slot_starts).astype(
            np.min_scalar_type(len(ids))
        )

    def probe(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the hashes that match a piece, and the matching piece ids."""
        positions = self._first_in_slot.take(
            (hashes >> _SLOT_SHIFT).view(np.int64)
        ).astype(np.intp)
        keys = self._keys.take(positions)
        unresolved = np.flatnonzero(keys < hashes)
        positions[unresolved] = np.searchsorted(self._keys, hashes[unresolved])
        keys[unresolved] = self._keys[positions[unresolved]]
        matches = np.flatnonzero(keys == hashes)
        return matches, self._ids.take(positions.take(matches))

    def ids(self, hashes: np.ndarray) -> np.ndarray:
        """Return the piece id for each hash, or ``missing_id`` if there is no match."""
        ids = np.full(len(hashes), self._missing)
        matches, ids[matches] = self.probe(hashes)
        return ids


class _MergeOrder:
    """Determines which pieces of a BPE model can be adjacent.

    Stores each piece's merge sequence: the score of each merge, and the first and last part before it is applied.
    """

    def __init__(
        self, vocabulary: Vocabulary, hashes: np.ndarray, normal_ids: np.ndarray
    ) -> None:
        ids = {vocabulary.texts[piece]: int(piece) for piece in normal_ids}
        shape = len(hashes), max(map(len, ids))
        self._unknown = vocabulary.kinds.index(UNKNOWN)
        self._hashes = hashes
        self._keys = _PieceHashIndex(hashes[normal_ids], normal_ids, len(hashes))
        self._shifts = HASH_MULTIPLIER ** np.array(
            [len(text) for text in vocabulary.texts], np.uint64
        )
        self._scores = np.array([*vocabulary.scores, -np.inf], np.float32)
        self._next_score = np.full(shape, -np.inf, np.float32)
        self._first, self._last = np.zeros((2, *shape), np.min_scalar_type(len(hashes)))
        self._verdicts: np.ndarray | None = None
        self.buildable = np.array(
            [
                piece
                for text, piece in ids.items()
                if self._build(text, ids, vocabulary.scores)
            ]
        )

    def _build(self, text: str, ids: dict[str, int], scores: tuple[float, ...]) -> bool:
        """Record the merge sequence for a piece's characters and return whether it produces that piece."""
        piece, parts = ids[text], list(text)
        if not all(part in ids for part in parts):
            raise ValueError(f"the piece {text!r} has a character that is no piece")
        for step in range(len(text)):
            self._first[piece, step], self._last[piece, step] = (
                ids[parts[0]],
                ids[parts[-1]],
            )
            pairs = enumerate(map(str.__add__, parts, parts[1:]))
            merges = [
                (-scores[ids[pair]], index, pair)
                for index, pair in pairs
                if pair in ids
            ]
            if not merges:
                break
            cost, index, pair = min(merges)
            self._next_score[piece, step], parts[index : index + 2] = -cost, [pair]
        return len(parts) == 1

    def allows(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair of pieces is the BPE encoding of its own characters. Uses a fixed-size cache."""
        if self._verdicts is None:
            self._verdicts = np.full(1 << _SLOT_BITS, -1, np.int64)
        pair_keys = left * len(self._hashes) + right
        slots = ((pair_keys.view(np.uint64) * HASH_MULTIPLIER) >> _SLOT_SHIFT).view(
            np.int64
        )
        entries = self._verdicts.take(slots)
        cache_misses = np.flatnonzero(entries >> 1 != pair_keys)
        if len(cache_misses):
            unique_keys, inverse = np.unique(
                pair_keys[cache_misses], return_inverse=True
            )
            new_entries = unique_keys << 1 | self._replay(
                *np.divmod(unique_keys, len(self._hashes))
            )
            entries[cache_misses] = self._verdicts[slots[cache_misses]] = new_entries[
                inverse
            ]
        return (entries & 1).astype(bool)

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges by score, leftmost on ties. Reject pairs where a cross-boundary merge wins."""
        allowed = np.ones(len(left), bool)
        pending = np.flatnonzero((left != self._unknown) & (right != self._unknown))
        left_step, right_step = np.zeros((2, len(left)), np.intp)
        while len(pending):
            left_index = (left[pending], left_step[pending])
            right_index = (right[pending], right_step[pending])
            tail = self._last[left_index]
            head = self._first[right_index]
            cross_score = self._scores[
                self._keys.ids(
                    self._hashes[tail] * self._shifts[head] + self._hashes[head]
                )
            ]
            left_score = self._next_score[left_index]
            right_score = self._next_score[right_index]
            crosses_boundary = (cross_score > left_score) & (cross_score >= right_score)
            allowed[pending[crosses_boundary]] = False
            left_step[pending] += left_score >= right_score
            right_step[pending] += left_score < right_score
            pending = pending[
                ~crosses_boundary & (np.maximum(left_score, right_score) > -np.inf)
            ]
        return allowed


class PieceCodec:
    """Losslessly encodes Arrow string arrays to piece ids and decodes them back."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        kinds = np.array(vocabulary.kinds)
        normal_ids = np.flatnonzero(kinds == NORMAL)
        hashes = np.array([_hash_text(text) for text in vocabulary.texts], np.uint64)
        self.size = len(kinds)
        self._adds_leading_space = vocabulary.adds_leading_space
        self._unknown = vocabulary.kinds.index(UNKNOWN)
        self._merges = (
            _MergeOrder(vocabulary, hashes, normal_ids)
            if vocabulary.by_merges
            else None
        )
        usable = self._merges.buildable if self._merges else normal_ids
        self._keys = _PieceHashIndex(hashes[usable], usable, self._unknown)
        self._lengths = np.where(
            kinds == NORMAL, [len(text) for text in vocabulary.texts], 1
        )
        self._longest = int(self._lengths.max())
        self._scores = np.array(vocabulary.scores)
        self._scores[self._unknown] = self._scores[normal_ids].min() - _UNKNOWN_PENALTY

        surfaces = [
            _decode_piece(text, kind)
            for text, kind in zip(vocabulary.texts, vocabulary.kinds)
        ]
        self._surfaces = pa.array(surfaces, pa.binary())
        self._byte_ids = np.array(
            sorted(np.flatnonzero(kinds == BYTE), key=surfaces.__getitem__), np.int32
        )
        self._separable = code_point_start_mask(np.arange(1 << 16))
        self._separable[
            [
                a << 8 | b
                for piece in usable
                for a, b in zip(surfaces[piece], surfaces[piece][1:])
            ]
        ] = False

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode non-null texts as lists of piece ids.

        Texts are split into words at character boundaries whose byte pair occurs in no piece, such as a letter
        followed by a space. No piece can span such a boundary, so each distinct word is encoded only once.
        """
        data, offsets = get_string_buffers(texts)
        if self._adds_leading_space:
            text_starts = offsets[:-1][np.diff(offsets) > 0]
            data = np.insert(data, text_starts, ord(" "))
            offsets = offsets + np.searchsorted(text_starts, offsets)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._separable[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = string_array(data, word_offsets).dictionary_encode()
        ids = self._encode_words(words.dictionary).take(words.indices)
        return list_array(
            ids.flatten(),
            ids.offsets.to_numpy()[np.searchsorted(word_offsets, offsets)],
        )

    def decode(self, ids: pa.Array) -> pa.BinaryArray:
        """Decode lists of piece ids to bytes. Null and out-of-range ids decode as the unknown piece."""
        pieces = ids.flatten().fill_null(self._unknown).to_numpy()
        pieces = np.where((pieces >= 0) & (pieces < self.size), pieces, self._unknown)
        data, piece_offsets = get_string_buffers(self._surfaces.take(pieces))
        offsets = piece_offsets[list_offsets(ids)]
        if self._adds_leading_space:
            text_starts = offsets[:-1][np.diff(offsets) > 0]
            leading_spaces = text_starts[data[text_starts] == ord(" ")]
            data = np.delete(data, leading_spaces)
            offsets = offsets - np.searchsorted(leading_spaces, offsets)
        return string_array(data, offsets, pa.binary())

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        data, offsets = get_string_buffers(words)
        code_points = np.frombuffer(
            data.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        char_starts = np.flatnonzero(code_point_start_mask(data))
        word_bounds = np.searchsorted(char_starts, offsets)
        lengths = np.diff(word_bounds)
        length_order = np.argsort(lengths)

        piece_by_end = np.empty(len(code_points), np.int32)
        for bucket in np.split(
            length_order, np.flatnonzero(run_start_mask(lengths[length_order]))
        )[1:]:
            length = lengths[bucket[0]]
            for batch in np.array_split(
                bucket,
                min(len(bucket), 1 + len(bucket) * length // _LATTICE_CHARACTERS),
            ):
                char_indices = np.arange(length)[:, None] + word_bounds[batch]
                piece_by_end[char_indices] = self._trace_back(
                    self._search(code_points[char_indices])
                )

        # Allocate one slot per byte to leave room for byte fallback on out-of-vocabulary characters.
        ids = np.full(len(data), -1, np.int32)
        ids[char_starts] = piece_by_end
        needs_fallback = np.repeat(
            piece_by_end == self._unknown, np.diff(char_starts, append=len(data))
        )
        ids[needs_fallback] = self._byte_ids[data[needs_fallback]]
        piece_positions = np.flatnonzero(ids >= 0)
        return list_array(
            ids[piece_positions], np.searchsorted(piece_positions, offsets)
        )

    def _search(self, code_points: np.ndarray) -> np.ndarray:
        """Return backpointers (the last piece of the best path to each position), given one word per column."""
        length, num_words = code_points.shape
        hashes = np.zeros((length, num_words), np.uint64)
        best_scores = np.full((length + 1, num_words), -np.inf)
        best_scores[0] = 0
        backpointers = np.full((length + 1, num_words), self._unknown)
        for end in range(1, length + 1):
            window = slice(max(0, end - self._longest), end)
            hashes[window] += code_points[end - 1] + np.uint64(1)
            hashes[window] *= HASH_MULTIPLIER
            cells, pieces = self._keys.probe(hashes[window].ravel())

            last_row_offset = (end - 1 - window.start) * num_words
            is_unknown = np.ones(num_words, bool)
            is_unknown[
                cells[np.searchsorted(cells, last_row_offset) :] - last_row_offset
            ] = False
            best_scores[end, is_unknown] = (
                best_scores[end - 1, is_unknown] + self._scores[self._unknown]
            )

            if self._merges:
                allowed = np.flatnonzero(
                    self._merges.allows(backpointers[window].take(cells), pieces)
                )
                cells = cells.take(allowed)
                pieces = pieces.take(allowed)
            word_indices = cells % num_words
            path_scores = best_scores[window].take(cells) + self._scores.take(pieces)
            np.maximum.at(best_scores[end], word_indices, path_scores)
            # Assign from shortest to longest so that the longest piece wins ties.
            best_indices = np.flatnonzero(
                path_scores == best_scores[end].take(word_indices)
            )[::-1]
            np.put(
                backpointers[end],
                word_indices.take(best_indices),
                pieces.take(best_indices),
            )
        return backpointers[1:]

    def _trace_back(self, backpointers: np.ndarray) -> np.ndarray:
        """Return each word's best path, with each piece's id at its last character and -1 elsewhere."""
        length, num_words = backpointers.shape
        path = np.full(backpointers.shape, -1, np.int32)
        cells = (length - 1) * num_words + np.arange(num_words)
        while len(cells):
            pieces = backpointers.take(cells)
            np.put(path, cells, pieces)
            cells = cells - self._lengths.take(pieces) * num_words
            cells = cells[cells >= 0]
        return path


def _decode_piece(text: str, kind: int) -> bytes:
    """Return the bytes a piece decodes to. Byte pieces have the form ``<0x0A>``."""
    if kind == BYTE:
        return bytes([int(text[1:-1], 16)])
    return {UNKNOWN: _UNKNOWN_TEXT, CONTROL: ""}.get(kind, text).encode()
