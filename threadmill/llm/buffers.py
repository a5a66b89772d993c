"""Strings and lists as flat NumPy arrays with offsets, for the code that runs inside tasks."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Kernels need working arrays of some tens of bytes per input byte, so they take this much text at a time.
CHUNK_BYTES = 4 << 20

# Work that is done once per distinct word needs less memory, and gets cheaper the more text it covers.
WORD_CHUNK_BYTES = 5 * CHUNK_BYTES

# 2**64 divided by the golden ratio: an odd multiplier that carries every input bit into the top bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive segments of these lengths start, and then where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """For every element, the number of the segment that it lies in."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The concatenation of ``range(start, start + length)`` for all pairs."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Marks the first element, and each one that differs from its predecessor in any of the keys."""
    marks = np.ones(len(keys[0]), bool)
    marks[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return marks


def iter_chunk_slices(offsets: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Runs of whole segments that cover at most ``limit`` elements. A larger segment is a run by itself."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binary values that are not null, uncopied, and the offsets of the values in them."""
    wide = strings.cast(pa.large_binary())
    _, offsets, data = wide.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        wide.offset : wide.offset + len(wide) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def string_array(
    data: np.ndarray, offsets: np.ndarray, kind: pa.DataType = pa.string()
) -> pa.Array:
    """An Arrow array of strings or binary values on top of existing bytes."""
    return pa.Array.from_buffers(
        kind,
        len(offsets) - 1,
        [None, _to_int32_offsets(offsets).buffers()[1], pa.py_buffer(data)],
    )


def list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """An Arrow array of lists on top of existing values."""
    return pa.ListArray.from_arrays(_to_int32_offsets(offsets), values)


def struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """An Arrow array of structs with the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _to_int32_offsets(offsets: np.ndarray) -> pa.Array:
    """Offsets in Arrow's 32 bits. Unlike a NumPy cast, this raises if they do not fit."""
    return pa.array(offsets, pa.int32())


def list_offsets(lists: pa.Array) -> np.ndarray:
    """The offsets of lists in ``lists.flatten()``. A null list is empty."""
    return lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())


def split_text_batches(
    batches: Iterator[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows, in batches whose ``text`` column has at most ``limit`` bytes or a single row."""
    for batch in batches:
        for rows in iter_chunk_slices(get_string_buffers(batch["text"])[1], limit):
            yield batch[rows]


def apply_in_chunks(
    kernel: Callable[..., pa.Array],
    first: pa.Array,
    *others: pa.Array,
    limit: int = CHUNK_BYTES,
) -> pa.Array:
    """Apply a kernel to columns, taking rows until ``first``, of strings or lists, has ``limit`` bytes or elements."""
    offsets = (
        list_offsets(first)
        if pa.types.is_nested(first.type)
        else get_string_buffers(first)[1]
    )
    runs = list(iter_chunk_slices(offsets, limit)) or [slice(0)]
    return pa.concat_arrays(
        [kernel(*(column[rows] for column in (first, *others))) for rows in runs]
    )


def code_point_start_mask(data: np.ndarray) -> np.ndarray:
    """Marks the first byte of every code point of UTF-8 text."""
    return (data & 0xC0) != 0x80


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of texts start and end. A word is a run of anything but ASCII white space."""
    in_word = _is_word_byte(data)
    joined = np.zeros(len(data) + 1, bool)
    joined[1:-1] = in_word[1:] & in_word[:-1]
    joined[offsets] = False
    return (
        np.flatnonzero(in_word & ~joined[:-1]),
        np.flatnonzero(in_word & ~joined[1:]) + 1,
    )


def _is_word_byte(data: np.ndarray) -> np.ndarray:
    return (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))


class Words(NamedTuple):
    """The words of several texts, in order."""

    distinct: pa.Array
    codes: np.ndarray  # each word's place in ``distinct``
    offsets: np.ndarray  # where the words of each text start


def split_words(texts: pa.Array) -> Words:
    """Find the words of texts, and number them so that further work is done once per distinct word."""
    lists = [
        _word_lists(texts[rows])
        for rows in list(
            iter_chunk_slices(get_string_buffers(texts)[1], CHUNK_BYTES // 8)
        )
        or [slice(0)]
    ]
    words = (
        pa.chunked_array([part.values for part in lists])
        .dictionary_encode()
        .combine_chunks()
    )
    counts = np.concatenate([part.value_lengths() for part in lists])
    return Words(words.dictionary, words.indices.to_numpy(), lengths_to_offsets(counts))


def _word_lists(texts: pa.Array) -> pa.ListArray:
    data, offsets = get_string_buffers(texts)
    starts, ends = word_bounds(data, offsets)
    return list_array(
        string_array(data[_is_word_byte(data)], lengths_to_offsets(ends - starts)),
        np.searchsorted(starts, offsets),
    )


def hash_int64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of 64-bit integers."""
    values = (values.astype(np.uint64) + np.uint64(1)) * HASH_MULTIPLIER
    values ^= values >> np.uint64(32)
    values *= HASH_MULTIPLIER
    return values ^ (values >> np.uint64(29))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A hash of every string that is the same in all processes. It has 32 bits, spread over 64."""
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return hash_int64(np.fromiter(map(zlib.crc32, values), np.uint64, len(values)))
