"""Read the vocabulary from a SentencePiece model file."""

from __future__ import annotations

import os
import struct
from collections import defaultdict
from dataclasses import dataclass
from pathlib import Path

DEFAULT_MODEL = "piece_bpe_32k.model"

# Enum values for piece types and model types in the SentencePiece file format.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
_UNIGRAM, _BPE = 1, 2

# The protobuf fields this module reads, keyed by field number.
_MODEL_FIELDS = {1: "pieces", 2: "trainer", 3: "normalizer"}
_PIECE_FIELDS = {1: "text", 2: "score", 3: "kind"}
_TRAINER_FIELDS = {3: "model_type", 24: "space_as_suffix"}
_NORMALIZER_FIELDS = {
    2: "character_map",
    3: "adds_leading_space",
    4: "removes_extra_spaces",
}

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"


@dataclass(frozen=True)
class Vocabulary:
    """Pieces ordered by id, with the SentencePiece space marker replaced by a plain space.

    Scores are log probabilities in a unigram model, or merge priorities if ``by_merges`` is set.
    """

    texts: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: tuple[int, ...]
    by_merges: bool
    adds_leading_space: bool = True


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a ``.model`` file, defaulting to :data:`DEFAULT_MODEL` in the ``TOKENIZER_DIR`` directory.

    Only lossless unigram and BPE models are supported: they must use byte fallback and must not
    normalize text. Other models, and those with user-defined pieces, raise ``ValueError``.
    """
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    model = _read_message(file.read_bytes(), _MODEL_FIELDS)
    trainer = _read_settings(b"".join(model["trainer"]), _TRAINER_FIELDS)
    normalizer = _read_settings(b"".join(model["normalizer"]), _NORMALIZER_FIELDS)
    pieces = [_read_settings(piece, _PIECE_FIELDS) for piece in model["pieces"]]
    kinds = tuple(piece.get("kind", NORMAL) for piece in pieces)
    model_type = trainer.get("model_type", _UNIGRAM)

    if (
        normalizer.get("character_map")
        or normalizer.get("removes_extra_spaces", True)
        or kinds.count(BYTE) != 256
    ):
        raise ValueError(f"{file} loses text: it normalises, or has no byte fallback")
    if (
        model_type not in (_UNIGRAM, _BPE)
        or trainer.get("space_as_suffix")
        or {USER_DEFINED, UNUSED} & set(kinds)
    ):
        raise ValueError(f"{file} is not a plain unigram or BPE model")
    return Vocabulary(
        texts=tuple(
            piece["text"].decode().replace(_SPACE_MARK, " ") for piece in pieces
        ),
        scores=tuple(
            struct.unpack("<f", piece.get("score", bytes(4)))[0] for piece in pieces
        ),
        kinds=kinds,
        by_merges=model_type == _BPE,
        adds_leading_space=bool(normalizer.get("adds_leading_space", True)),
    )


def _read_settings(message: bytes, field_names: dict[int, str]) -> dict:
    return {
        name: values[-1] for name, values in _read_message(message, field_names).items()
    }


def _read_message(message: bytes, field_names: dict[int, str]) -> dict[str, list]:
    """Parse all values of the given protobuf fields: integers for varints, bytes for other wire types."""
    fields, position = defaultdict(list), 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, position = _read_varint(message, position)
        else:
            size, position = (
                _read_varint(message, position)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], position)
            )
            value = message[position : position + size]
            position = position + size
        if field_number in field_names:
            fields[field_names[field_number]].append(value)
    return fields


def _read_varint(message: bytes, position: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        byte = message[position]
        value = value | (byte & 0x7F) << shift
        shift = shift + 7
        position = position + 1
        if byte < 0x80:
            return value, position
