"""Format conversation turns as training texts with a loss mask.

Rendering is vectorized per batch: offsets are computed from the segment lengths, then delimiters and
contents are scattered into a single preallocated Arrow buffer.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    floor,
    lit,
    make_valid_utf8,
    octet_length,
    sort_array,
    struct,
)

from threadmill.llm.buffers import (
    iter_chunk_slices,
    get_string_buffers,
    list_array,
    list_offsets,
    lengths_to_offsets,
    code_point_start_mask,
    string_array,
    struct_array,
    split_text_batches,
)
from threadmill.llm.columns import valid_utf8_text

_ESCAPE = "\\"
_LAST_BLOCK = 2**63 - 1
_DIGESTS_PER_BATCH = 10_000

_FORMATTED_SCHEMA = "conv_id long, part struct<block: long, piece: long>, text string, loss_spans array<struct<start: long, end: long>>"
_DIGESTS_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as ``opening + role + separator + text + closing``.

    Control strings in a role or text are escaped by inserting a backslash after their first character,
    and existing backslashes are doubled. This prevents a text from ending its turn or injecting another.
    """

    opening: str = "<|"
    separator: str = "|>\n"
    closing: str = "</s>\n"
    controls: tuple[str, ...] = ("<|", "|>", "<s>", "</s>", "[INST]", "[/INST]")

    def __post_init__(self) -> None:
        if any(len(control) < 2 or _ESCAPE in control for control in self.controls):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )
        for delimiter in self.marks:
            if not any(control in delimiter for control in self.controls):
                raise ValueError(
                    f"texts could forge {delimiter!r}, since it holds no control string"
                )
            if any(
                delimiter.startswith(delimiter[offset:])
                for offset in range(1, len(delimiter))
            ):
                raise ValueError(
                    f"texts could shift {delimiter!r}, since it ends as it begins"
                )

    @property
    def marks(self) -> tuple[str, str, str]:
        """The delimiters added to each turn, in order."""
        return self.opening, self.separator, self.closing

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse a formatted conversation back into its original ``(role, text)`` pairs."""
        turn_pattern = f"{re.escape(self.opening)}(.*?){re.escape(self.separator)}(.*?){re.escape(self.closing)}"
        return [
            (unescape(role), unescape(text))
            for role, text in re.findall(turn_pattern, formatted, re.DOTALL)
        ]


def unescape(escaped: str) -> str:
    """Remove the backslash escapes that formatting added to a role or text."""
    return re.sub(r"\\(.)", r"\1", escaped, flags=re.DOTALL)


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Sequence[str] = ("assistant",),
    part_turns: int = 1024,
    part_bytes: int = 1 << 20,
) -> DataFrame:
    """Format ``(conv_id, turn, role, text)`` rows into ``(conv_id, part, text, loss_spans)`` rows.

    ``loss_spans`` are the end-exclusive code point ranges of the texts of the ``loss_roles``. A conversation
    is normally one row. It is split into more rows, ordered by ``part``, at every multiple of
    ``part_turns`` and after ``part_bytes``, so very long conversations are distributed across tasks.

    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role and
    then text, and duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one
    conversation. Other columns are ignored, and empty input produces empty output.
    """
    normalized_df = turns_df.select(
        col("conv_id").cast("long").alias("conv_id"),
        coalesce(floor(col("turn") / part_turns), lit(_LAST_BLOCK)).alias("block"),
        "turn",
        make_valid_utf8(coalesce("role", lit(""))).alias("role"),
        valid_utf8_text().alias("text"),
    )
    turn_bytes = (
        octet_length("role") + octet_length("text") + len("".join(template.marks))
    )
    window_spec = Window.partitionBy("conv_id", "block").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    with_offsets_df = normalized_df.withColumn(
        "before",
        F.sum(turn_bytes).over(window_spec.rowsBetween(Window.unboundedPreceding, 0))
        - turn_bytes,
    )
    parts_df = with_offsets_df.groupBy(
        "conv_id", "block", floor(col("before") / part_bytes).alias("piece")
    ).agg(
        sort_array(collect_list(struct("before", "role", "text"))).alias("turns"),
        F.sum(turn_bytes).alias("size"),
    )

    def render_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_chunk_slices(
                lengths_to_offsets(batch["size"].to_numpy())
            ):
                texts, spans = _render_conversations(
                    batch["turns"][row_slice], template, loss_roles
                )
                keys = batch[row_slice].select(["conv_id", "part"])
                yield keys.append_column("text", texts).append_column(
                    "loss_spans", spans
                )

    keyed_df = parts_df.select(
        "conv_id", struct("block", "piece").alias("part"), "turns", "size"
    )
    return keyed_df.mapInArrow(render_batches, _FORMATTED_SCHEMA)


class _EscapedLayout:
    """The byte positions and lengths of strings after backslash escapes are inserted."""

    def __init__(self, strings: pa.Array, controls: Iterable[str]) -> None:
        self._data, self._offsets = get_string_buffers(strings)
        needs_escape = self._data == ord(_ESCAPE)
        for control in controls:
            needs_escape[self._find(control.encode()) + len(control[0].encode())] = True
        self._escapes_before = lengths_to_offsets(needs_escape)
        self.lengths = np.diff(self._offsets + self._escapes_before[self._offsets])

    def _find(self, pattern: bytes) -> np.ndarray:
        starts = np.flatnonzero(self._data == pattern[0])
        starts = starts[
            starts + len(pattern)
            <= self._offsets[np.searchsorted(self._offsets, starts, "right")]
        ]
        for offset, byte in enumerate(pattern):
            starts = starts[self._data[starts + offset] == byte]
        return starts

    def scatter(self, output: np.ndarray, starts: np.ndarray) -> None:
        """Copy each string to its start offset in ``output``, leaving the escape positions untouched."""
        shifts = starts - self._offsets[:-1] - self._escapes_before[self._offsets[:-1]]
        output_indices = (
            np.arange(len(self._data))
            + self._escapes_before[1:]
            + np.repeat(shifts, np.diff(self._offsets))
        )
        output[output_indices] = self._data


def _render_conversations(
    conversations: pa.Array, template: ChatTemplate, loss_roles: Sequence[str]
) -> tuple[pa.Array, pa.Array]:
    """Return the formatted text and loss spans for each list of turns."""
    turns = conversations.flatten()
    turn_offsets = list_offsets(conversations)
    roles, texts = (
        _EscapedLayout(turns.field(name), template.controls)
        for name in ("role", "text")
    )
    delimiters = [
        np.frombuffer(delimiter.encode(), np.uint8) for delimiter in template.marks
    ]

    # One row per turn and one column per segment: opening, role, separator, text, closing.
    lengths = np.empty((len(turns), 5), np.int64)
    lengths[:, ::2], lengths[:, 1], lengths[:, 3] = (
        [len(delimiter) for delimiter in delimiters],
        roles.lengths,
        texts.lengths,
    )
    offsets = lengths_to_offsets(lengths.ravel())
    starts = offsets[:-1].reshape(lengths.shape)

    output = np.frombuffer(pa.allocate_buffer(offsets[-1]), np.uint8)
    output.fill(ord(_ESCAPE))
    for delimiter, delimiter_starts in zip(delimiters, starts[:, ::2].T):
        output[delimiter_starts[:, None] + np.arange(len(delimiter))] = delimiter
    roles.scatter(output, starts[:, 1])
    texts.scatter(output, starts[:, 3])

    text_offsets = offsets[turn_offsets * lengths.shape[1]]
    char_offsets = lengths_to_offsets(code_point_start_mask(output))
    conversation_starts = np.repeat(
        char_offsets[text_offsets[:-1]], np.diff(turn_offsets)
    )
    is_loss_turn = pc.is_in(
        turns.field("role"), pa.array(loss_roles, pa.string())
    ).to_numpy(zero_copy_only=False)
    start, end = (
        (char_offsets[starts[:, segment]] - conversation_starts)[is_loss_turn]
        for segment in (3, 4)
    )
    spans = list_array(
        struct_array(start=start, end=end),
        lengths_to_offsets(is_loss_turn)[turn_offsets],
    )
    return string_array(output, text_offsets), spans


def compute_conversation_digests(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted conversations and compute counts and checksums for auditing each against its source.

    ``turns_sha256`` hashes the role and text of every turn, each followed by a newline. ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text in the loss spans. SHA-256 is sequential, so all parts of a
    conversation are streamed through one task, which keeps only a few in memory at a time.
    """

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (
            part for chunk in split_text_batches(batches) for part in chunk.to_pylist()
        )
        digests = (
            (conv_id, _compute_digest(conv_parts, template))
            for conv_id, conv_parts in groupby(parts, itemgetter("conv_id"))
        )
        while digest_batch := list(islice(digests, _DIGESTS_PER_BATCH)):
            conv_ids, digest_rows = zip(*digest_batch)
            yield pa.RecordBatch.from_pylist(digest_rows).add_column(
                0, "conv_id", pa.array(conv_ids, pa.int64())
            )

    return (
        formatted_df.repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .mapInArrow(digest_partition, _DIGESTS_SCHEMA)
    )


def _compute_digest(parts: Iterable[dict], template: ChatTemplate) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        turns = template.parse(part["text"])
        loss_text = "".join(
            unescape(part["text"][span["start"] : span["end"]])
            for span in part["loss_spans"]
        )
        turns_hash.update("".join(f"{role}\n{text}\n" for role, text in turns).encode())
        loss_hash.update(loss_text.encode())
        n_turns += len(turns)
        loss_chars += len(loss_text)
        formatted_chars += len(part["text"])
    return {
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
    }
