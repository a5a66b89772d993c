"""SentencePiece encoding and decoding of documents. Rows are processed within their partition, without a shuffle."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from threadmill.llm.buffers import (
    iter_chunk_slices,
    get_string_buffers,
    list_offsets,
    struct_array,
)
from threadmill.llm.columns import valid_utf8_text
from threadmill.llm.steps import with_struct_fields
from threadmill.llm.viterbi import PieceCodec
from threadmill.llm.vocabulary import read_vocabulary

# Token ids and intermediate arrays are many times larger than the text, so workers yield results in chunks.
_TEXT_BYTES_PER_CHUNK = 2 << 20
_IDS_PER_CHUNK = 1 << 20


@lru_cache(maxsize=4)
def load_codec(model_path: str | None = None) -> PieceCodec:
    """Load a codec from a local model file; see :func:`read_vocabulary`. Tasks receive it through their closure."""
    return PieceCodec(read_vocabulary(model_path))


def encode(docs: DataFrame, codec: PieceCodec) -> DataFrame:
    """Add ``ids``, ``n_tokens`` and ``round_trip``, which is true if the ids decode to the input text.

    The ids match the SentencePiece library with one exception: a literal U+2581, its whitespace marker,
    is encoded as bytes, whereas the library converts it to a space. Strings such as ``<s>`` are treated
    as plain text. Null or empty text produces no ids, and invalid UTF-8 is treated as U+FFFD. Rows are
    encoded independently, so document ids and duplicates do not affect the result.
    """

    def encode_and_verify(texts: pa.Array) -> pa.Array:
        ids = codec.encode(texts)
        is_lossless = pc.equal(codec.decode(ids), texts.cast(pa.binary()))
        return struct_array(
            ids=ids,
            n_tokens=ids.value_lengths().cast(pa.int64()),
            round_trip=is_lossless,
        )

    @arrow_udf("ids array<int>, n_tokens long, round_trip boolean")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk_slice in iter_chunk_slices(
                get_string_buffers(texts)[1], _TEXT_BYTES_PER_CHUNK
            ):
                yield encode_and_verify(texts[chunk_slice])

    return with_struct_fields(docs, encode_udf(valid_utf8_text()))


def decode(df: DataFrame, codec: PieceCodec) -> DataFrame:
    """Decode the ``ids`` column into a ``text`` column.

    A null or empty list decodes to an empty string, and control pieces are skipped. Null or
    out-of-range ids decode to the unknown piece, and invalid UTF-8 is replaced with U+FFFD.
    """

    @arrow_udf("binary")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for chunk_slice in iter_chunk_slices(list_offsets(ids), _IDS_PER_CHUNK):
                yield codec.decode(ids[chunk_slice])

    return df.withColumn("text", make_valid_utf8(decode_udf("ids").cast("string")))
