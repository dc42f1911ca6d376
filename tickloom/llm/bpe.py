"""Byte-level BPE encoding and decoding of DataFrames, without a shuffle.

Output matches the `tokenizers` library when it neither adds nor skips special tokens: a special
token in the input text is encoded as its id and decodes back to the same string.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tickloom.llm.frames import slice_by_size, text_or_empty, with_computed
from tickloom.llm.transducers import TOKEN_ID, StreamDecoder, StreamEncoder, Vocabulary

_CHUNK_SIZE = 1 << 14
_SLICE_SIZE = 1 << 20


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    output_col: str = "token_ids",
    packed: bool = False,
) -> DataFrame:
    """Encode each full text in `text_col` as token ids, adding or replacing `output_col`.

    The ids are an array of integers or, if `packed`, a binary value of little-endian unsigned
    32-bit integers, the format used by training shards. Null and empty texts produce no ids. Rows
    are encoded independently, and working memory does not grow with text or word length.
    """

    @F.arrow_udf("binary" if packed else "array<int>")
    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = StreamEncoder(vocabulary)
        for batch in batches:
            for texts in slice_by_size(batch, _SLICE_SIZE):
                ids = [_encode_text(encoder, text) for text in texts.to_pylist()]
                if packed:
                    yield pa.array(ids, pa.binary())
                else:
                    yield pa.array(
                        [np.frombuffer(row, "<i4") for row in ids], pa.list_(pa.int32())
                    )

    return with_computed(docs, **{output_col: encode_texts(text_or_empty(text_col))})


def decode(
    encoded_df: DataFrame,
    vocabulary: Vocabulary,
    ids_col: str = "token_ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Decode the array or packed token ids in `ids_col`, adding or replacing `output_col`.

    A null or empty value decodes to an empty string. Null and unknown ids are skipped, as is a
    truncated id at the end of a packed value. Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    token_bytes = vocabulary.token_bytes
    packed = encoded_df.schema[ids_col].dataType == BinaryType()

    @F.arrow_udf("string")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = StreamDecoder(token_bytes)
        for batch in batches:
            for rows in slice_by_size(batch, _SLICE_SIZE):
                texts = [
                    "".join(decoder.decode(_iter_id_chunks(row, packed)))
                    for row in rows
                ]
                yield pa.array(texts, pa.string())

    return with_computed(encoded_df, **{output_col: decode_ids(ids_col)})


def _encode_text(encoder: StreamEncoder, text: str) -> bytes:
    return b"".join(
        encoder.feed(
            text[start : start + _CHUNK_SIZE], final=start + _CHUNK_SIZE >= len(text)
        )
        for start in range(0, len(text), _CHUNK_SIZE)
    )


def _iter_id_chunks(row: pa.Scalar, packed: bool) -> Iterator[np.ndarray]:
    if not row.is_valid:
        return
    if packed:
        data = row.as_buffer()
        ids = np.frombuffer(data, TOKEN_ID, len(data) // TOKEN_ID.itemsize)
    else:
        ids = row.values.drop_null().to_numpy().astype(np.uint64)
    for start in range(0, len(ids), _CHUNK_SIZE):
        yield ids[start : start + _CHUNK_SIZE]
