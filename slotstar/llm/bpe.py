"""Byte-level BPE encoding and decoding as column functions.

Each task runs one streaming transducer over its rows, a chunk at a time, so its working memory does
not grow with text or word length. Rows are processed independently without a shuffle, so other
columns, duplicate rows and empty tables need no special handling.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from slotstar.llm.batches import (
    CHUNK_BYTES,
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    chunk_by_size,
    to_struct_array,
)
from slotstar.llm.bpe_model import BpeModel
from slotstar.llm.bpe_transducer import StreamDecoder, StreamEncoder

_CHUNK_SIZE = 16_384


def _feed_in_chunks(feed: Callable, value: Sequence) -> list:
    """Feed one value to a transducer in chunks and return the output for each chunk."""
    return [
        feed(value[i : i + _CHUNK_SIZE], i + _CHUNK_SIZE > len(value))
        for i in range(0, len(value) + 1, _CHUNK_SIZE)
    ]


def _encoded(model: BpeModel, batches: Iterator[pa.Array]) -> Iterator[pa.ListArray]:
    encoder = StreamEncoder(model)
    for texts in (batch.fill_null("") for batch in batches):
        for chunk in chunk_by_size(pc.binary_length(texts).to_numpy(), CHUNK_BYTES):
            encoded = [
                np.concatenate(_feed_in_chunks(encoder.feed, text))
                for text in texts[chunk].to_pylist()
            ]
            yield to_list_array(
                np.concatenate(encoded), np.array([len(ids) for ids in encoded])
            )


def _decode_ids(decoder: StreamDecoder, id_lists: pa.ListArray) -> pa.Array:
    offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    ids_per_row = np.split(id_lists.flatten().fill_null(-1).to_numpy(), offsets[1:-1])
    return pa.array("".join(_feed_in_chunks(decoder.feed, ids)) for ids in ids_per_row)


def _pack_ids(id_lists: pa.ListArray) -> pa.Array:
    data = id_lists.values.to_numpy().astype("<u4").view(np.uint8)
    return to_binary_array(
        data, 4 * id_lists.offsets[:-1].to_numpy().astype(np.int64)
    ).cast(pa.binary())


def encode(text: Column | str, model: BpeModel) -> Column:
    """Encode text as token IDs, matching the `tokenizers` library with `add_special_tokens=False`.

    Null or empty text yields an empty array. An added token that appears literally in the text is encoded as that token.
    """

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _encoded(model, batches)

    return arrow_udf(encode_batches, "array<int>")(text)


def decode(ids: Column | str, model: BpeModel) -> Column:
    """Decode an array of token IDs to text, including added tokens.

    A null or empty array yields an empty string. Null and unknown IDs are skipped, and invalid UTF-8
    bytes become U+FFFD.
    """

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = StreamDecoder(model)
        return (_decode_ids(decoder, id_lists) for id_lists in batches)

    return arrow_udf(decode_batches, "string")(ids)


def round_trip(text: Column | str, model: BpeModel, packed: bool = False) -> Column:
    """Encode and decode text in one Python worker, returning a struct of the token `ids` and the `decoded` text.

    If `packed`, the IDs are stored as little-endian unsigned 32-bit integers in one binary value.
    """

    def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = StreamDecoder(model)
        for ids in _encoded(model, batches):
            yield to_struct_array(
                ids=_pack_ids(ids) if packed else ids, decoded=_decode_ids(decoder, ids)
            )

    return arrow_udf(
        encode_and_decode, f"ids {'binary' if packed else 'array<int>'}, decoded string"
    )(text)
