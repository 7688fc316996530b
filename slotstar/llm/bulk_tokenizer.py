"""Bulk text encoding with the `tokenizers` library, using a cache to avoid re-encoding repeated words."""

import json
import string
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from slotstar.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
)
from slotstar.llm.bpe_model import is_plain_byte_level

_MAX_CACHE_BYTES = 64 * 2**20
_SEGMENTS_PER_CALL = 256


def _find_safe_split_points(data: bytes) -> np.ndarray:
    """Return a mask of the bytes at which a byte-level tokenizer always starts a word, regardless of context.

    These are a space or line feed after a non-whitespace character, an ASCII letter or digit
    after such a line feed, and common ASCII punctuation after an ASCII letter or digit.
    """

    def match_bytes(byte_values: bytes | range) -> np.ndarray:
        return np.frombuffer(
            data.translate(bytes(byte in byte_values for byte in range(256))), bool
        )

    def lag(mask: np.ndarray, offset: int = 1) -> np.ndarray:
        return np.concatenate([np.zeros(offset, bool), mask])[: len(data)]

    # In UTF-8, all non-ASCII whitespace starts with one of the bytes C2, E1, E2 or E3.
    lead_bytes = {
        1: range(0x21, 0x7F),
        2: range(0xC3, 0xE0),
        3: bytes([0xE0, *range(0xE4, 0xF0)]),
    }
    after_non_whitespace = np.logical_or.reduce(
        [lag(match_bytes(values), width) for width, values in lead_bytes.items()]
    )
    alphanumeric = match_bytes((string.ascii_letters + string.digits).encode())
    line_end = match_bytes(b"\n") & after_non_whitespace
    punctuation = match_bytes(b'!"#$%&()*,-./:;=?') & lag(alphanumeric)
    return (
        match_bytes(b" ") & after_non_whitespace
        | line_end
        | alphanumeric & lag(line_end)
        | punctuation
    )


def supports_segmentation(tokenizer_json: str) -> bool:
    """Return whether the tokenizer produces the same IDs when a text is encoded in segments."""
    config = json.loads(tokenizer_json)
    probe_texts = (f"a{token['content']}".encode() for token in config["added_tokens"])
    return is_plain_byte_level(config) and all(
        text.isascii() and not _find_safe_split_points(text).any()
        for text in probe_texts
    )


class BulkTokenizer:
    """Encodes without special tokens, truncation or padding. Texts are encoded whole unless `segment_texts` is set."""

    def __init__(self, tokenizer_json: str, segment_texts: bool):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._cut_texts = segment_texts
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self._token_lengths = np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(np.int64)
        self._segments = self._packed_ids = pa.array([], pa.large_binary())

    def _ask(self, segments: list[str]) -> list[int]:
        """Encode each segment independently with the underlying tokenizer and return the concatenated IDs."""
        return self._tokenizer.encode_batch_fast(
            [segments], is_pretokenized=True, add_special_tokens=False
        )[0].ids

    def _learn(self, segments: pa.Array) -> None:
        """Encode and cache new segments. Byte-level tokens are lossless, so their lengths give the segment boundaries."""
        texts = segments.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        id_batches = (
            self._ask(texts[i : i + _SEGMENTS_PER_CALL])
            for i in range(0, len(texts), _SEGMENTS_PER_CALL)
        )
        ids = np.fromiter(chain.from_iterable(id_batches), np.int32)
        segment_starts = np.searchsorted(
            lengths_to_offsets(self._token_lengths[ids]),
            get_bytes_and_offsets(segments)[1][:-1],
        )
        self._segments = pa.concat_arrays([self._segments, segments])
        self._packed_ids = pa.concat_arrays(
            [self._packed_ids, to_binary_array(ids.view(np.uint8), 4 * segment_starts)]
        )

    def _look_up(self, segments: pa.Array) -> pa.Array:
        """Return the packed token IDs of distinct segments, encoding any cache misses. The cache is cleared when full."""
        if self._segments.nbytes + self._packed_ids.nbytes > _MAX_CACHE_BYTES:
            self._segments = self._packed_ids = pa.array([], pa.large_binary())
        input_indices = pc.index_in(self._segments, segments).fill_null(-1).to_numpy()
        cache_indices = np.full(len(segments), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._segments) + np.arange(len(cache_misses))
        self._learn(segments.take(cache_misses))
        return self._packed_ids.take(cache_indices)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts and return the concatenated token IDs and each text's offset into them."""
        if not self._cut_texts:
            id_lists = pa.array(
                (self._ask([text.as_py()]) for text in texts), pa.list_(pa.int32())
            )
            return id_lists.values.to_numpy(), id_lists.offsets.to_numpy()

        data, text_offsets = get_bytes_and_offsets(texts)
        is_segment_start = np.append(_find_safe_split_points(data.tobytes()), True)
        is_segment_start[text_offsets] = True
        starts = np.flatnonzero(is_segment_start[:-1])
        segments = to_binary_array(data, starts).dictionary_encode()
        packed_ids, segment_offsets = get_bytes_and_offsets(
            self._look_up(segments.dictionary).take(segments.indices)
        )
        return (
            packed_ids.view(np.int32),
            segment_offsets[np.searchsorted(starts, text_offsets)] // 4,
        )
