"""Vectorised tokenisation of text batches into word IDs, with no per-word Python overhead."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from slotstar.llm.batches import to_binary_array, get_bytes_and_offsets

WHITESPACE = " \t\n\v\f\r"

_SPACE = ord(" ")

# A tokenisation rule is a byte translation table that maps every separator to a space.
# WHITESPACE_RULE splits on ASCII whitespace. LOWERCASE_ALPHANUMERIC_RULE keeps runs of
# ASCII letters, digits and non-ASCII characters, and lowercases A-Z.
WHITESPACE_RULE = bytes(
    _SPACE if chr(byte) in WHITESPACE else byte for byte in range(256)
)
LOWERCASE_ALPHANUMERIC_RULE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else _SPACE for byte in range(256)
).lower()


@dataclass(frozen=True)
class Words:
    """Flattened, dictionary-encoded words. `ids[offsets[i]:offsets[i + 1]]` indexes `vocabulary` for text `i`."""

    ids: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


def split_words(texts: pa.Array, rule: bytes) -> Words:
    """Tokenise non-null texts using `rule`, assigning a unique ID to each distinct word."""
    data, offsets = get_bytes_and_offsets(texts)
    translated = data.tobytes().translate(rule)
    in_word = np.frombuffer(translated, np.uint8) != _SPACE
    after_boundary = np.concatenate([[True], ~in_word])
    after_boundary[offsets] = True
    is_start = in_word & after_boundary[:-1]

    encoded = to_binary_array(
        translated.translate(None, b" "), np.flatnonzero(is_start[in_word])
    ).dictionary_encode()
    return Words(
        encoded.indices.to_numpy(),
        np.searchsorted(np.flatnonzero(is_start), offsets),
        encoded.dictionary,
    )
