"""Constant-memory streaming BPE that emits tokens as soon as further input cannot change them."""

import codecs
from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from slotstar.llm.batches import get_bytes_and_offsets
from slotstar.llm.bpe_model import BpeModel

_MAX_CACHED_WORDS = 500_000
_MAX_CACHED_WORD_LENGTH = 32


class _WordCache(dict):
    """Cache of packed token IDs for short words, cleared when full."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self._encode = encode

    def __missing__(self, word: str) -> bytes:
        if len(self) == _MAX_CACHED_WORDS:
            self.clear()
        packed_ids = self._encode(word)
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = packed_ids
        return packed_ids


class StreamEncoder:
    """Incremental encoder for consecutive texts, each fed in arbitrarily split chunks.

    Between chunks it buffers only `unsplit`, the trailing characters whose word boundaries may still move,
    and `unmerged`, the trailing bytes of an incomplete long word whose tokens may still change.
    """

    def __init__(self, model: BpeModel):
        self.unsplit, self.unmerged = "", b""
        self._model = model
        self._memory = _WordCache(self._encode_word)
        # A word boundary depends on the next two characters, and on whether an added token starts at either.
        self._margin = max(map(len, model.added_ids), default=0) + 2
        self._window = 2 * model.lookahead + max(map(len, model.token_bytes))

    def _stable_tokens(self, data: bytes) -> tuple[array, bytes]:
        """Encode a partial word with a sliding window. Return the IDs confirmed by the lookahead and the remaining bytes."""
        ids, pos = array("i"), 0
        while len(data) - pos > self._window:
            stable_end = pos + self._window - self._model.lookahead
            for token_id in self._model.merge(data[pos : pos + self._window]):
                if (end := pos + len(self._model.token_bytes[token_id])) > stable_end:
                    break
                ids.append(token_id)
                pos = end
        return ids, data[pos:]

    def _all_tokens(self, data: bytes) -> bytes:
        ids, remaining_bytes = self._stable_tokens(data)
        ids.fromlist(self._model.merge(remaining_bytes))
        return ids.tobytes()

    def _encode_word(self, word: str) -> bytes:
        added_id = self._model.added_ids.get(word)
        return (
            self._all_tokens(word.encode())
            if added_id is None
            else array("i", [added_id]).tobytes()
        )

    def feed(self, chunk: str, final: bool = False) -> np.ndarray:
        """Consume a chunk and return the newly stable token IDs. If `final`, end the text and flush the buffers."""
        text = self.unsplit + chunk
        words = self._model.split(text)
        buffered_length = 0
        while words and buffered_length < self._margin and not final:
            buffered_length += len(words.pop())

        packed_ids = []
        if words and self.unmerged:
            packed_ids.append(self._all_tokens(self.unmerged + words.pop(0).encode()))
            self.unmerged = b""
        packed_ids.extend(map(self._memory.__getitem__, words))

        self.unsplit = text[len(text) - buffered_length :]
        if buffered_length > 3 * self._margin:
            word_prefix, self.unsplit = (
                self.unsplit[: -2 * self._margin],
                self.unsplit[-2 * self._margin :],
            )
            ids, self.unmerged = self._stable_tokens(
                self.unmerged + word_prefix.encode()
            )
            packed_ids.append(ids.tobytes())
        return np.frombuffer(b"".join(packed_ids), np.int32)


class StreamDecoder:
    """Incremental decoder for token IDs. Its only state is up to three bytes of an incomplete UTF-8 character."""

    def __init__(self, model: BpeModel):
        self._token_bytes = pa.array(model.token_bytes, pa.large_binary())
        self._characters = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: np.ndarray, final: bool = False) -> str:
        """Consume token IDs and return the completed characters. Unknown IDs are skipped, and invalid bytes become U+FFFD."""
        valid_ids = ids[(ids >= 0) & (ids < len(self._token_bytes))]
        return self._characters.decode(
            get_bytes_and_offsets(self._token_bytes.take(valid_ids))[0].tobytes(), final
        )
