"""Byte-level BPE model loaded from a `tokenizers` JSON file."""

import json
import os
import re
import sys
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from pathlib import Path

from tokenizers.pre_tokenizers import ByteLevel

_MAX_BMP_CHARACTER = "\uffff"

# Ranges covering all code points except surrogates and the space, which attaches to the following word.
_PROBE_RANGES = (
    (0, 0x20),
    (0x21, 0xD800),
    *((start, start + 0x2000) for start in range(0xE000, sys.maxunicode, 0x2000)),
)

# Bytes that map to the same code point in a vocabulary file. The rest map to U+0100 onwards.
_VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def default_tokenizer_file() -> str:
    """Return the path of the 50,257-token byte-level vocabulary in TOKENIZER_DIR."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            "Name a tokenizer file, or set TOKENIZER_DIR to the folder of byte_bpe_50k.json."
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def is_plain_byte_level(config: Mapping) -> bool:
    """Return whether a tokenizer only extracts added tokens, splits words with the standard regex and merges bytes."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        (model["type"], pre_tokenizer.get("type"), config["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(map(model.get, unsupported_options))
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in config["added_tokens"]
        )
    )


def compute_lookahead(merges: Sequence[tuple[str, str]]) -> int:
    """Return the number of bytes that must follow a token before further input can no longer change it.

    Changes propagate from right to left, one merge at a time: a merge either consumes or stops consuming
    its left operand. The next affected merge comes later in the list, and its right operand starts with
    that left operand. The lookahead is the longest such chain, by total length of its left operands; see
    Berglund and van der Merwe, "Formalizing BPE Tokenization" (2023).
    """
    left_operands: dict[str, str] = {}
    chain_lengths: dict[str, int] = {}
    for left, right in merges:
        if left + right in left_operands or any(
            len(part) > 1 and part not in left_operands for part in (left, right)
        ):
            raise ValueError(
                f"The merge of {left!r} and {right!r} repeats a token or comes before one of its parts."
            )
        max_chain_length, prefix = 0, right
        while prefix:
            max_chain_length = max(max_chain_length, chain_lengths.get(prefix, 0))
            prefix = left_operands.get(prefix)
        chain_lengths[left] = max(
            chain_lengths.get(left, 0), len(left) + max_chain_length
        )
        left_operands[left + right] = left
    return max(chain_lengths.values(), default=0)


@cache
def _character_ranges() -> dict[str, list[tuple[str, str]]]:
    """Return the character ranges for letters, digits, symbols and whitespace, keyed by an example character.

    The ranges come from probing the library's pre-tokenizer, whose Unicode version differs from Python's.
    """
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    ranges = {"a": [], "1": [], "!": [], "\n": [(" ", " ")]}
    for range_start, range_stop in _PROBE_RANGES:
        characters = "".join(map(chr, range(range_start, range_stop)))
        for _, (start, end) in pre_tokenize(characters):
            example = next(
                example
                for example in ranges
                if len(pre_tokenize(example + characters[start])) == 1
            )
            ranges[example].append((characters[start], characters[end - 1]))
    return ranges


def _compile_word_pattern(max_char: str) -> re.Pattern:
    """Compile the standard byte-level BPE pre-tokenizer regex for text with no character above `max_char`."""
    letter, digit, symbol, space = (
        "".join(
            f"{re.escape(first)}-{re.escape(last)}"
            for first, last in ranges
            if first <= max_char
        )
        for ranges in _character_ranges().values()
    )
    contraction = "'(?:s|t|re|ve|m|ll|d)"
    spaces = f"[{space}]+(?![^{space}])|[{space}]+"
    return re.compile(
        f" ?[{letter}]+|{contraction}| ?[{digit}]+| ?[{symbol}]+|{spaces}"
    )


@dataclass(frozen=True)
class BpeModel:
    """Lookup tables for encoding and decoding. `ranks` maps ID pairs to merge ranks, and `merged` maps ranks to token IDs."""

    token_bytes: list[bytes]
    byte_ids: list[int]
    ranks: dict[tuple[int, int], int]
    merged: list[int]
    lookahead: int
    added_ids: dict[str, int]
    added_pattern: re.Pattern
    word_pattern: re.Pattern
    basic_word_pattern: re.Pattern

    def split(self, text: str) -> list[str]:
        """Pre-tokenize text into added tokens and words. Merges never cross these boundaries."""
        # A regex limited to the Basic Multilingual Plane (BMP) uses a table lookup and is several times faster.
        is_bmp = len(text.encode("utf-16-le")) == 2 * len(text)
        find_words = (self.basic_word_pattern if is_bmp else self.word_pattern).findall
        first, *rest = self.added_pattern.split(text)
        words = find_words(first)
        for added_token, following_text in zip(rest[::2], rest[1::2]):
            words += [added_token, *find_words(following_text)]
        return words

    def merge(self, data: bytes) -> list[int]:
        """Encode a short byte sequence by merging the lowest-ranked pair, leftmost first, until no merge applies."""
        get_rank = self.ranks.get
        sentinel_rank = len(self.merged)
        ids = [self.byte_ids[byte] for byte in data]
        ranks = [get_rank(pair, sentinel_rank) for pair in zip(ids, ids[1:])]
        while ranks and (rank := min(ranks)) < sentinel_rank:
            pos = ranks.index(rank)
            del ids[pos], ranks[pos]
            ids[pos] = token_id = self.merged[rank]
            if pos:
                ranks[pos - 1] = get_rank((ids[pos - 1], token_id), sentinel_rank)
            if pos < len(ranks):
                ranks[pos] = get_rank((token_id, ids[pos + 1]), sentinel_rank)
        return ids


def load_model(tokenizer_file: str) -> BpeModel:
    """Load a BPE model from a tokenizer file and compute its lookahead."""
    config = json.loads(Path(tokenizer_file).read_text("utf-8"))
    if not is_plain_byte_level(config):
        raise ValueError(f"{tokenizer_file} is not a plain byte-level BPE tokenizer.")
    vocab = config["model"]["vocab"]
    merges = [
        pair.split(" ") if isinstance(pair, str) else pair
        for pair in config["model"]["merges"]
    ]
    added_ids = {token["content"]: token["id"] for token in config["added_tokens"]}

    remapped_bytes = (byte for byte in range(256) if byte not in _VISIBLE_BYTES)
    char_to_byte = {chr(byte): byte for byte in _VISIBLE_BYTES} | {
        chr(i): byte for i, byte in enumerate(remapped_bytes, 256)
    }
    id_to_bytes = {
        token_id: bytes(map(char_to_byte.get, token))
        for token, token_id in vocab.items()
        if token not in added_ids
    }
    id_to_bytes |= {token_id: token.encode() for token, token_id in added_ids.items()}
    added_token_regex = "|".join(
        map(re.escape, sorted(added_ids, key=len, reverse=True))
    )
    return BpeModel(
        token_bytes=[
            id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)
        ],
        byte_ids=[
            vocab[character] for character in sorted(char_to_byte, key=char_to_byte.get)
        ],
        ranks={
            (vocab[left], vocab[right]): rank
            for rank, (left, right) in enumerate(merges)
        },
        merged=[vocab[left + right] for left, right in merges],
        lookahead=compute_lookahead(merges),
        added_ids=added_ids,
        added_pattern=re.compile(f"({added_token_regex or '(?!)'})"),
        word_pattern=_compile_word_pattern(chr(sys.maxunicode)),
        basic_word_pattern=_compile_word_pattern(_MAX_BMP_CHARACTER),
    )
