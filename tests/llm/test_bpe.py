import dataclasses
import hashlib
import random
import string
import sys
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from slotstar.llm import bpe
from slotstar.llm.bpe_model import default_tokenizer_file, load_model, compute_lookahead
from slotstar.llm.bpe_transducer import StreamDecoder, StreamEncoder
from slotstar.llm.queries import bpe_round_trip
from slotstar.sources.inline import inline_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    EDGE_CASE_TEXT_STRATEGY,
    collect_by_id,
    documents,
    prose,
)


@pytest.fixture(scope="module")
def model():
    return load_model(default_tokenizer_file())


@pytest.fixture(scope="module")
def encoder(model):
    return StreamEncoder(model)


def feed_in_chunks(transducer, data, chunk_size):
    outputs = [
        transducer.feed(data[offset : offset + chunk_size])
        for offset in range(0, len(data), chunk_size)
    ]
    return [*outputs, transducer.feed(data[:0], final=True)]


def encode_in_chunks(encoder, text, chunk_size):
    return np.concatenate(feed_in_chunks(encoder, text, chunk_size)).tolist()


@settings(max_examples=400, database=None, deadline=None)
@given(text=EDGE_CASE_TEXT_STRATEGY, size=st.integers(1, 70))
def test_encoding_matches_library_for_any_chunk_size(
    encoder, library_tokenizer, text, size
):
    assert (
        encode_in_chunks(encoder, text, size)
        == library_tokenizer.encode(text, add_special_tokens=False).ids
    )


def test_pre_tokenization_matches_library_across_unicode(model, library_tokenizer):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x34000),
        *range(0xE0000, 0xE0200),
        sys.maxunicode,
    ]
    for subset in (code_points[:0xF800], code_points):
        text = "".join(map(chr, subset))
        pre_tokens = library_tokenizer.pre_tokenizer.pre_tokenize_str(text)
        assert model.split(text) == [text[start:end] for _, (start, end) in pre_tokens]


@pytest.mark.parametrize(
    "alphabet", ["a", "acgt", "0123456789", "=-", " ", "\n ", "漢字é"]
)
def test_long_word_is_encoded_incrementally_in_constant_memory(
    model, encoder, library_tokenizer, alphabet
):
    text = "".join(random.Random(1).choices(alphabet, k=12_000))
    ids = []
    for offset in range(0, len(text), 100):
        ids.extend(encoder.feed(text[offset : offset + 100]))
        assert len(encoder.unsplit) + len(encoder.unmerged) < 3 * model.lookahead
    assert [*ids, *encoder.feed("", final=True)] == library_tokenizer.encode(text).ids


def test_lookahead_covers_merges_cascading_across_alphabet(tmp_path):
    letters = string.ascii_lowercase
    merges = list(zip(letters, letters[1:]))[::-1]
    tokens = [*pre_tokenizers.ByteLevel.alphabet(), *map("".join, merges)]
    tokenizer = Tokenizer(
        models.BPE({token: token_id for token_id, token in enumerate(tokens)}, merges)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.save(str(tmp_path / "ripple.json"))
    model = load_model(str(tmp_path / "ripple.json"))
    text = "".join(letters[:length] for length in range(27)) * 3

    assert model.lookahead == 25
    assert encode_in_chunks(StreamEncoder(model), text, 1) == tokenizer.encode(text).ids
    assert (
        encode_in_chunks(
            StreamEncoder(dataclasses.replace(model, lookahead=5)), text, 1
        )
        != tokenizer.encode(text).ids
    )


def test_rejects_unsupported_vocabularies():
    with pytest.raises(ValueError, match="byte-level"):
        load_model(str(Path(default_tokenizer_file()).with_name("word_bpe_49k.json")))
    with pytest.raises(ValueError, match="before one of its parts"):
        compute_lookahead([("ab", "a"), ("a", "b")])


@settings(database=None, deadline=None)
@given(
    ids=st.lists(st.integers(0, 255) | st.integers(0, 50_300)), size=st.integers(1, 5)
)
def test_decoding_matches_library_for_any_ids(model, library_tokenizer, ids, size):
    decoded = "".join(
        feed_in_chunks(StreamDecoder(model), np.array(ids, np.int32), size)
    )
    assert decoded == library_tokenizer.decode(ids, skip_special_tokens=False)


def test_column_functions_round_trip_edge_case_and_long_texts(
    spark, model, library_tokenizer
):
    texts = [*EDGE_CASE_TEXTS * 2, prose(1, 60_000), "y" * 16_384, "a<|endoftext|>b"]
    docs = documents(spark, [(None, text) for text in texts]).withColumn(
        "ids", bpe.encode("text", model)
    )
    rows = docs.select(
        "text", "ids", bpe.decode("ids", model), bpe.round_trip("text", model)
    ).collect()
    assert len(rows) == len(texts)
    for text, ids, decoded, round_trip in rows:
        assert (
            (ids, decoded)
            == round_trip
            == (library_tokenizer.encode(text or "").ids, text or "")
        )
    assert documents(spark, []).select(bpe.encode("text", model)).collect() == []


def test_decode_skips_null_and_unknown_ids(spark, model):
    id_arrays = inline_table(
        spark, [(None,), ([],), ([None, 64, -1, 10**6],)], "ids array<int>"
    )
    assert id_arrays.select(bpe.decode("ids", model)).collect() == [
        ("",),
        ("",),
        ("a",),
    ]


def test_report_digests_match_library(spark, larger_dir, corpus, library_tokenizer):
    report = collect_by_id(bpe_round_trip(spark, larger_dir))
    for doc_id, text in corpus.items():
        ids = np.array(library_tokenizer.encode(text).ids, "<u4")
        assert report[doc_id][1:] == (
            len(ids),
            *(hashlib.sha256(data).hexdigest() for data in (ids, text.encode())),
        )
