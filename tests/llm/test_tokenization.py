"""Tests that unigram encoding finds the optimal segmentation, matches SentencePiece and round-trips losslessly."""

import os
import random
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from parcelcast.llm.double_array import DoubleArrayTrie
from parcelcast.llm.tokenization import (
    DEFAULT_MODEL_FILE,
    decode_documents,
    encode_documents,
    load_model,
)
from parcelcast.llm.unigram import UnigramModel
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, make_words, make_text
from tests.llm.model_files import write_unigram_model
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def model_file(tmp_path_factory):
    rng = random.Random(0)
    pieces = {
        "▁",
        "▁▁",
        *"abcdefghijklmnopé",
        *make_words(1, 600),
        *(f"▁{word}" for word in make_words(2, 600)),
    }
    # Multiples of 1/64 sum without rounding error, so both implementations encounter the same ties.
    scores = {piece: -rng.randint(100, 900) / 64 for piece in sorted(pieces)}
    return write_unigram_model(
        tmp_path_factory.mktemp("tokenizer") / "unigram.model", scores
    )


@pytest.fixture(scope="module")
def model(model_file):
    return load_model(model_file)


def test_trie_finds_every_key_in_a_text():
    rng = random.Random(0)
    keys = {
        bytes(rng.choices([0, 1, 97, 255], k=rng.randint(1, 6))) for _ in range(500)
    }
    values = {key: i for i, key in enumerate(sorted(keys))}
    data = bytes(rng.choices([0, 1, 2, 97, 255], k=400))
    matches_by_level = DoubleArrayTrie.build(values).matches(
        np.frombuffer(data, np.uint8), np.arange(400), np.full(400, 400)
    )
    spans = ((start, end) for start in range(400) for end in range(start + 1, 401))
    expected = {
        (start, end, values[data[start:end]])
        for start, end in spans
        if data[start:end] in values
    }
    assert {match for level in matches_by_level for match in zip(*level)} == expected


def test_token_ids_match_sentencepiece(model, model_file):
    texts = [
        *(make_text(seed, 200) for seed in range(50)),
        "",
        " ",
        "  ba   ce ",
        "ba\nce\t😀 日本",
        "a" * 500,
    ]
    assert model.encode(pa.array(texts)).to_pylist() == SentencePieceProcessor(
        model_file=model_file
    ).encode(texts)


def test_segmentation_is_optimal_across_word_boundaries():
    scores = {
        "▁": -2.0,
        "a": -3.0,
        "b": -3.1,
        "ab": -4.0,
        "ba": -3.5,
        "▁a": -4.5,
        "b▁a": -3.3,
        "abab": -8.5,
    }
    pieces = list(scores)
    model = UnigramModel.of(dict(enumerate(scores.items())), unknown_id=len(scores))

    @cache
    def get_best_score(text):
        return max(
            (
                scores[piece] + get_best_score(text[len(piece) :])
                for piece in scores
                if text.startswith(piece)
            ),
            default=0.0,
        )

    rng = random.Random(0)
    texts = ["".join(rng.choices("aab b", k=rng.randint(1, 30))) for _ in range(200)]
    for text, ids in zip(texts, model.encode(pa.array(texts)).to_pylist()):
        assert sum(scores[pieces[token_id]] for token_id in ids) == pytest.approx(
            get_best_score(f" {text}".replace(" ", "▁"))
        )
    assert model.decode(model.encode(pa.array(["aéb"]))).to_pylist() == ["a ⁇ b"]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text(st.sampled_from("ba ce▁\n") | st.characters(codec="utf-8")), min_size=1
    )
)
def test_arbitrary_text_round_trips(model, texts):
    assert model.decode(model.encode(pa.array(texts))).to_pylist() == texts


def test_decode_handles_invalid_token_ids(model):
    invalid_ids = pa.array(
        [None, [], [1, 2], [None, 10**6], [int(model.byte_ids[0xC3])]],
        pa.list_(pa.int32()),
    )
    assert model.decode(invalid_ids).to_pylist() == ["", "", "", "⁇  ⁇ ", "�"]


def test_documents_round_trip_through_spark(spark, model):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, make_text(1, 250_000)]),
        (3, "one"),
        (None, "<s> ▁"),
    ]
    encoded = encode_documents(
        make_documents_df(spark, rows, "n_tokens", "a.b"), model, verify=True
    )
    assert encoded.columns == ["doc_id", "a.b", "token_ids", "n_tokens", "round_trips"]
    decoded = decode_documents(
        encoded.filter("round_trips AND n_tokens = size(token_ids)"), model
    )
    assert_same_rows(
        decoded.select("doc_id", "text"),
        [(doc_id, text or "") for doc_id, text in rows],
    )
    assert encode_documents(make_documents_df(spark, []), model).collect() == []


@pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="needs the public vocabulary"
)
def test_ranked_vocabulary_encoding_is_compact_and_sentencepiece_compatible():
    reference_tokenizer = SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_MODEL_FILE)
    )
    texts = [
        "The quick brown fox jumps over the lazy dog.",
        "Größe:  12 m²\n\tdone 🦊",
        make_text(1, 2_000),
    ]
    ids = load_model().encode(pa.array(texts)).to_pylist()
    assert reference_tokenizer.decode(ids) == texts
    assert sum(map(len, ids)) <= sum(map(len, reference_tokenizer.encode(texts)))
