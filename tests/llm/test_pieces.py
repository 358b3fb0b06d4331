"""Tests comparing the tokenization transducers with the SentencePiece library."""

from __future__ import annotations

import random
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from tests.llm.corpora import (
    SYLLABLES,
    TextGenerator,
    collect_by_key,
    make_documents_df,
    make_edge_case_texts,
    table,
    with_clashing_columns,
)
from wearline.llm.chunks import get_vocabulary_path
from wearline.llm.pieces import decode_pieces, encode_pieces
from wearline.llm.queries import PIECE_MODEL_FILE
from wearline.llm.transducers import (
    BYTE,
    CONTROL,
    NORMAL,
    UNIGRAM,
    UNKNOWN,
    WORD_END,
    Lexicon,
    PieceTransducer,
)

TEXTS = st.lists(
    st.text("  \n\tabcnthe▁é点ﬁ①\u0301\u00a0") | st.text(), min_size=1, max_size=4
)
# Hand-written unigram vocabulary for which greedy longest-match is often suboptimal.
UNIGRAM_SCORES = {
    "▁": -2.03,
    "a": -3.11,
    "b": -3.57,
    "c": -4.29,
    "ab": -3.71,
    "bc": -2.93,
    "abc": -9.41,
    "▁a": -2.67,
    "▁the": -1.19,
    "t": -5.23,
    "he": -4.61,
    "fi": -6.37,
    "1": -7.07,
    "é": -5.83,
}


def field(number, value):
    """Encode a single field in the protobuf wire format."""

    def encode_varint(n):
        return (
            bytes([n]) if n < 0x80 else bytes([n & 0x7F | 0x80]) + encode_varint(n >> 7)
        )

    if isinstance(value, float):
        return encode_varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return encode_varint(number << 3) + encode_varint(value)
    return encode_varint(number << 3 | 2) + encode_varint(len(value)) + value


def build_unigram_model(byte_fallback):
    """Serialize the vocabulary as a SentencePiece model, using the default normalizer if byte fallback is off."""
    pieces = [
        ("<unk>", 0.0, UNKNOWN),
        ("<s>", 0.0, CONTROL),
        *((*entry, NORMAL) for entry in UNIGRAM_SCORES.items()),
    ]
    pieces += [(f"<0x{byte:02X}>", 0.0, BYTE) for byte in range(256 * byte_fallback)]
    serialized_pieces = b"".join(
        field(1, field(1, piece.encode()) + field(2, score) + field(3, piece_type))
        for piece, score, piece_type in pieces
    )
    normalizer = SentencePieceNormalizer(
        rule_name="identity" if byte_fallback else "nmt_nfkc",
        add_dummy_prefix=True,
        escape_whitespaces=True,
        remove_extra_whitespaces=not byte_fallback,
    )
    return (
        serialized_pieces
        + field(2, field(3, UNIGRAM) + field(35, int(byte_fallback)))
        + normalizer.serialized_model_proto()
    )


@pytest.fixture(scope="module", params=["byte_pair", "unigram", "normalising"])
def twins(request):
    bpe_model = Path(get_vocabulary_path(PIECE_MODEL_FILE)).read_bytes()
    model = (
        bpe_model
        if request.param == "byte_pair"
        else build_unigram_model(byte_fallback=request.param == "unigram")
    )
    return PieceTransducer(model), SentencePieceProcessor(model_proto=model)


@settings(max_examples=300, deadline=None, derandomize=True)
@given(TEXTS)
def test_shortest_path_encoding_matches_sentencepiece(twins, texts):
    transducer, processor = twins
    ids = transducer.encode(pa.array(texts))
    assert ids.to_pylist() == [processor.encode(text) for text in texts]
    assert transducer.decode(ids).to_pylist() == [
        processor.decode(processor.encode(text)) for text in texts
    ]


@pytest.mark.parametrize(
    "letters", ["的一是不了人我在有他这为之大来以个中上们鱻", "abcthe点é"]
)
def test_long_text_without_spaces_matches_sentencepiece(twins, letters):
    transducer, processor = twins
    text = "".join(random.Random(0).choices(letters, k=20_000))
    assert transducer.encode(pa.array([text])).to_pylist() == [processor.encode(text)]


def test_search_iterations_scale_with_longest_segment_not_word_length():
    def compute_costs(previous, pieces):
        batch_sizes.append(len(pieces))
        return np.array([1.0, 1.0, 1.0, 1.5, 1.2])[pieces]

    lexicon = Lexicon({"a": 0, "b": 1, "c": 2, "ab": 3, "bc": 4})
    batch_sizes = []
    lattice = lexicon.compose(np.array([*map(ord, "abc" * 1000), WORD_END]))
    assert (
        lattice.pieces[lattice.shortest_paths(compute_costs)].tolist() == [0, 4] * 1000
    )
    assert len(batch_sizes) == 3


def test_dataframe_encoding_matches_sentencepiece_and_round_trips(strained):
    model_file = get_vocabulary_path(PIECE_MODEL_FILE)
    texts = [
        *make_edge_case_texts(),
        *(
            TextGenerator(seed, language).text()
            for language in SYLLABLES
            for seed in [0, 0, *range(20)]
        ),
    ]
    encoded_df = encode_pieces(
        with_clashing_columns(make_documents_df(strained, texts)), model_file
    )
    processor = SentencePieceProcessor(model_file=model_file)
    rows = collect_by_key(decode_pieces(encoded_df, model_file))
    assert len(rows) == len(texts)
    for doc_id, text in enumerate(texts):
        row = rows[doc_id]
        expected_ids = None if text is None else processor.encode(text)
        assert (row.ids, row.decoded, row.score) == (expected_ids, text, "extra")
        assert (row.n_pieces, row.round_trips) == (
            (None, None) if text is None else (len(expected_ids), True)
        )


def test_text_containing_whitespace_marker_fails_round_trip_check(spark):
    row = encode_pieces(
        make_documents_df(spark, ["a▁b"]), get_vocabulary_path(PIECE_MODEL_FILE)
    ).first()
    assert not row.round_trips


def test_decode_handles_edge_case_ids(spark):
    model_file = get_vocabulary_path(PIECE_MODEL_FILE)
    processor = SentencePieceProcessor(model_file=model_file)
    cases = {
        "word": [1, *processor.encode("word"), 2],
        "": [],
        " ⁇  ⁇  ⁇ ": [None, -1, 10**6],
        "\ufffd": [processor["<0xFF>"]],
    }
    rows = decode_pieces(
        table(spark, cases.items(), "expected string, ids array<int>"), model_file
    ).collect()
    assert [row.decoded for row in rows] == [row.expected for row in rows]


def test_handles_empty_input(spark):
    model_file = get_vocabulary_path(PIECE_MODEL_FILE)
    assert (
        decode_pieces(
            encode_pieces(make_documents_df(spark, []), model_file), model_file
        ).collect()
        == []
    )
