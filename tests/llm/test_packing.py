"""Tests that sequence packing preserves the exact token IDs of every document."""

from __future__ import annotations

from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    TextGenerator,
    make_documents_df,
    make_edge_case_texts,
    table,
    with_clashing_columns,
)
from wearline.llm.chunks import get_vocabulary_path
from wearline.llm.packing import TierPacker, byte_pair_encoder, pack_documents
from wearline.llm.queries import BYTE_PAIR_FILE

EOS_ID = 1


@pytest.fixture(scope="module")
def tokenize():
    tokenizer = Tokenizer.from_file(get_vocabulary_path(BYTE_PAIR_FILE))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return byte_pair_encoder(Path(get_vocabulary_path(BYTE_PAIR_FILE)).read_bytes())


@pytest.fixture(scope="module")
def texts():
    generator = TextGenerator(1)
    return [
        *make_edge_case_texts(),
        *(
            generator.text(int(generator.random.lognormvariate(2, 1.2)))
            for _ in range(500)
        ),
    ]


@pytest.fixture(scope="module")
def packed(strained, texts):
    docs_df = with_clashing_columns(make_documents_df(strained, texts))
    return pack_documents(
        docs_df,
        get_vocabulary_path(BYTE_PAIR_FILE),
        EOS_ID,
        devices=4,
        device_tokens=4096,
        pool_tokens=50_000,
    )


def unpack_token_ids(row):
    return np.frombuffer(row.ids, "<u4").tolist()


def test_each_token_appears_in_exactly_one_piece(packed, texts, tokenize):
    expected = {doc_id: [*tokenize(text), EOS_ID] for doc_id, text in enumerate(texts)}
    ids_by_doc = defaultdict(list)
    for piece in packed.pieces.orderBy("start").collect():
        assert (piece.start, piece.length) == (
            len(ids_by_doc[piece.doc_id]),
            len(unpack_token_ids(piece)),
        )
        assert piece.doc_tokens == len(expected[piece.doc_id])
        ids_by_doc[piece.doc_id] += unpack_token_ids(piece)
    assert ids_by_doc == expected


def test_sequences_are_contiguous_with_minimal_padding(packed):
    ids_by_sequence = defaultdict(list)
    for piece in packed.pieces.orderBy("offset").collect():
        assert piece.offset == len(ids_by_sequence[piece.sequence_id])
        ids_by_sequence[piece.sequence_id] += unpack_token_ids(piece)
    sequences = packed.sequences().collect()
    assert {
        row.sequence_id: unpack_token_ids(row) for row in sequences
    } == ids_by_sequence
    assert all(row.tokens == sum(row.lengths) <= row.tier for row in sequences)
    assert {row.tier for row in sequences} == {128, 512, 2048}
    assert sum(row.tokens < row.tier for row in sequences) <= 2


def test_each_step_uses_one_tier_and_balances_device_load(packed):
    steps = defaultdict(list)
    for row in packed.steps.collect():
        steps[row.step].append(row)
    assert sorted(steps) == list(range(len(steps)))
    idle_cost = compute_cost = partial_steps = 0
    for sequences in steps.values():
        (tier,) = {row.tier for row in sequences}
        if Counter(row.device for row in sequences) != dict.fromkeys(
            range(4), 4096 // tier
        ):
            partial_steps += 1
            continue
        loads = [
            sum(row.attention_cost for row in sequences if row.device == device)
            for device in range(4)
        ]
        idle_cost = idle_cost + 4 * max(loads) - sum(loads)
        compute_cost = compute_cost + sum(loads)
    assert partial_steps <= 3 and idle_cost < 0.03 * compute_cost


def test_fills_long_sequence_from_shorter_tiers():
    packer = TierPacker([4, 16])
    assert list(packer.add(0, 27)) == [(16, [(16, 0, 0)])]
    for doc_id, length in enumerate([3, 3, 1, 3], 1):
        assert not list(packer.add(doc_id, length))
    assert packer.draw() == (16, [(11, 0, 16), (3, 4, 0), (1, 3, 0), (1, 1, 0)])
    assert packer.draw() == (4, [(3, 2, 0), (1, 1, 1)])
    assert (packer.draw(), packer.tokens) == ((4, [(1, 1, 2)]), 0)


def test_packs_duplicate_rows_and_null_keys(spark, tokenize):
    docs_df = table(spark, [(7, "twice"), (7, "twice"), (None, "nameless")])
    token_counts_df = (
        pack_documents(docs_df, get_vocabulary_path(BYTE_PAIR_FILE), EOS_ID)
        .pieces.groupBy("doc_id")
        .sum("length")
    )
    assert dict(token_counts_df.collect()) == {
        7: 2 * (len(tokenize("twice")) + 1),
        None: len(tokenize("nameless")) + 1,
    }


def test_handles_empty_input(spark):
    packed = pack_documents(
        make_documents_df(spark, []), get_vocabulary_path(BYTE_PAIR_FILE), EOS_ID
    )
    assert packed.pieces.isEmpty() and packed.sequences().isEmpty()


def test_rejects_invalid_tiers_and_unsupported_tokenizers(spark):
    with pytest.raises(ValueError, match="divides"):
        pack_documents(
            make_documents_df(spark, []),
            get_vocabulary_path(BYTE_PAIR_FILE),
            EOS_ID,
            tiers=[100],
        )
    with pytest.raises(ValueError, match="byte-level"):
        byte_pair_encoder(Path(get_vocabulary_path("word_bpe_49k.json")).read_bytes())


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text(" \n\t\r\x1c\u00a0\u0085\u1680\u2003\u205f\u3000abs'1.é点") | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_tokenizer(encoder, tokenize, texts):
    buffer, offsets = encoder(pa.array(texts))
    encodings = [
        buffer[start:stop].view("<u4").tolist()
        for start, stop in zip(offsets, offsets[1:])
    ]
    assert encodings == list(map(tokenize, texts))
