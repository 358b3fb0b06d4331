"""Test piecewise hashes against a byte-by-byte reference implementation, and their similarity on edited texts."""

from __future__ import annotations

from itertools import pairwise, product
from statistics import fmean

import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import get_physical_plan, collect_sorted_rows
from tests.llm.corpora import (
    TextGenerator,
    make_documents_df,
    make_edge_case_texts,
    table,
    with_clashing_columns,
)
from wearline.llm.fingerprints import (
    DIGITS,
    HASH_MULTIPLIER,
    compute_fingerprints,
    fingerprint_similarity,
    with_fingerprints,
    with_similarity,
)


def rolled_fingerprint(text, max_chunks=64):
    data = (text or "").encode()
    window = 0
    hashes = {}
    for end, byte in enumerate(data[:-1], 1):
        window = window // 256 + byte * 256**6
        if end >= 7:
            hashes[end] = (window + 1) * HASH_MULTIPLIER % 2**64

    def compute_signature(level):
        boundaries = sorted(
            {
                0,
                len(data),
                *(end for end, value in hashes.items() if value < 2 ** (64 - level)),
            }
        )
        symbols = (
            xxhash.xxh3_64_intdigest(data[start:end]) // 4096 ** (level % 2)
            for start, end in pairwise(boundaries)
        )
        return "".join(
            DIGITS[symbol // 64 % 64] + DIGITS[symbol % 64] for symbol in symbols
        )

    level = next(
        level
        for level in range(2, 34)
        if len(compute_signature(level)) <= 2 * max_chunks
    )
    return f"{2**level}:{compute_signature(level)}:{compute_signature(level + 1)}"


def edit_distance(left, right):
    """Return the edit distance, where insertions and deletions cost 1 and substitutions cost 2."""
    row = list(range(len(right) + 1))
    for i, left_symbol in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_symbol in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + 2 * (left_symbol != right_symbol),
                )
            )
    return row[-1]


def reference_similarity(*fingerprints):
    def parse_signatures(fingerprint):
        block_size, *signatures = fingerprint.split(":")
        return {
            int(block_size) << shift: list(zip(sig[::2], sig[1::2]))
            for shift, sig in enumerate(signatures)
        }

    left, right = map(parse_signatures, fingerprints)
    pairs = [
        (left[block_size], right[block_size])
        for block_size in left.keys() & right.keys()
    ]
    return max(
        (
            1 - edit_distance(sig_a, sig_b) / max(len(sig_a + sig_b), 1)
            for sig_a, sig_b in pairs
        ),
        default=0,
    )


def compute_text_similarity(left, right):
    return fingerprint_similarity(
        *(
            compute_fingerprints(pa.array(texts, pa.string()), 64)
            for texts in (left, right)
        )
    ).to_pylist()


def test_edge_case_fingerprints_match_rolling_hash_reference(strained):
    texts = [
        *make_edge_case_texts(),
        "\x00" * 900,
        "one line again\n" * 300,
        *(TextGenerator(size).text(size) for size in range(60)),
    ] * 2
    fingerprints_df = with_fingerprints(
        with_clashing_columns(make_documents_df(strained, texts))
    )
    expected = {text: rolled_fingerprint(text) for text in set(texts)}
    assert collect_sorted_rows(fingerprints_df, "doc_id", "fingerprint", "id") == [
        (n, expected[t], "extra") for n, t in enumerate(texts)
    ]
    assert (
        len(set(expected.values())) == len(expected) - 1
        and expected[None] == expected[""] == "4::"
    )
    assert "Exchange" not in get_physical_plan(fingerprints_df)


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text(max_size=120), min_size=1, max_size=6),
    st.integers(1, 9),
)
def test_fingerprint_is_independent_of_other_texts_in_batch(texts, max_chunks):
    fingerprints = compute_fingerprints(
        pa.array(texts, pa.string()), max_chunks
    ).to_pylist()
    assert fingerprints == [rolled_fingerprint(text, max_chunks) for text in texts]


def test_similarity_uses_edit_distance_at_common_block_size(strained):
    generator = TextGenerator(3)
    base = generator.text(40)
    texts = [
        "",
        "a",
        *(base[:size] for size in (30, 300, 700, 1400)),
        base,
        generator.edited(base, 20),
        generator.text(40),
    ]
    pairs = list(product(map(rolled_fingerprint, texts), repeat=2))
    rows = with_similarity(
        table(strained, pairs, "fingerprint string, other string"), {"near": "other"}
    ).collect()
    assert [row.near for row in rows] == pytest.approx(
        [reference_similarity(row.fingerprint, row.other) for row in rows]
    )
    assert any(
        row.near > 0.3 and row.fingerprint.split(":")[0] != row.other.split(":")[0]
        for row in rows
    )
    assert all((row.near == 1) == (row.fingerprint == row.other) for row in rows)


def test_similarity_decreases_with_edits_and_is_near_zero_for_unrelated_texts():
    generator = TextGenerator(1)
    texts = [generator.text(30) for _ in range(60)]
    means = [
        fmean(
            compute_text_similarity(
                texts, [generator.edited(text, num_edits) for text in texts]
            )
        )
        for num_edits in (0, 1, 10, 60)
    ]
    assert 1 == means[0] > means[1] > 0.95 > means[2] > 0.7 > means[3] > 0.1
    assert (
        min(
            compute_text_similarity(
                texts,
                ["A line put in front moves every byte.\n" + text for text in texts],
            )
        )
        > 0.85
    )
    assert max(compute_text_similarity(texts[1:], texts[:-1])) < 0.12


def test_fingerprint_covers_every_section_of_long_text():
    quarters = [TextGenerator(seed).text(2000) for seed in range(4)]
    replacement = TextGenerator(9).text(2000)
    edited = [
        "".join([*quarters[:index], replacement, *quarters[index + 1 :]])
        for index in range(4)
    ]
    assert compute_text_similarity(["".join(quarters)] * 4, edited) == pytest.approx(
        [0.75] * 4, abs=0.17
    )


def test_similarity_is_null_for_invalid_fingerprints(spark):
    pairs = [
        (value, "4:AB:CD") for value in (None, "", "4:A:B", "0::", "4:éé:", "4:AB:CD:")
    ] + [("4::", None)]
    result_df = with_similarity(
        table(spark, pairs, "fingerprint string, near string"), {"near": "near"}
    )
    assert result_df.columns == ["fingerprint", "near"] and [
        row.near for row in result_df.collect()
    ] == [None] * len(pairs)


def test_empty_input_returns_empty_output(spark):
    assert (
        with_similarity(
            with_fingerprints(make_documents_df(spark, [])), {"near": "fingerprint"}
        ).collect()
        == []
    )
