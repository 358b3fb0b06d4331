"""Tests for hard negative mining against brute force, and for the score bounds used to prune candidates."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import get_physical_plan, collect_sorted_rows
from tests.llm.corpora import table, with_clashing_columns
from wearline.llm.negatives import Block, BandedTopK, SegmentIndex, summarize

SCHEMA = "vec_id long, embedding array<double>, label int"
SEGMENT_LENGTHS = (32, 8, 2)


def brute_force_hard_negatives(
    rows, anchors, positives=5, negatives=5, lowest_percent=80, highest_percent=100
):
    valid_rows = {
        key: ([math.floor(256 * x) for x in vector], label)
        for key, vector, label in rows
        if None not in (key, vector, label)
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    results = []
    for anchor in valid_rows.keys() & set(anchors):
        anchor_vector, anchor_label = valid_rows[anchor]
        scores = {
            key: sum(x * y for x, y in zip(anchor_vector, vector))
            for key, (vector, _) in valid_rows.items()
            if key != anchor
        }
        ranked_keys = sorted(scores, key=lambda key: (-scores[key], key))
        for positive_rank, positive in enumerate(
            [key for key in ranked_keys if valid_rows[key][1] == anchor_label][
                :positives
            ],
            1,
        ):
            lower, upper = (
                lowest_percent * scores[positive],
                highest_percent * scores[positive],
            )
            hard_negatives = [
                key
                for key in ranked_keys
                if valid_rows[key][1] != anchor_label
                and lower <= 100 * scores[key] <= upper
            ]
            for negative_rank, key in enumerate(hard_negatives[:negatives], 1):
                results.append(
                    (
                        anchor,
                        positive,
                        negative_rank,
                        key,
                        scores[positive],
                        scores[key],
                        positive_rank,
                    )
                )
    return sorted(results)


def mine_hard_negatives(spark, rows, anchors, **options):
    index = SegmentIndex.build(with_clashing_columns(table(spark, rows, SCHEMA)))
    return index.hard_negatives(table(spark, zip(anchors), "key long"), **options)


def make_random_embeddings(count, width, seed=0):
    rng = np.random.default_rng(seed)
    return [
        (key, rng.normal(0, 0.2, width).tolist(), int(rng.integers(4)))
        for key in range(count)
    ]


def make_block(vectors):
    column = pa.array(vectors, pa.list_(pa.int32()))
    arrow_table = pa.table(
        {
            "vector": column,
            **{
                f"summary_{length}": summarize(column, length)
                for length in SEGMENT_LENGTHS
            },
        }
    )
    return Block.of(arrow_table, SEGMENT_LENGTHS, max(map(len, vectors)))


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.integers(-(2**27), 2**27), max_size=70), min_size=1, max_size=5
    )
)
def test_bounds_contain_exact_score(vectors):
    block = make_block(vectors)
    exact_scores = [
        sum(x * y for x, y in zip(vectors[0], vector)) for vector in vectors
    ]
    for length in SEGMENT_LENGTHS:
        lower_bounds, upper_bounds = block.bounds(
            np.arange(len(vectors)), block, 0, length
        )
        assert all(
            lower <= score <= upper
            for lower, score, upper in zip(
                lower_bounds.tolist(), exact_scores, upper_bounds.tolist()
            )
        )


def test_finer_segments_prune_more_candidates_without_dropping_matches():
    vectors = np.cumsum(
        np.random.default_rng(0).normal(0, 9, (4000, 64)), axis=1
    ).astype(int)
    block = make_block(vectors.tolist())
    indices = np.arange(4000)
    scores = vectors @ vectors[0]
    min_score, max_score = np.quantile(scores, [0.97, 0.99]).astype(int)
    bounds = [block.bounds(indices, block, 0, length) for length in SEGMENT_LENGTHS]
    candidate_counts = [
        ((upper >= min_score) & (lower <= max_score)).sum() for lower, upper in bounds
    ]
    _, candidates = block.sift(
        indices,
        block,
        np.array([0]),
        np.ones((1, 4000), bool),
        np.array([[min_score, max_score]]),
    )
    assert (
        2000
        > candidate_counts[0]
        > candidate_counts[1]
        > candidate_counts[2]
        == len(candidates)
        < 200
    )
    assert set(candidates) >= set(
        indices[(min_score <= scores) & (scores <= max_score)]
    )


@given(
    st.lists(
        st.lists(st.tuples(st.integers(0, 1), st.integers(-3, 9)), max_size=12),
        max_size=4,
    )
)
def test_top_k_keeps_highest_scores_per_band_across_batches(batches):
    lower_bounds = np.array([[0, 4], [-2, 7]])
    upper_bounds = np.array([[5, 8], [3, 6]])
    top_k, seen = BandedTopK(lower_bounds, upper_bounds, 2), []
    for batch in batches:
        anchors, scores = np.array(batch, np.int64).reshape(-1, 2).T
        top_k.offer(anchors, len(seen) + np.arange(len(batch)), scores)
        seen += batch
    for slot, (lower, upper) in enumerate(zip(lower_bounds.flat, upper_bounds.flat)):
        candidates = [
            (-score, index)
            for index, (anchor, score) in enumerate(seen)
            if anchor == slot // 2
        ]
        expected = [
            index
            for negated_score, index in sorted(candidates)
            if lower <= -negated_score <= upper
        ][:2]
        assert top_k.places[top_k.slots == slot].tolist() == expected


def test_matches_brute_force_with_many_anchors_per_task(spark):
    rows = make_random_embeddings(900, 6)
    anchors = range(0, 900, 2)
    assert (
        collect_sorted_rows(mine_hard_negatives(spark, rows, anchors))
        == brute_force_hard_negatives(rows, anchors)
        != []
    )


@pytest.mark.parametrize(
    "options",
    [{}, {"positives": 2, "negatives": 9, "lowest_percent": 50, "highest_percent": 95}],
)
def test_matches_brute_force_across_blocks_and_shards(strained, options):
    rows = make_random_embeddings(600, 21)
    anchors = range(0, 600, 3)
    result_df = mine_hard_negatives(
        strained, rows, anchors, task_components=2000, **options
    )
    assert (
        collect_sorted_rows(result_df)
        == brute_force_hard_negatives(rows, anchors, **options)
        != []
    )
    assert not any(
        operator in get_physical_plan(result_df)
        for operator in ("Cartesian", "Broadcast")
    )


def test_breaks_ties_by_smallest_key_on_skewed_data(spark):
    rounded_rows = [
        (key, np.round(vector, 1).tolist(), label)
        for key, vector, label in make_random_embeddings(15_000, 3)
    ]
    rows = [
        (key, [0.3, 0.3, -0.2] if key % 3 == 0 else vector, label)
        for key, vector, label in rounded_rows
    ]
    assert (
        collect_sorted_rows(mine_hard_negatives(spark, rows, range(0, 15_000, 1000)))
        == brute_force_hard_negatives(rows, range(0, 15_000, 1000))
        != []
    )


def test_handles_edge_case_rows(strained):
    regular_rows = make_random_embeddings(60, 5)
    edge_case_rows = [
        (100, None, 0),
        (101, [0.1, None, 0.1], 0),
        (102, [math.nan] * 5, 1),
        (103, [math.inf] * 5, 1),
        (104, [0.5] * 5, None),
        (None, [0.5] * 5, 2),
        (105, [0.0] * 5, 2),
        (106, [], 3),
        (107, [0.4], 0),
        (108, [0.1] * 300, 1),
        (109, [3e5] * 5, 2),
        (110, [2.9e5] * 5, 2),
        (111, [2.8e5] * 5, 3),
        (-5, [0.2] * 5, 9),
    ]
    rows = [*regular_rows, *edge_case_rows, *regular_rows[:20]]
    anchors = [*range(-5, 120), 3, None]
    assert collect_sorted_rows(
        mine_hard_negatives(strained, rows, anchors)
    ) == brute_force_hard_negatives(rows, anchors)


def test_band_is_inclusive_and_empty_for_scores_below_zero(spark):
    candidates = {
        1: (100, 0),
        2: (-10, 0),
        3: (101, 1),
        4: (100, 1),
        5: (80, 1),
        6: (79, 1),
        7: (-9, 1),
        8: (-10, 1),
    }
    rows = [
        (0, [1 / 256], 0),
        *((key, [score / 256], label) for key, (score, label) in candidates.items()),
    ]
    assert collect_sorted_rows(mine_hard_negatives(spark, rows, [0])) == [
        (0, 1, 1, 4, 100, 100, 1),
        (0, 1, 2, 5, 100, 80, 1),
    ]


@pytest.mark.parametrize(
    "rows, anchors",
    [
        ([], [0]),
        (make_random_embeddings(9, 4), []),
        (make_random_embeddings(1, 4), [0]),
    ],
)
def test_returns_no_rows_without_anchors_or_candidates(spark, rows, anchors):
    assert mine_hard_negatives(spark, rows, anchors).collect() == []


def test_raises_on_score_overflow(spark):
    with pytest.raises(Exception, match="do not fit 64 bits"):
        mine_hard_negatives(spark, [(0, [1e30], 0)], [0])
