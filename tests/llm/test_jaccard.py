"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

from __future__ import annotations

import random
import string
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    TextGenerator,
    make_documents_df,
    make_edge_case_texts,
    table,
    with_clashing_columns,
    split_words,
)
from wearline.llm import queries
from wearline.llm.components import connected_components
from wearline.llm.jaccard import drop_near_duplicates, jaccard_join
from wearline.llm.voronoi import MetricJoin, join_regions, pairwise_overlap_sizes

LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_shingles(text, width):
    words = split_words((text or "").translate(LOWER_ASCII))
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force_similar_pairs(sets, threshold):
    pairs = (
        (a, b) for a, b in combinations(range(len(sets)), 2) if sets[a] and sets[b]
    )
    similarities = {
        (a, b): Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in pairs
    }
    return {
        pair: float(value)
        for pair, value in similarities.items()
        if value >= Fraction(str(threshold))
    }


def reference_component_labels(count, edges):
    labels = list(range(count))
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def expected_components(texts, width, threshold):
    sets = [make_shingles(text, width) for text in texts]
    return list(
        zip(
            range(len(sets)),
            map(len, sets),
            reference_component_labels(
                len(sets), brute_force_similar_pairs(sets, threshold)
            ),
        )
    )


def collect_components(join):
    return collect_sorted_rows(
        join.components(), "doc_id", "n_shingles", "component_id"
    )


@pytest.fixture(scope="module")
def tangled():
    """Return unrelated texts, a near-duplicate cluster, a long edit chain, duplicates, and texts sharing a passage."""
    generator = TextGenerator(1)
    original = generator.text(10)
    passage = generator.text(6)
    edit_chain = [generator.text(10)]
    for _ in range(90):
        edit_chain.append(generator.edited(edit_chain[-1], 1))
    texts = [
        *(generator.text(generator.random.randint(1, 9)) for _ in range(60)),
        *(
            generator.edited(original, generator.random.randint(0, 4))
            for _ in range(120)
        ),
        *(
            f"{passage} {generator.sentence(generator.random.randint(1, 12))}"
            for _ in range(40)
        ),
        *edit_chain,
        *[edit_chain[5].upper()] * 30,
    ]
    generator.random.shuffle(texts)
    return texts


def test_components_match_brute_force(spark, tangled):
    texts = [
        *tangled,
        *make_edge_case_texts(),
        *make_edge_case_texts(),
        "Two\tWORDS",
        "É",
        "é",
    ]
    join = jaccard_join(with_clashing_columns(make_documents_df(spark, texts)), 3, 0.9)
    assert collect_components(join) == expected_components(texts, 3, 0.9)


def test_finds_all_pairs_when_regions_exceed_task_limit(strained, tangled):
    join = jaccard_join(
        make_documents_df(strained, tangled),
        5,
        0.8,
        pivots=4,
        leaf_sets=4,
        task_items=40_000,
    )
    assert collect_components(join) == expected_components(tangled, 5, 0.8)

    sets = [make_shingles(text, 5) for text in tangled]
    representatives = [
        shingles if sets.index(shingles) == doc_id else None
        for doc_id, shingles in enumerate(sets)
    ]
    expected = [
        (larger_id, smaller_id, similarity)
        for (smaller_id, larger_id), similarity in brute_force_similar_pairs(
            representatives, 0.8
        ).items()
    ]
    assert_same_rows(join.links().collect(), expected)


def test_unsplittable_region_falls_back_to_candidate_groups_or_tiled_join(spark):
    """Use unrelated pairs of near-duplicates, which pivots cannot partition.

    The last pair shares no candidate group (``circle``), which distinguishes the two fallback strategies.
    """
    starts = [set_id // 2 * 100 + set_id % 2 for set_id in range(120)]
    sets = [
        (0, set_id, 10, 0.0, list(range(start, start + 10)))
        for set_id, start in enumerate(starts)
    ]
    regions_df = table(
        spark, sets, "region long, id long, size long, oddity double, items array<long>"
    )
    groups_df = table(
        spark, [(set_id, set_id // 2) for set_id in range(119)], "id long, circle long"
    )
    join = MetricJoin(Fraction(4, 5), pivots=2, task_items=30_000)
    pairs = [(set_id + 1, set_id) for set_id in range(0, 120, 2)]
    assert (
        collect_sorted_rows(
            join_regions(regions_df, join, False, groups_df).distinct(), "id", "other"
        )
        == pairs[:-1]
    )
    assert (
        collect_sorted_rows(
            join_regions(regions_df, join, False).distinct(), "id", "other"
        )
        == pairs
    )


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        " ".join(f"{prefix}{index}" for index in range(size))
        for prefix, size in zip("aabb", (10, 9, 19, 17))
    ]
    join = jaccard_join(make_documents_df(spark, texts), 1, 0.9)
    assert collect_components(join) == [(0, 10, 0), (1, 9, 0), (2, 19, 2), (3, 17, 3)]


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    generator = TextGenerator(2)
    first = generator.text(20)
    second = generator.text(20)
    empty_text_rows = [(1, None), (2, None), (4, "")]
    rows = [
        (5, first),
        (3, generator.edited(first, 1)),
        (9, second),
        (9, second),
        (None, first),
        *empty_text_rows,
    ]
    docs = with_clashing_columns(table(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [
        (None,),
        (1,),
        (2,),
        (3,),
        (4,),
        (9,),
    ]


def test_empty_input_has_no_components_or_pairs(spark):
    join = jaccard_join(make_documents_df(spark, []), threshold=1.0)
    assert join.components().isEmpty() and join.links().isEmpty()
    with pytest.raises(ValueError, match="threshold"):
        jaccard_join(make_documents_df(spark, []), threshold=0)


@settings(max_examples=60, deadline=None)
@given(
    st.lists(st.frozensets(st.integers(0, 11), min_size=1), min_size=1, max_size=60),
    st.sampled_from([0.5, 0.75, 0.9, 1.0]),
)
def test_voronoi_partitioning_preserves_all_similar_pairs(sets, threshold):
    join = MetricJoin(Fraction(str(threshold)), pivots=3, leaf_sets=2)
    pair_blocks = join.pairs([np.array(sorted(items)) for items in sets])
    assert {
        (a, b): similarity for block in pair_blocks for a, b, similarity in zip(*block)
    } == brute_force_similar_pairs(sets, threshold)


def test_pivots_partition_unrelated_clusters_without_replication():
    sets = [
        1000 * cluster + member + np.arange(200)
        for cluster in range(4)
        for member in range(5)
    ]
    cells = MetricJoin(Fraction(9, 10)).cells(
        *pairwise_overlap_sizes(sets, sets[:15:5])
    )
    assert [list(np.flatnonzero(row)) for row in cells] == [
        [cluster] for cluster in range(4) for _ in range(5)
    ]


def test_real_corpus_matches_depend_on_voronoi_partitioning(
    spark, given_data, monkeypatch
):
    """When every set is assigned to its own cell, only identical sets share a component."""
    partition_calls = spark.sparkContext.accumulator(0)

    def assign_singleton_cells(join, intersection_sizes, union_sizes):
        partition_calls.add(1)
        return np.eye(len(intersection_sizes), dtype=bool)

    data_dir = str(given_data / "sf0.01")
    is_near_duplicate = "component_id != representative"
    assert (
        queries.similar_documents(spark, data_dir).filter(is_near_duplicate).count() > 0
    )
    monkeypatch.setattr(MetricJoin, "cells", assign_singleton_cells)
    assert (
        queries.similar_documents(spark, data_dir).filter(is_near_duplicate).count()
        == 0
        < partition_calls.value
    )


def test_connected_components_of_long_path_and_star_graph(strained):
    path = random.Random(3).sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((1000, leaf) for leaf in range(900, 1000)),
        (7, 7),
        (2000, 2000),
    ]
    expected = [
        *((node, 0) for node in range(1, 300)),
        *((node, 900) for node in range(901, 1001)),
    ]
    session = strained.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    assert (
        collect_sorted_rows(
            connected_components(table(session, edges, "a long, b long"))
        )
        == expected
    )
