"""Exact Jaccard similarity self-join of documents on word shingles, with no false negatives.

Matching pairs are found by the Voronoi join in ``voronoi.py``. Unrelated documents are all at a distance close to 1, so
that join alone would need roughly one pivot per document. Two lossless optimizations avoid this:

* A set with more exclusive shingles than the threshold allows to go unmatched has no match, and is pruned up front.
* The remaining sets start in one region, or are partitioned into several if they do not fit in one task. Matching sets
  are co-located by prefix filtering: they share one of their rarest shingles, and thus a candidate group (``circle``).

Shingles are compared as 64-bit hashes. Identical sets are deduplicated before the join and represented by the smallest
key.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from wearline.functions.sql import ident, to_aliased_columns
from wearline.llm.batches import annotate, to_list_column
from wearline.llm.bloom import split_by_ids
from wearline.llm.components import connected_components
from wearline.llm.shingles import (
    count_exclusive_shingles,
    compute_fingerprints,
    build_shingle_sets,
)
from wearline.llm.tables import stored
from wearline.llm.voronoi import ROW_COST_SQL, REGION_COLUMNS, MetricJoin, join_regions
from wearline.plans.segments import top_n_per_group

SET_KEY = ["mark", "second_mark", "size"]
# Exclusive shingles are counted on a fraction of PREFILTER_FACTOR * (1 - threshold) of the shingles. That is enough to
# prune a set whose shingles are 40% exclusive; the remaining sets proceed to the join.
PREFILTER_FACTOR = 2.5


@dataclass(frozen=True)
class JaccardJoin:
    """A corpus prepared for a Jaccard similarity join.

    Attributes:
        members: One row per document, with ``doc_id``, ``n_shingles`` and the ``representative`` of its shingle set.
        regions: Shingle sets of the representatives that may have a match, assigned to their initial regions.
        circles: Mapping from each set's ``id`` to its candidate groups (``circle``).
    """

    members: DataFrame
    regions: DataFrame
    circles: DataFrame
    settings: MetricJoin

    def links(self) -> DataFrame:
        """Return all matching pairs of representatives as ``doc_id``, the smaller ``other_id``, and ``similarity``."""
        edges = join_regions(
            self.regions, self.settings, every_link=True, circles=self.circles
        )
        return edges.distinct().toDF("doc_id", "other_id", "similarity")

    def components(self) -> DataFrame:
        """Return ``members`` with ``component_id``, the smallest key in each document's connected component."""
        edges = join_regions(
            self.regions, self.settings, every_link=False, circles=self.circles
        )
        component_ids = connected_components(edges.select("id", "other"))
        labelled = self.members.join(
            component_ids.toDF("representative", "component"), "representative", "left"
        )
        component_sql = "coalesce(component, representative) AS component_id"
        return labelled.selectExpr(
            "doc_id", "n_shingles", component_sql, "representative"
        )


def jaccard_join(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    key: str = "doc_id",
    text: str = "text",
    **limits: int,
) -> JaccardJoin:
    """Prepare a similarity self-join on shingles of ``width`` words. ``limits`` are passed to ``MetricJoin``.

    ``threshold`` is inclusive. Texts that are null or have no words get an empty set and no matches, and long texts are
    not truncated. Rows with a null key are dropped. Different texts must have different keys; duplicate rows appear in
    ``members`` once per occurrence. Other columns are ignored, and empty input gives empty results.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles need at least one word, and the threshold must be above 0 and at most 1."
        )
    settings = MetricJoin(Fraction(threshold).limit_denominator(10**6), **limits)
    max_unmatched_sql = f"BIGINT(size) * {(1 - settings.threshold).numerator} DIV {(1 - settings.threshold).denominator}"
    source = docs.selectExpr(
        f"BIGINT({ident(key)}) AS id", f"STRING({ident(text)}) AS text"
    ).filter("id IS NOT NULL")

    def summarize_sets(texts: pa.Array) -> tuple:
        sets = build_shingle_sets(texts, width)
        return *compute_fingerprints(sets).T, [len(shingles) for shingles in sets]

    def build_shingle_columns(texts: pa.Array) -> tuple:
        sets = build_shingle_sets(texts, width)
        sizes = np.array([len(shingles) for shingles in sets])
        return sizes, to_list_column(np.concatenate(sets), np.cumsum(sizes) - sizes)

    summaries = annotate(
        source, "text", "mark long, second_mark long, size long", summarize_sets, ["id"]
    )
    summaries = stored(summaries, "summaries")
    distinct_sets = stored(
        summaries.filter("size > 0").groupBy(*SET_KEY).agg(F.min("id").alias("first")),
        "classes",
    )
    members = summaries.join(distinct_sets, SET_KEY, "left").selectExpr(
        "id AS doc_id", "size AS n_shingles", "coalesce(first, id) AS representative"
    )

    total_shingles = summaries.selectExpr("coalesce(sum(size), 0)").first()[0]
    exclusive_counts = count_exclusive_shingles(
        source, width, min(1.0, PREFILTER_FACTOR * (1 - threshold)), total_shingles
    )
    candidate_sets = distinct_sets.join(exclusive_counts, "mark", "left").filter(
        f"coalesce(private, 0) <= {max_unmatched_sql}"
    )
    candidate_docs, _ = split_by_ids(
        source, stored(candidate_sets.selectExpr("first AS id"), "candidates")
    )
    sets = stored(
        annotate(
            candidate_docs,
            "text",
            "size long, items array<long>",
            build_shingle_columns,
            ["id"],
        ),
        "sets",
    )
    return JaccardJoin(
        members,
        *_assign_initial_regions(sets, max_unmatched_sql, settings.task_items),
        settings,
    )


def _assign_initial_regions(
    sets: DataFrame, max_unmatched_sql: str, task_items: int
) -> tuple[DataFrame, DataFrame]:
    """Partition sets into regions of about half a task's capacity, and return the regions and candidate groups.

    Sets connected through candidate groups share a region. Prefix filtering is exact because, in rarest-first order,
    only unmatched shingles precede the first shingle that two sets share. Each group is identified by the smallest id
    whose prefix contains a given shingle, so near-duplicates share only a few groups.
    """
    postings = sets.selectExpr("id", "size", "explode(items) AS item")
    # Materialize both lookup tables so that adaptive query execution can split skewed join keys.
    frequencies = stored(
        postings.groupBy("item").count().filter("count > 1"), "frequencies"
    )
    ranked = (
        postings.join(frequencies, "item")
        .groupBy("id", "size")
        .agg(
            *to_aliased_columns(
                shared="sort_array(collect_list(struct(count, item))).item",
                oddity="1 - sum(1 - 1 / count) / size",
            )
        )
    )
    prefix_sql = f"slice(shared, 1, INT(greatest({max_unmatched_sql} + 1 - (size - size(shared)), 0)))"
    prefixes = stored(
        ranked.selectExpr("id", "oddity", f"{prefix_sql} AS prefix").filter(
            "size(prefix) > 0"
        ),
        "prefixes",
    )
    prefix_postings = prefixes.selectExpr("id", "explode(prefix) AS item")
    group_by_shingle = stored(
        prefix_postings.groupBy("item").agg(F.min("id").alias("circle")), "hubs"
    )
    candidate_groups = prefix_postings.join(group_by_shingle, "item").select(
        "id", "circle"
    )
    set_stats = (
        sets.select("id", "size")
        .join(prefixes.drop("prefix"), "id", "left")
        .distinct()
        .fillna(1.0, "oddity")
    )
    labelled = set_stats.join(
        connected_components(candidate_groups), "id", "left"
    ).withColumn("family", coalesce("component", "id"))
    # Give each oversized component a dedicated region to avoid overloading a shared one.
    oversized_components = (
        labelled.groupBy("family")
        .agg(*to_aliased_columns(load=f"sum({ROW_COST_SQL})"))
        .filter(col("load") > task_items // 2)
    )
    num_regions = math.ceil(
        2 * (sets.selectExpr(f"sum({ROW_COST_SQL})").first()[0] or 1) / task_items
    )
    assignments = labelled.join(
        stored(oversized_components, "crowds"), "family", "left"
    ).select(
        "id",
        "oddity",
        *to_aliased_columns(
            region=f"nvl2(load, xxhash64(family), pmod(xxhash64(family), {num_regions}))"
        ),
    )
    return (
        stored(sets.join(assignments, "id").select(*REGION_COLUMNS), "regions"),
        candidate_groups.distinct(),
    )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep one row with the smallest key per component, plus all rows with a null key. Preserves all columns."""
    components = jaccard_join(docs, width, threshold, key, text).components()
    key_stats = components.groupBy(*to_aliased_columns(id="doc_id")).agg(
        *to_aliased_columns(n_rows="count(*)", is_first="every(doc_id = component_id)")
    )
    duplicate_keys = stored(key_stats.filter("n_rows > 1 OR NOT is_first"), "copies")
    keyed_docs = docs.selectExpr(f"BIGINT({ident(key)}) AS id", "struct(*) AS row")
    _, deduplicated = split_by_ids(keyed_docs, duplicate_keys)
    if not (repeated_root_keys := duplicate_keys.filter("is_first")).isEmpty():
        deduplicated = deduplicated.union(
            top_n_per_group(
                split_by_ids(keyed_docs, repeated_root_keys)[0], ["id"], "id"
            )
        )
    return deduplicated.select("row.*")
