"""Tests that segmented windows and salted lookups match plain windows and joins, and distribute hot keys."""

from __future__ import annotations

import random
from itertools import groupby
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tests.compare import assert_same_rows, get_physical_plan, collect_sorted_rows
from wearline.plans.joins import SkewAwareLookup, null_safe_join
from wearline.plans.segments import (
    OVERLAP,
    SEGMENT,
    split_into_segments,
    top_n_per_group,
    with_row_number,
    with_running_aggregates,
)
from wearline.plans.sizing import fits_broadcast
from wearline.plans.staging import (
    OUTPUT_SETTING,
    output_folder,
    run_concurrently,
    shared_folder,
    create_literal_df,
)


def make_skewed_rows(count: int = 900) -> list[tuple]:
    """Generate skewed rows: half share one key, most of those also share one step, and many others have a null key."""
    rng = random.Random(3)
    keys = ["hot"] * 10 + [None] * 4 + ["it's", "${x}", "ü", "\\", "", "z"]
    rows = [
        (rng.choice(keys), rng.choice([7] * 60 + list(range(-20, 20))), row_id)
        for row_id in range(count)
    ]
    return [(*row, rng.choice([None, *range(-5, 50)])) for row in rows]


@pytest.fixture(scope="module")
def skewed(strained):
    return create_literal_df(
        strained, make_skewed_rows(), "key string, step int, id int, amount int"
    ).repartition(3, "id")


@pytest.mark.parametrize("group", [["key"], []], ids=["per_key", "whole_table"])
def test_running_aggregates_match_python_reference(skewed, group):
    def get_group_key(row):
        return repr(row[0]) if group else ""

    expected = []
    for _, group_rows in groupby(
        sorted(make_skewed_rows(), key=lambda row: (get_group_key(row), row[1:3])),
        get_group_key,
    ):
        group_rows = list(group_rows)
        amounts = [row[3] for row in group_rows]
        for index, row in enumerate(group_rows):
            preceding = [amount for amount in amounts[:index] if amount is not None]
            expected.append(
                (
                    row[2],
                    sum(preceding) if preceding else None,
                    min(preceding, default=None),
                    max(preceding, default=None),
                    sum(filter(None, amounts)),
                )
            )

    running_aggs = {name: (name, "amount") for name in ("sum", "min", "max")}
    result = with_running_aggregates(
        skewed, group, ["step", "id"], running_aggs, {"total": ("sum", "amount")}
    )
    assert_same_rows(
        collect_sorted_rows(result, "id", "sum", "min", "max", "total"), expected
    )


def test_row_numbers_match_plain_window(skewed):
    expected_df = skewed.selectExpr(
        "id", "row_number() OVER (PARTITION BY key ORDER BY step, id)"
    )
    assert collect_sorted_rows(
        with_row_number(skewed, ["key"], ["step", "id"], "n"), "id", "n"
    ) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("lookback", [1, 19, 60])
def test_segmented_lag_matches_plain_window(skewed, lookback):
    segments = split_into_segments(skewed, ["key"], ["step", "id"], lookback)
    lagged_df = segments.rows.selectExpr(
        "id", f"lag(id, {lookback}) OVER ({segments.window})", OVERLAP
    )
    expected_df = skewed.selectExpr(
        "id", f"lag(id, {lookback}) OVER (PARTITION BY key ORDER BY step, id)"
    )
    assert segments.cut_groups is not None
    assert collect_sorted_rows(
        lagged_df.filter(f"NOT {OVERLAP}").drop(OVERLAP)
    ) == collect_sorted_rows(expected_df)


def test_splits_heavily_duplicated_reading_but_not_small_groups(spark):
    df = spark.range(300_000).selectExpr(
        "IF(id % 3 = 0, -1, id DIV 100) AS unit", "IF(id % 3 = 0, 5, id) AS cycle", "id"
    )
    segmented_df = split_into_segments(df, ["unit"], ["cycle", "id"], lookback=19).rows
    segment_sizes = segmented_df.groupBy("unit", SEGMENT).count()
    assert segment_sizes.agg(F.max("count")).first()[0] < 300_000 / 40
    assert collect_sorted_rows(
        segment_sizes.groupBy("unit").count().filter("count > 1"), "unit"
    ) == [(-1,)]
    assert segmented_df.count() < 1.03 * 300_000


def test_top_n_applies_partial_limit_before_shuffle(skewed):
    top_df = top_n_per_group(skewed, ["key"], "id DESC", 2)
    assert top_df.count() == 2 * len({row[0] for row in make_skewed_rows()})
    assert "2, Partial" in get_physical_plan(top_df)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(strained, skewed, how):
    lookup_df = create_literal_df(
        strained,
        [("hot", 1), (None, 2), ("z", 3), ("unused", 4)],
        "key string, tag int",
    )
    salted_df = SkewAwareLookup(lookup_df, ["key"]).attach(skewed, "id", how)
    assert "_salt" in get_physical_plan(salted_df)
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        null_safe_join(skewed, lookup_df, ["key"], how)
    )


def test_salted_lookup_distributes_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1kb")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    df = session.range(400_000).selectExpr("IF(id % 2 = 0, -1, id % 999) AS key", "id")
    joined_df = SkewAwareLookup(df.groupBy("key").count(), ["key"]).attach(df, "id")
    assert (
        joined_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 400_000 / 4
    )


def test_broadcast_is_decided_by_bytes_not_rows(spark):
    assert fits_broadcast(
        spark.range(1000).selectExpr("struct(array(1D), 'a') AS nested")
    )
    assert not fits_broadcast(
        spark.range(20).selectExpr("repeat('x', 1000000 + INT(id)) AS text")
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_fake_session(master):
        return SimpleNamespace(
            conf={},
            sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        )

    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            shared_folder(make_fake_session(master))


def test_persistent_output_root_is_configurable(spark):
    session = spark.newSession()
    assert output_folder(session, "store").startswith(
        f"{shared_folder(session)}/store-"
    )
    session.conf.set(OUTPUT_SETTING, "/kept/")
    assert output_folder(session, "store").startswith("/kept/store-")


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(5).count, spark.range(2).count]) == [
        5,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1, lambda: 1 / 0])
