"""Statistics and alerts updated incrementally from a stream of raw readings.

Each monitor is a streaming aggregation with a small state per key, so history is never rescanned and late readings
are never dropped. See ``runner.start`` for ``folder`` and ``every``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from wearline.functions.sql import to_column_map, ident, to_aliased_columns
from wearline.layout import ENGINES, TEST, TRAIN, Layout
from wearline.operators import drift
from wearline.operators.checks import grade_missingness, missing_counts
from wearline.operators.columns import (
    aggregate_per_column,
    unpivot_columns,
    with_column_names,
)
from wearline.operators.normalization import MOMENTS, SCALE_EXPRESSIONS
from wearline.operators.readings import (
    clean_readings,
    filter_splits,
    get_raw_train_and_test,
)
from wearline.sources.stores import KeyedTable, VersionedFolder
from wearline.streaming.runner import StreamJob, for_each_batch, upsert_changes


def monitor_normalization_statistics(
    stream: DataFrame, folder: str, layout: Layout = ENGINES, every: str | None = None
) -> StreamJob:
    """Maintain the count, mean, standard deviation, min and max of the training readings per regime and measure."""
    train_df = filter_splits(
        clean_readings(stream, layout), TRAIN, layout=layout
    ).filter(f"{ident(layout.regime)} IS NOT NULL")
    moments_df = aggregate_per_column(
        train_df, [layout.regime], layout.measures, "measure", MOMENTS
    )
    key = [layout.regime, "measure"]
    return upsert_changes(
        moments_df.select(
            *key,
            "n_values",
            *to_aliased_columns(SCALE_EXPRESSIONS),
            "min_value",
            "max_value",
        ),
        key,
        folder,
        every,
    )


def monitor_daily_missingness(
    stream: DataFrame, folder: str, layout: Layout = ENGINES, every: str | None = None
) -> StreamJob:
    """Maintain the missing-value rate and its severity per split, load date and measure."""
    key = [layout.split, "load_day"]
    readings_df = get_raw_train_and_test(stream, layout).withColumns(
        to_column_map(
            {layout.split: "dataset"}, load_day=f"DATE({ident(layout.loaded_at)})"
        )
    )
    report_df = grade_missingness(
        missing_counts(readings_df, key, layout.measures),
        layout.measures,
        "measure",
        layout,
    )
    return upsert_changes(report_df, key, folder, every, ["year(load_day)"])


def save_drift_baseline(
    readings_df: DataFrame, location: str, layout: Layout = ENGINES
) -> None:
    """Publish a baseline for ``weekly_drift`` from raw training readings: bin edges and proportions per measure."""
    train_df = filter_splits(clean_readings(readings_df, layout), TRAIN, layout=layout)
    with VersionedFolder(readings_df.sparkSession, location).publish() as version_path:
        drift.Comparison(train_df, "true", layout.measures).baseline().write.parquet(
            f"{version_path}/baseline"
        )


def weekly_drift(
    stream: DataFrame,
    baseline_location: str,
    folder: str,
    layout: Layout = ENGINES,
    every: str | None = None,
) -> StreamJob:
    """Maintain the weekly PSI of the test readings, per measure, against a baseline from ``save_drift_baseline``.

    The streaming state holds a count per baseline bin, so a new baseline requires a new ``folder``.
    """
    spark = stream.sparkSession
    key = ["week_start", "measure"]
    n_bins = drift.DEFAULT_BINS
    # The baseline has one row per measure, so it is small enough to broadcast.
    baseline_df = broadcast(
        spark.read.parquet(
            f"{VersionedFolder(spark, baseline_location).current()}/baseline"
        )
    )
    test_df = filter_splits(
        clean_readings(stream, layout), TEST, layout=layout
    ).withColumns(
        to_column_map(week_start=f"trunc(DATE({ident(layout.loaded_at)}), 'week')")
    )
    unpivoted_df = with_column_names(
        unpivot_columns(test_df, ["week_start"], layout.measures, "measure"),
        layout.measures,
        "measure",
    )
    bin_counts_df = (
        unpivoted_df.join(baseline_df.select("measure", "edges"), "measure")
        .withColumns(to_column_map(bin=drift.bin_index("value", "edges", n_bins)))
        .groupBy(*key)
        .agg(
            *to_aliased_columns(
                n_values="count(value)", counts=drift.bin_counts("bin", "1", n_bins)
            )
        )
    )
    table = KeyedTable(spark, f"{folder}/table", key, ["year(week_start)"])

    def upsert_drift_scores(batch_df: DataFrame) -> None:
        weekly_shares_sql = drift.shares("slice(counts, 1, size(baseline_shares))")
        scored_df = batch_df.join(baseline_df, "measure").withColumns(
            to_column_map(psi=drift.psi("baseline_shares", weekly_shares_sql))
        )
        table.upsert(
            scored_df.select(
                *key, "n_values", "psi", *to_aliased_columns(level=drift.level("psi"))
            )
        )

    return StreamJob(
        for_each_batch(bin_counts_df, upsert_drift_scores, folder, every), table.read
    )
