"""Profiles, distributions and samples for exploratory analysis of fleet data."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from wearline.functions.sql import literal
from wearline.jobs.exploration import explore
from wearline.jobs.exports import write_in_series_order
from wearline.layout import ENGINES, TRAIN, UNINFORMATIVE_MEASURES
from wearline.ml.families import SEED
from wearline.operators import correlation, labels, ordering, profiling, quantiles, wear
from wearline.operators.readings import clean_readings, filter_splits, with_dataset
from wearline.plans.staging import output_folder, run_concurrently, ensure_parallelism
from wearline.queries import inputs
from wearline.sources.tables import read_as_stored, read_table

SAMPLE_ROWS = 5000
PERCENTILES = [1, 10, 20, 30, 40, 50, 60, 70, 80, 90, 99]

_GROUP = [ENGINES.split, ENGINES.regime]
_IDS_IN_SPLIT = [ENGINES.record, *ENGINES.truth_key, ENGINES.cycle]


def order_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the readings sorted by unit and cycle, and returns each one's position overall and within its unit."""
    readings_df = inputs.load_series_readings(spark, data_dir)
    positions_df, _ = run_concurrently(
        spark,
        [
            lambda: ordering.with_positions(readings_df.select(*ENGINES.ids)),
            lambda: write_in_series_order(
                readings_df, output_folder(spark, "ordered-readings")
            ),
        ],
    )
    return positions_df


def slice_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns the first and last four sorted train readings, and five each from offsets 10,000 and 54,000."""
    slices = {
        "head": slice(4),
        "tail": slice(-4, None),
        "at_10000": slice(10000, 10005),
        "at_54000": slice(54000, 54005),
    }
    sliced_df = ordering.slice_rows(
        inputs.load_series_readings(spark, data_dir, TRAIN), slices
    )
    return sliced_df.select(
        "slice_name", "row_index", *_IDS_IN_SPLIT, *ENGINES.measures
    )


def sample_labelled_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns a deterministic sample of 5,000 labelled train readings, for plotting sensors against remaining life."""
    train_df = inputs.load_series_readings(spark, data_dir, TRAIN)
    sample_df = labels.label_run_to_failure(
        ordering.sample_rows(train_df, SAMPLE_ROWS, SEED), whole_series=train_df
    )
    return sample_df.select(*_IDS_IN_SPLIT, *ENGINES.measures, "rul")


def unit_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns the full sensor time series of the first five train units, in long format."""
    return ordering.unit_trajectories(
        inputs.load_series_readings(spark, data_dir, TRAIN)
    ).drop(ENGINES.split)


def profile_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles every raw reading file: size, duplicates, and incomplete or constant columns."""
    return profiling.raw_file_profile(
        ensure_parallelism(read_table(spark, data_dir, "fleet_lines"))
    )


def describe_by_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Computes count, mean, stddev and exact quartiles of the cycle and each measure, per split and subset."""
    readings_df = inputs.load_cleaned_readings(spark, data_dir).filter(
        "subset IS NOT NULL"
    )
    return quantiles.describe(
        readings_df, _GROUP, [ENGINES.cycle, *ENGINES.measures]
    ).drop("n_missing", "skewness")


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns the stored type, missing count and exact distinct count of each numeric column, per split and subset."""
    readings_df = filter_splits(
        clean_readings(
            read_as_stored(spark, data_dir, "telemetry"),
            ENGINES.without(ENGINES.measures),
        )
    )
    columns = [ENGINES.unit, ENGINES.cycle, *ENGINES.measures]
    return profiling.column_profile(
        readings_df.filter("subset IS NOT NULL"), _GROUP, columns
    )


def fleet_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns the row count, engine count and longest lifetime per subset, with totals per split and overall."""
    return profiling.summarize_fleet(inputs.load_series_readings(spark, data_dir))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts exact duplicate readings per dataset."""
    return profiling.count_duplicate_rows(
        with_dataset(inputs.load_telemetry(spark, data_dir)),
        ["dataset"],
        ENGINES.reading_columns,
    )


def unit_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns one row per engine with its observed cycle range and total lifetime."""
    return labels.unit_lifetimes(
        inputs.load_series_readings(spark, data_dir), inputs.truth(spark, data_dir)
    )


def compute_life_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Computes ten-bin histograms of the train engines' lifetimes and remaining-life labels."""
    return wear.life_histograms(inputs.load_series_readings(spark, data_dir, TRAIN))


def compute_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Computes pairwise correlations among the measures and remaining life on the train split."""
    labelled_df = labels.label_run_to_failure(
        inputs.load_series_readings(spark, data_dir, TRAIN)
    )
    return correlation.correlation_matrix(
        labelled_df, [*ENGINES.measures, ENGINES.target]
    )


def compute_quantiles_by_setting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Computes each sensor's median, quartiles and outer octiles on train, grouped by the first operating setting."""
    train_df = inputs.load_cleaned_readings(spark, data_dir, TRAIN).filter(
        "ops_1 IS NOT NULL"
    )
    probabilities = {
        f"q{125 * octile}": Fraction(octile, 8) for octile in (1, 2, 4, 6, 7)
    }
    return quantiles.exact_quantiles(
        train_df, ["ops_1"], ENGINES.sensors, "sensor", probabilities
    ).filter("n_values > 0")


def trend_life_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlates each sensor's value, moving average and slope with remaining life, per subset."""
    return wear.trend_life_correlation(
        inputs.load_series_readings(spark, data_dir, TRAIN)
    )


def degradation_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Computes the trend of each normalized sensor as engines approach failure, per subset."""
    return wear.degradation_curves(inputs.load_series_readings(spark, data_dir, TRAIN))


def explore_training_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the exploration report for the informative measures, and returns its per-column summary."""
    layout = ENGINES.without(UNINFORMATIVE_MEASURES)
    return explore(
        inputs.load_telemetry(spark, data_dir),
        output_folder(spark, "exploration"),
        layout,
    )


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimates the deciles and tail percentiles of each measure per split and subset, with at most 0.1% rank error."""
    readings_df = inputs.load_cleaned_readings(spark, data_dir).filter(
        "subset IS NOT NULL"
    )
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    return (
        quantiles.sketched_quantiles(
            readings_df,
            _GROUP,
            ENGINES.measures,
            "measure",
            probabilities,
            rank_error=0.001,
        )
        .selectExpr("*", "posexplode(estimates) AS (place, estimate)")
        .selectExpr(
            *_GROUP,
            "measure",
            f"{literal(PERCENTILES)}[place] AS pct",
            "n_values",
            "estimate",
        )
    )


def approx_fleet_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimates distinct engine and reading counts for each subset, per load month and overall."""
    return profiling.fleet_activity(inputs.load_series_readings(spark, data_dir))
