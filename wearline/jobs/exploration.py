"""Exploratory data analysis (EDA) of the training fleet: the tables behind the standard plots."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wearline.functions.sql import literal
from wearline.layout import ENGINES, TRAIN, Layout
from wearline.operators.correlation import correlation_matrix
from wearline.operators.labels import label_run_to_failure
from wearline.operators.profiling import summarize_fleet
from wearline.operators.quantiles import describe
from wearline.operators.readings import get_valid_readings
from wearline.operators.wear import life_histograms
from wearline.plans.staging import materialize, run_concurrently
from wearline.sources.stores import VersionedFolder


def explore(
    readings: DataFrame, output_path: str, layout: Layout = ENGINES
) -> DataFrame:
    """Publish four tables that profile the labelled train readings, and return ``summary``.

    ``summary`` describes the cycle, each measure and the target, with their correlation to the target. ``fleet`` counts
    rows and units per regime, ``histograms`` bins lifetimes and labels, and ``correlations`` has all pairs.
    """
    spark = readings.sparkSession
    train_readings = get_valid_readings(readings, TRAIN, layout=layout)
    labelled = label_run_to_failure(train_readings, layout)
    columns = [layout.cycle, *layout.measures, layout.target]
    column_stats, all_correlations = run_concurrently(
        spark,
        [
            lambda: describe(labelled, [], columns),
            lambda: materialize(correlation_matrix(labelled, columns, diagonal=True)),
        ],
    )
    target_correlations = all_correlations.filter(
        f"column_b = {literal(layout.target)}"
    ).selectExpr("column_a AS column_name", "r AS r_with_rul")
    summary = column_stats.join(target_correlations, "column_name")
    correlations = all_correlations.filter(
        f"column_a NOT IN (column_b, {literal(layout.cycle)})"
    )

    with VersionedFolder(spark, output_path).publish() as folder:
        run_concurrently(
            spark,
            [
                lambda: summary.write.parquet(f"{folder}/summary"),
                lambda: summarize_fleet(train_readings, layout)
                .filter("size_rank IS NOT NULL")
                .write.parquet(f"{folder}/fleet"),
                lambda: life_histograms(train_readings, layout=layout).write.parquet(
                    f"{folder}/histograms"
                ),
                lambda: correlations.write.parquet(f"{folder}/correlations"),
            ],
        )
    return spark.read.schema(summary.schema).parquet(f"{folder}/summary")
