"""Pre-load checks for raw deliveries: data drift reports and evaluation of a saved model.

Both jobs take a DataFrame of lines (see ``sources.deliveries``) and publish to a ``MultiTableStore``, so a rerun
overwrites the results of the deliveries it processes and leaves the others unchanged.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from wearline.functions.sql import to_column_map, to_aliased_columns
from wearline.jobs.runs import load_model
from wearline.jobs.validation import REPORT_DECIMALS
from wearline.layout import ENGINES, TEST, TRAIN, Layout
from wearline.ml.preprocessing import (
    FEATURES,
    select_model_columns,
    get_feature_selector,
    within,
)
from wearline.operators import drift
from wearline.operators.labels import with_labels
from wearline.operators.metrics import regression_metrics
from wearline.operators.readings import clean_readings, filter_splits
from wearline.plans.joins import SkewAwareLookup
from wearline.plans.staging import materialize, run_concurrently, ensure_parallelism
from wearline.sources.delimited import read_back_csv, write_csv
from wearline.sources.deliveries import (
    DELIVERY_ID_COLUMN,
    LINE_NO,
    select_dataset_lines,
    parse_readings,
    extract_readings,
    extract_truth,
)
from wearline.sources.stores import PARTITION_COLUMN, MultiTableStore


def report_drift(
    lines: DataFrame, readings: DataFrame, output_path: str, layout: Layout = ENGINES
) -> DataFrame:
    """Compare each delivery's combined train and test lines against the train split of the raw ``readings``.

    Returns one row per delivery and measure, and publishes a rounded ``report`` and a ``summary`` for each delivery.
    """
    spark = lines.sparkSession
    baseline = filter_splits(clean_readings(readings, layout), TRAIN, layout=layout)
    valid_readings = extract_readings(ensure_parallelism(lines), layout).filter(
        "rejected_because IS NULL"
    )
    # Add a null placeholder row per delivery, so that deliveries with no valid lines still get a report.
    delivery_readings = valid_readings.unionByName(
        lines.select(DELIVERY_ID_COLUMN).distinct(), allowMissingColumns=True
    )
    report = materialize(
        drift.report_each(
            baseline, delivery_readings, layout.measures, DELIVERY_ID_COLUMN
        )
    )
    rounded_report = report.withColumns(
        to_column_map(
            {
                metric: f"bround({metric}, {REPORT_DECIMALS})"
                for metric in ("psi", "ks")
            },
            edges=f"transform(edges, edge -> bround(edge, {REPORT_DECIMALS}))",
        )
    )
    store = MultiTableStore(spark, output_path, DELIVERY_ID_COLUMN)
    with store.publish() as folder:
        for name, df in (
            ("report", rounded_report),
            ("summary", drift.summarize(report, [DELIVERY_ID_COLUMN])),
        ):
            store.divided(df).write.partitionBy(PARTITION_COLUMN).json(
                f"{folder}/{name}"
            )
    return report


def evaluate(
    lines: DataFrame, model_path: str, output_path: str, file_layout: Layout = ENGINES
) -> DataFrame:
    """Label and score every delivery's test files with a saved model (see ``load_model``), without refitting.

    Publishes each delivery's ``features`` and ``predictions`` as CSV and its ``metrics`` as JSON. Returns the
    predictions read back from CSV, joined with their ``delivery_rmse``.
    """
    spark = lines.sparkSession
    model = within(load_model(spark, model_path), DELIVERY_ID_COLUMN, LINE_NO)
    layout = get_feature_selector(model).layout
    n_feature_stages = model.stages.index(get_feature_selector(model)) + 1
    parsed = parse_readings(
        select_dataset_lines(ensure_parallelism(lines), TEST, layout=file_layout),
        file_layout,
    )
    test_readings = (
        materialize(parsed.drop("line"))
        .filter("rejected_because IS NULL")
        .withColumnRenamed("dataset", layout.split)
    )
    labelled = with_labels(
        select_model_columns(test_readings, layout),
        extract_truth(lines, file_layout),
        layout,
    )

    features = materialize(
        PipelineModel(model.stages[:n_feature_stages]).transform(labelled)
    )
    predictions = materialize(
        PipelineModel(model.stages[n_feature_stages:])
        .transform(features)
        .drop(FEATURES)
    )
    error_metrics = regression_metrics(predictions, [DELIVERY_ID_COLUMN], layout)
    metrics = materialize(
        lines.select(DELIVERY_ID_COLUMN)
        .distinct()
        .join(error_metrics, DELIVERY_ID_COLUMN, "left")
        .fillna(0, "n_rows")
    )
    rmse_lookup = SkewAwareLookup(
        metrics.select(DELIVERY_ID_COLUMN, *to_aliased_columns(delivery_rmse="rmse")),
        [DELIVERY_ID_COLUMN],
    )

    store = MultiTableStore(spark, output_path, DELIVERY_ID_COLUMN)
    with store.publish() as folder:
        run_concurrently(
            spark,
            [
                lambda: write_csv(
                    store.divided(features), f"{folder}/features", [PARTITION_COLUMN]
                ),
                lambda: write_csv(
                    store.divided(predictions),
                    f"{folder}/predictions",
                    [PARTITION_COLUMN],
                ),
                lambda: store.divided(metrics)
                .write.partitionBy(PARTITION_COLUMN)
                .json(f"{folder}/metrics", ignoreNullFields=False),
            ],
        )
    return rmse_lookup.attach(
        read_back_csv(spark, f"{folder}/predictions", predictions.schema).drop(
            PARTITION_COLUMN
        ),
        LINE_NO,
    )
