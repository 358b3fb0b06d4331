"""How sensors relate to remaining life. Inputs are valid training readings (see ``readings.get_valid_readings``)."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from wearline.functions.sql import array, ident, literal, to_aliased_columns, pearson
from wearline.layout import ENGINES, Layout
from wearline.operators.columns import unpivot_columns, union_by_name, with_column_names
from wearline.operators.labels import label_run_to_failure
from wearline.operators.normalization import SUFFIX, RegimeStatistics
from wearline.operators.profiling import histograms
from wearline.operators.temporal import rolling_statistics


def life_histograms(
    train_df: DataFrame, bins: int = 10, layout: Layout = ENGINES
) -> DataFrame:
    """Compute histograms of ``lifetime`` (one value per unit) and the target (one per reading), keyed by ``quantity``."""
    lifetimes = train_df.groupBy(*layout.unit_key).agg(
        *to_aliased_columns(value=f"max({ident(layout.cycle)})")
    )
    labelled = label_run_to_failure(train_df, layout)
    values = union_by_name(
        [
            lifetimes.select(*to_aliased_columns(quantity="'lifetime'"), "value"),
            labelled.select(
                *to_aliased_columns(
                    quantity=literal(layout.target), value=ident(layout.target)
                )
            ),
        ]
    )
    return histograms(values, ["quantity"], bins)


def trend_life_correlation(
    train_df: DataFrame, window_size: int = 20, layout: Layout = ENGINES
) -> DataFrame:
    """Correlate each sensor's value, rolling mean and rolling slope with remaining life, per regime."""
    mean_col = f"rmean{window_size}"
    slope_col = f"rslope{window_size}"
    valid_col = f"rslope{window_size}_valid"
    keep_cols = [layout.regime, layout.target, *layout.sensors]
    trends = rolling_statistics(
        label_run_to_failure(train_df, layout),
        layout.sensors,
        [mean_col, slope_col, valid_col],
        keep_cols,
        layout,
    )
    exploded = trends.selectExpr(
        "*", f"posexplode({array(map(ident, layout.sensors))}) AS (sensor, level)"
    )
    per_sensor = exploded.select(
        layout.regime,
        "sensor",
        "level",
        *to_aliased_columns(
            mean=f"{mean_col}[sensor]",
            slope=f"IF({valid_col}[sensor] = 1, {slope_col}[sensor], NULL)",
            life=ident(layout.target),
        ),
    )
    correlation_exprs = {
        f"r_{name}": pearson(name, "life") for name in ("level", "mean", "slope")
    }
    correlations = per_sensor.groupBy(layout.regime, "sensor").agg(
        *to_aliased_columns(n_slopes="count(slope)", **correlation_exprs)
    )
    return with_column_names(correlations, layout.sensors, "sensor")


def degradation_curves(train_df: DataFrame, layout: Layout = ENGINES) -> DataFrame:
    """Return the z-score mean, standard deviation and contributing unit count per regime, sensor and remaining life."""
    group_cols = [layout.regime, layout.target]
    labelled = label_run_to_failure(train_df, layout)
    z_scores = RegimeStatistics.fit(train_df, replace(layout, settings=())).apply(
        labelled, layout.record
    )
    # Deduplicate units before unpivoting, to aggregate one narrow row per reading instead of one per reading and sensor.
    unit_coverage = labelled.groupBy(
        *dict.fromkeys([*group_cols, *layout.unit_key])
    ).agg(
        *to_aliased_columns(
            {
                sensor: f"bool_or({ident(sensor)} IS NOT NULL)"
                for sensor in layout.sensors
            }
        )
    )
    unpivoted = union_by_name(
        [
            unpivot_columns(
                z_scores,
                group_cols,
                [sensor + SUFFIX for sensor in layout.sensors],
                "sensor",
            ),
            unpivot_columns(
                unit_coverage, group_cols, layout.sensors, "sensor"
            ).withColumnRenamed("value", "unit_has_value"),
        ]
    )
    curves = unpivoted.groupBy(layout.regime, "sensor", layout.target).agg(
        *to_aliased_columns(
            n_values="count(value)",
            n_units="count_if(unit_has_value)",
            mean_z="avg(value)",
            std_z="stddev_samp(value)",
        )
    )
    return with_column_names(curves.filter("n_values > 0"), layout.sensors, "sensor")
