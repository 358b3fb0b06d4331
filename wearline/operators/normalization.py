"""Z-score normalization per operating regime and detection of constant measures. Inputs are cleaned readings."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast

from wearline.functions.sql import (
    to_column_map,
    finite_or_null,
    ident,
    literal,
    to_aliased_columns,
    is_in,
)
from wearline.layout import ENGINES, Layout
from wearline.operators.columns import aggregate_per_column, union_by_name
from wearline.plans.joins import SkewAwareLookup, null_safe_join
from wearline.plans.staging import materialize

GLOBAL = "_GLOBAL_"
SUFFIX = "_zn"

# Aggregates of a measure's ``value``. They merge without loss of accuracy, so they can be used as streaming state.
MOMENTS = {
    "n_values": "count(value)",
    "mean": "avg(value)",
    "squares": "regr_sxx(value, value)",
    "min_value": "min(value)",
    "max_value": "max(value)",
}
# Floating-point error gives a constant measure an inexact mean and a near-zero standard deviation, which would inflate
# its z-scores. Comparing min and max detects that case exactly.
SCALE_EXPRESSIONS = {
    "mean": "IF(min_value = max_value, min_value, mean)",
    "std": "IF(min_value < max_value AND squares > 0, sqrt(squares / (n_values - 1)), 1D)",
}
_IS_CONSTANT = "(n_values = 0 OR (n_values = n_rows AND min_value = max_value))"


def regime_moments(df: DataFrame, layout: Layout = ENGINES) -> DataFrame:
    """Materialize ``n_rows`` and the ``MOMENTS`` per regime and measure in one pass. Null is treated as a regime."""
    agg_exprs = {"n_rows": "count(*)", **MOMENTS}
    return materialize(
        aggregate_per_column(df, [layout.regime], layout.measures, "measure", agg_exprs)
    )


class RegimeStatistics:
    """Per-regime and global mean and standard deviation of each measure.

    ``table`` has ``is_global``, the regime, ``measure``, ``n_values``, ``mean`` and ``std``. It stays a DataFrame
    because regime cardinality is unbounded in dirty data.
    """

    def __init__(self, table: DataFrame, measures: Sequence[str], regime: str) -> None:
        self.table = table
        self.measures = list(measures)
        self.regime = regime

    @classmethod
    def fit(cls, train_df: DataFrame, layout: Layout = ENGINES) -> RegimeStatistics:
        return cls.from_moments(regime_moments(train_df, layout), layout)

    @classmethod
    def from_moments(
        cls, moments_df: DataFrame, layout: Layout = ENGINES
    ) -> RegimeStatistics:
        """Build statistics for the layout's measures from ``regime_moments``, merging regimes for the global ones."""
        regime_moments_df = moments_df.filter(is_in("measure", layout.measures)).drop(
            "n_rows"
        )
        # One row per measure, so it is small enough to broadcast.
        global_means_df = regime_moments_df.groupBy("measure").agg(
            *to_aliased_columns(
                centre="try_divide(sum(n_values * mean), sum(n_values))"
            )
        )
        global_moments_df = (
            union_by_name(
                [
                    regime_moments_df.join(broadcast(global_means_df), "measure"),
                    _build_measures_df(moments_df.sparkSession, layout),
                ]
            )
            .groupBy("measure")
            .agg(
                *to_aliased_columns(
                    n_values="coalesce(sum(n_values), 0)",
                    mean="max(centre)",
                    squares="sum(squares + n_values * pow(mean - centre, 2))",
                    min_value="min(min_value)",
                    max_value="max(max_value)",
                )
            )
            .withColumns(
                to_column_map({layout.regime: literal(GLOBAL)}, is_global="true")
            )
        )
        combined_df = regime_moments_df.withColumns(
            to_column_map(is_global="false")
        ).unionByName(global_moments_df)
        stats_df = combined_df.select(
            "is_global",
            layout.regime,
            "measure",
            "n_values",
            *to_aliased_columns(SCALE_EXPRESSIONS),
        )
        return cls(stats_df, layout.measures, layout.regime)

    def save(self, path: str) -> None:
        self.table.write.parquet(path)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, layout: Layout = ENGINES
    ) -> RegimeStatistics:
        regime_col = ident(layout.regime)
        schema = f"is_global boolean, {regime_col} string, measure string, n_values bigint, mean double, std double"
        return cls(
            spark.read.schema(schema).parquet(path), layout.measures, layout.regime
        )

    @cached_property
    def _lookups(self) -> tuple[SkewAwareLookup, Row]:
        """The per-regime lookup and the global row, each with ``_means`` and ``_stds`` arrays in measure order."""
        position_expr = f"array_position({literal(self.measures)}, measure)"
        # Treat overflowed moments as null so the z-scores of the training rows stay finite.
        mean_expr = f"nvl2({finite_or_null('std')}, {finite_or_null('mean')}, NULL)"
        sorted_stats_expr = f"sort_array(collect_list(struct({position_expr} AS place, {mean_expr} AS mean, std)))"
        grouped = self.table.filter(f"{position_expr} > 0").groupBy(
            *to_aliased_columns(_is_global="is_global"), self.regime
        )
        lookup = SkewAwareLookup(
            grouped.agg(
                *to_aliased_columns(
                    _means=f"{sorted_stats_expr}.mean", _stds=f"{sorted_stats_expr}.std"
                )
            ),
            ["_is_global", self.regime],
        )
        return lookup, lookup.table.filter("_is_global").first()

    def apply(self, df: DataFrame, row_id_col: str) -> DataFrame:
        """Add ``used_global`` and ``<measure>_zn``; see ``SkewAwareLookup.attach`` for how ``row_id_col`` is used.

        Only regimes unseen in training fall back to the global statistics. A known regime with no training values
        for a measure gets a null z-score for it.
        """
        regime_lookup, global_stats = self._lookups
        stats_exprs = {
            name: f"coalesce({name}, {literal(global_stats[name])})"
            for name in ("_means", "_stds")
        }
        z_score_exprs = {
            measure
            + SUFFIX: f"try_divide({ident(measure)} - get(_means, {index}), get(_stds, {index}))"
            for index, measure in enumerate(self.measures)
        }
        return (
            regime_lookup.attach(
                df.withColumns(to_column_map(_is_global="false")), row_id_col
            )
            .withColumns(to_column_map(stats_exprs, used_global="_means IS NULL"))
            .withColumns(to_column_map(z_score_exprs))
            .drop("_is_global", *stats_exprs)
        )


def _build_measures_df(spark: SparkSession, layout: Layout) -> DataFrame:
    return spark.sql(f"SELECT explode({literal(layout.measures)}) AS measure")


def unseen_regimes(
    train_df: DataFrame, test_df: DataFrame, layout: Layout = ENGINES
) -> DataFrame:
    """Report whether each test regime was seen in training and, if not, how many rows fall back to global stats."""
    test_regimes_df = test_df.groupBy(layout.regime).agg(
        *to_aliased_columns(
            n_rows="count(*)",
            n_units=f"count(DISTINCT {ident(layout.unit)})",
            first_loaded_at=f"min({ident(layout.loaded_at)})",
        )
    )
    train_regimes_df = (
        train_df.select(layout.regime)
        .distinct()
        .withColumns(to_column_map(trained="true"))
    )
    return null_safe_join(
        test_regimes_df, train_regimes_df, [layout.regime], "left"
    ).selectExpr(
        ident(layout.regime),
        "trained IS NOT NULL AS seen",
        "n_rows",
        "n_units",
        "IF(trained, 0, n_rows) AS n_fallback_rows",
        "first_loaded_at",
    )


def constant_measures(moments_df: DataFrame, layout: Layout = ENGINES) -> list[str]:
    """Return the measures with at most one distinct value, counting null, based on ``regime_moments``."""
    agg_cols = to_aliased_columns(
        n_rows="sum(n_rows)",
        n_values="sum(n_values)",
        min_value="min(min_value)",
        max_value="max(max_value)",
    )
    varying_measures = {
        row.measure
        for row in moments_df.groupBy("measure")
        .agg(*agg_cols)
        .filter(f"NOT {_IS_CONSTANT}")
        .collect()
    }
    return [name for name in layout.measures if name not in varying_measures]


def constancy_report(df: DataFrame, layout: Layout = ENGINES) -> DataFrame:
    """Classify each measure as ``constant``, ``partly_constant`` or ``varying``.

    ``constant_in`` lists the regimes in which the measure is constant.
    """
    agg_exprs = {
        "n_rows": "count(*)",
        **{name: MOMENTS[name] for name in ("n_values", "min_value", "max_value")},
    }
    regime_stats_df = aggregate_per_column(
        df, [layout.regime], layout.measures, "measure", agg_exprs
    )
    all_measures_df = union_by_name(
        [regime_stats_df, _build_measures_df(df.sparkSession, layout)]
    )
    global_stats_df = all_measures_df.groupBy("measure").agg(
        *to_aliased_columns(
            constant_in=f"sort_array(collect_list(IF({_IS_CONSTANT}, {ident(layout.regime)}, NULL)))",
            n_rows="sum(n_rows)",
            n_values="coalesce(sum(n_values), 0)",
            min_value="min(min_value)",
            max_value="max(max_value)",
        )
    )
    classification_expr = f"IF({_IS_CONSTANT}, 'constant', IF(size(constant_in) > 0, 'partly_constant', 'varying'))"
    return global_stats_df.select(
        "measure", *to_aliased_columns(verdict=classification_expr), "constant_in"
    )
