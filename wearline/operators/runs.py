"""Reports on training runs, from their fold scores (trials) and their logged parameters, metrics and tags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wearline.functions.sql import (
    array,
    to_column_map,
    finite_or_null,
    literal,
    to_aliased_columns,
    parse_decimal,
    parse_integer,
)
from wearline.layout import ENGINES, Layout
from wearline.operators.folds import DEFAULT_FOLDS
from wearline.operators.metrics import ERROR_DECIMALS, RUN, regression_metrics
from wearline.plans.joins import SkewAwareLookup
from wearline.plans.segments import with_running_aggregates
from wearline.plans.staging import materialize

# Model families in tie-break order.
FAMILIES = ("random_forest", "adaboost", "boosted_trees", "boosted_trees_leafcap")
FIT_KEY = (RUN, "model", "candidate", "fold")

# A flat JSON object can be matched with a regex. This preserves numbers as written; a JSON parser would reformat them.
_JSON_SPACE = r"[ \t\n\r]*+"
_JSON_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_JSON_SCALAR = rf"{_JSON_STRING}|-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|true|false|null"
_JSON_MEMBER = (
    rf"({_JSON_STRING}){_JSON_SPACE}:{_JSON_SPACE}({_JSON_SCALAR}){_JSON_SPACE}"
)
_FLAT_OBJECT = rf"^{_JSON_SPACE}\{{{_JSON_SPACE}(?:{_JSON_MEMBER}(?:,{_JSON_SPACE}{_JSON_MEMBER})*+)?\}}{_JSON_SPACE}\z"


def candidate_scores(trials: DataFrame, n_folds: int = DEFAULT_FOLDS) -> DataFrame:
    """Return the mean RMSE (``score``) and ``params`` of each candidate whose latest fit succeeded on every fold."""
    # The max struct selects the latest fit, breaking ties by the lowest finite RMSE.
    latest_fold_rmses = (
        f"-max(IF(fold = {fold}, struct(finished_at, -{finite_or_null('rmse')} AS gain), NULL)).gain"
        for fold in range(1, n_folds + 1)
    )
    candidates = trials.groupBy(RUN, "model", "candidate").agg(
        *to_aliased_columns(
            score=f"({' + '.join(latest_fold_rmses)}) / {n_folds}", params="min(params)"
        )
    )
    return candidates.filter("score IS NOT NULL")


def leaderboards(
    trials: DataFrame, n_folds: int = DEFAULT_FOLDS, families: Sequence[str] = FAMILIES
) -> DataFrame:
    """Return the best candidate per run and model family, with the family's rank (``place``) in that run."""
    best = f"min(struct(round(score, {ERROR_DECIMALS}) AS score, candidate, params))"
    per_family = (
        candidate_scores(trials, n_folds)
        .groupBy(RUN, "model")
        .agg(*to_aliased_columns(best=best, n_candidates="count(*)"))
    )
    family_order = (
        f"nullif(array_position({array(map(literal, families))}, model), 0) NULLS LAST"
    )
    return per_family.select(
        RUN,
        "model",
        *to_aliased_columns(
            place=f"row_number() OVER (PARTITION BY {RUN} ORDER BY best.score, {family_order}, model)",
            best_candidate="best.candidate",
            best_mean_cv_rmse="best.score",
            best_params="best.params",
        ),
        "n_candidates",
    )


def infer_planned_fits(trials: DataFrame, n_folds: int = DEFAULT_FOLDS) -> DataFrame:
    """Infer the planned fits of a search with no saved plan: every fold of each candidate in ``trials``."""
    return (
        trials.select(*FIT_KEY[:-1])
        .distinct()
        .withColumns(to_column_map(fold=f"explode(sequence(1, {n_folds}))"))
    )


def search_progress(trials: DataFrame, planned_fits: DataFrame) -> DataFrame:
    """Count the done, failed and pending ``planned_fits`` per run and model family, with the best candidate score.

    A retried fit uses its latest outcome. A restarted search must run the failed and pending fits.
    """
    latest_trials = trials.groupBy(*FIT_KEY).agg(
        *to_aliased_columns(
            last=f"max(struct(finished_at, -{finite_or_null('rmse')} AS gain))"
        )
    )
    fits = (
        planned_fits.select(*FIT_KEY)
        .distinct()
        .join(latest_trials, list(FIT_KEY), "left")
    )
    candidates = fits.groupBy(*FIT_KEY[:-1]).agg(
        *to_aliased_columns(
            n_planned="count(*)",
            n_made="count(last)",
            n_done="count(last.gain)",
            score="IF(count(last.gain) = count(*), -avg(last.gain), NULL)",
            finished_at="max(last.finished_at)",
        )
    )
    return candidates.groupBy(RUN, "model").agg(
        *to_aliased_columns(
            n_candidates="count(*)",
            n_complete="count(score)",
            n_done="sum(n_done)",
            n_failed="sum(n_made - n_done)",
            n_pending="sum(n_planned - n_made)",
            best_mean_cv_rmse="min(score)",
            last_finished_at="max(finished_at)",
        )
    )


def hyperparameter_effects(trials: DataFrame) -> DataFrame:
    """Return the mean excess RMSE per family and parameter value, over the best fit of the same run, family and fold."""
    fold_key = [RUN, "model", "fold"]
    successful_trials = trials.filter(f"{finite_or_null('rmse')} IS NOT NULL")
    min_rmse_lookup = SkewAwareLookup(
        successful_trials.groupBy(*fold_key).agg(
            *to_aliased_columns(lowest="min(rmse)")
        ),
        fold_key,
    )
    fits = successful_trials.distinct().withColumns(
        to_column_map(fit="xxhash64(candidate, finished_at, rmse)")
    )
    per_run = (
        min_rmse_lookup.attach(fits, "fit")
        .groupBy(RUN, "model", "params")
        .agg(
            *to_aliased_columns(
                n_fits="count(*)",
                n_best="count_if(rmse = lowest)",
                excess="sum(rmse - lowest)",
            )
        )
    )

    names, values = (
        f"regexp_extract_all(params, {literal(_JSON_MEMBER)}, {group})"
        for group in (1, 2)
    )
    parsed_params = per_run.filter(f"params RLIKE {literal(_FLAT_OBJECT)}").withColumns(
        to_column_map(
            names=f"from_json('[' || array_join({names}, ',') || ']', 'array<string>')",
            texts=values,
        )
    )
    last_value = "element_at(texts, -INT(array_position(reverse(names), param_name)))"
    exploded_params = parsed_params.withColumns(
        to_column_map(param_name="explode(array_distinct(names))")
    ).withColumns(
        to_column_map(
            param_value=f"regexp_replace({last_value}, {literal(r'^"|"\z')}, '')"
        )
    )
    return exploded_params.groupBy("model", "param_name", "param_value").agg(
        *to_aliased_columns(
            n_fits="sum(n_fits)",
            n_runs=f"count(DISTINCT {RUN})",
            n_best="sum(n_best)",
            mean_excess="sum(excess) / sum(n_fits)",
        )
    )


def latest_entries(run_log: DataFrame) -> DataFrame:
    """Return the latest ``entry_value`` per run, model family, kind and entry name."""
    latest_value = to_aliased_columns(
        entry_value="max(struct(logged_at, entry_value)).entry_value"
    )
    return run_log.groupBy(RUN, "model", "kind", "entry_name").agg(*latest_value)


def run_history(run_log: DataFrame) -> DataFrame:
    """Return each run's latest status, training set size and test errors, and whether it beat all earlier runs."""

    def latest_value_sql(kind: str, name: str) -> str:
        is_entry = f"model IS NULL AND kind = '{kind}' AND entry_name = '{name}'"
        return f"max(IF({is_entry}, struct(logged_at, entry_value), NULL)).entry_value"

    runs = run_log.groupBy(RUN).agg(
        *to_aliased_columns(
            started_at="min(logged_at)",
            last_logged_at="max(logged_at)",
            n_models="count(DISTINCT model)",
            status=latest_value_sql("tag", "status"),
            train_rows=parse_integer(latest_value_sql("param", "train_rows")),
            test_mae=finite_or_null(
                parse_decimal(latest_value_sql("metric", "test_mae"))
            ),
            test_rmse=finite_or_null(
                parse_decimal(latest_value_sql("metric", "test_rmse"))
            ),
        )
    )
    with_previous_best = with_running_aggregates(
        materialize(runs),
        [],
        ["started_at", RUN],
        {"best_earlier_rmse": ("min", "test_rmse")},
    )
    return with_previous_best.withColumns(
        to_column_map(
            is_record="coalesce(test_rmse < best_earlier_rmse, test_rmse IS NOT NULL)"
        )
    )


def cv_versus_holdout(
    trials: DataFrame,
    test_predictions: DataFrame,
    n_folds: int = DEFAULT_FOLDS,
    layout: Layout = ENGINES,
) -> DataFrame:
    """Compare each run's test RMSE with its best cross-validation RMSE. A ratio well above 1 means CV is optimistic."""
    best_cv_scores = (
        candidate_scores(trials, n_folds)
        .groupBy(RUN)
        .agg(*to_aliased_columns(cv_rmse_mean="min(score)"))
    )
    return best_cv_scores.join(
        regression_metrics(test_predictions, [RUN], layout), RUN, "full"
    ).select(
        RUN,
        "cv_rmse_mean",
        *to_aliased_columns(
            n_test="coalesce(n_rows, 0)",
            test_rmse="rmse",
            rmse_ratio="try_divide(rmse, cv_rmse_mean)",
        ),
    )
