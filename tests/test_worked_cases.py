"""Query tests against hand-computed results, using small datasets with nulls, ties and boundary values."""

from __future__ import annotations

import math
from datetime import timedelta
from typing import NamedTuple

import pytest

from tests import fleets
from tests.compare import assert_same_rows, of, run_queries_concurrently
from wearline.layout import ENGINES
from wearline.queries import drift, exchange, exploration, features, history, quality

NAN = math.nan
ROOT_HALF = 0.5**0.5
COLUMNS = ENGINES.reading_columns


class Case(NamedTuple):
    """A query test case: input tables, output columns to compare, expected rows and a filter on the result."""

    tables: dict[str, list[dict]]
    columns: str
    expected: list[tuple]
    where: str = "true"


def readings(*rows):
    """Build telemetry from (split, subset, unit, cycle[, sensor_2]) rows. IDs start at 1; other measures are null."""
    return {
        "telemetry": fleets.stored(
            [dict(zip([*ENGINES.reading_key, "sensor_2"], row)) for row in rows]
        )
    }


def make_series(split, subset, unit, values):
    return [
        (split, subset, unit, cycle, value) for cycle, value in enumerate(values, 1)
    ]


def predictions(*rows):
    """Build past_predictions from (run, subset, unit, cycle, label, prediction, scoring day) rows."""
    columns = ("run_id", "subset", "unit_number", "time_in_cycles", "rul", "prediction")
    records = [
        dict(
            zip(columns, row), split=" Test", scored_at=fleets.START + timedelta(row[6])
        )
        for row in rows
    ]
    return {"past_predictions": records}


def trials(run_id, candidate, fold_rmses, day=0):
    common_fields = {
        "run_id": run_id,
        "model": "m",
        "candidate": candidate,
        "finished_at": fleets.START + timedelta(day),
    }
    return [
        {**common_fields, "fold": fold, "rmse": rmse}
        for fold, rmse in enumerate(fold_rmses, 1)
    ]


def make_delivery_tables(*deliveries):
    return {
        "fleet_lines": [
            line
            for pair in enumerate(deliveries, 1)
            for line in fleets.make_file_lines(*pair)
        ]
    }


def make_upload_tables(*contents):
    return {"upload_files": fleets.make_uploads(list(contents))}


def documents(*bodies):
    return {
        "fleet_documents": fleets.documents({"telemetry": [], "rul_truth": []}, bodies)
    }


CASES = {
    quality.check_domains: Case(
        readings(
            ("train", "FD001"),
            *[(" TEST", "fd001")] * 6,
            (None, None),
            ("train", "FD005"),
        ),
        "dataset, column_name, bad_value, n_rows, sample_ids",
        [
            ("test", "split", " TEST", 6, [2, 3, 4, 5, 6]),
            ("test", "subset", "fd001", 6, [2, 3, 4, 5, 6]),
            ("other", "split", None, 1, [8]),
            ("other", "subset", None, 1, [8]),
            ("train", "subset", "FD005", 1, [9]),
        ],
    ),
    quality.check_unique_key: Case(
        readings(
            ("train", "A", 1, None, None),
            ("TRAIN", "A", 1, None, NAN),
            ("train", "A", 1, None, 5.0),
            ("train", "a", 1, None, 5.0),
            ("test", "A", 1, None, 5.0),
            ("x", "A", 1, 1),
            ("x", "A", 1, 1),
        ),
        "record_id, copy_no, n_copies, n_versions",
        [(1, 1, 3, 2), (2, 2, 3, 2), (3, 3, 3, 2)],
    ),
    quality.check_truth: Case(
        readings(
            *make_series("test", "A", 1, [0, 0]),
            ("test", None, 2, 1),
            ("test", "A", 3, 1),
            ("train", "A", 4, 1),
        )
        | {
            "rul_truth": [
                dict(zip(("subset", "unit_number", "rul"), row))
                for row in [("a", 1, 5), (None, 2, None), (None, 2, -1), ("A", 3, 0)]
            ]
        },
        "subset, unit_number, problem, n_test_rows, n_truth_rows",
        [
            ("A", 1, "missing_truth", 2, 0),
            ("a", 1, "orphan_truth", 0, 1),
            *(
                (None, 2, problem, 1, 2)
                for problem in ("repeated_truth", "null_rul", "negative_rul")
            ),
        ],
    ),
    quality.check_delivery_volume: Case(
        make_delivery_tables(
            {
                "train_FD001.txt": ["1 1", "1 1", " \t"],
                "test_FD002.txt": ["x"],
                "RUL_FD001.txt": ["5"],
            },
            {
                "train_FD001.txt": [""],
                "TEST_FD001.txt": ["1 1"],
                "RUL_FD001.txt": ["5"],
            },
        ),
        "delivery_id, dataset, n_lines, severity, status",
        [
            (1, "train", 2, "ok", "WARN"),
            (1, "test", 0, "warning", "WARN"),
            (1, "truth", 1, "ok", "WARN"),
            (2, "train", 0, "error", "FAIL"),
            (2, "test", 0, "error", "FAIL"),
            (2, "truth", 1, "ok", "FAIL"),
        ],
        "subset = 'FD001'",
    ),
    quality.check_upload_schema: Case(
        make_upload_tables(
            fleets.format_upload_text(
                [{"unit_number": " 7 ", "ops_1": "NaN", "ops_2": "1e3"}]
            ),
            fleets.format_upload_text(
                [{"time_in_cycles": "2.0", "sensor_3": "ERR"}], "\t"
            ),
            fleets.format_upload_text([], ",", COLUMNS[::-1]),
            fleets.format_upload_text([], ",", ["note", *COLUMNS[::-1]]),
            "",
        ),
        "upload_id, missing_columns, n_extra, misordered, mistyped_columns, passed",
        [
            (1, [], 0, False, [], True),
            (2, [], 0, False, ["time_in_cycles", "sensor_3"], False),
            (3, [], 0, True, [], False),
            (4, [], 1, False, [], True),
            (5, COLUMNS, 0, False, [], False),
        ],
    ),
    quality.validate_against_manifest: Case(
        documents(
            '{"split": "train", "unit_number": 12.0, "ops_1": 1e400, "subset": null, "Subset": []}',
            *['{"split": " TRAIN", "unit_number": 1, "unit_number": "1"}'] * 6,
            '{"unit_number": 1.5}',
        ),
        "column_name, expected_dtype, n_values, n_mistyped, sample_ids, finding, passed",
        [
            ("unit_number", "int", 7, 6, [2, 3, 4, 5, 6], "mistyped", False),
            ("ops_1", "float", 1, 1, [1], "mistyped", False),
            ("subset", "string", 0, 0, [], "missing", False),
            ("Subset", None, 1, 0, [], "extra", False),
            ("split", "string", 7, 0, [], "ok", False),
        ],
        "dataset = 'train' AND (n_values > 0 OR column_name = 'subset')",
    ),
    exploration.column_profile: Case(
        readings(
            *make_series("train", " a", 1, [1.0, 1.0, math.inf, NAN, None]),
            ("train", None, 1, 1, 9.0),
        ),
        "subset, column_name, dtype, n_rows, n_missing, n_distinct, all_missing, any_missing",
        [
            ("A", "unit_number", "int", 5, 0, 1, False, False),
            ("A", "sensor_2", "float", 5, 2, 2, False, True),
            ("A", "sensor_17", "int", 5, 5, 0, True, True),
        ],
        "column_name IN ('unit_number', 'sensor_2', 'sensor_17')",
    ),
    exploration.duplicate_rows: Case(
        readings(
            *(("train", "A", 1, 1, value) for value in (None, NAN, None, 2.0)),
            ("Train", "A", 1, 1, 2.0),
            (),
            (),
        ),
        "dataset, n_rows, n_distinct, n_duplicates, n_repeated_groups, max_copies",
        [("train", 5, 3, 2, 1, 3), ("other", 2, 1, 1, 1, 2)],
    ),
    exploration.fleet_census: Case(
        readings(
            ("train", "b", 1, 9),
            ("train", "B", 1, 9),
            ("train", "A", 1, 2),
            ("train", "A", 2, 3),
            ("test", "A", 1, 4),
            ("train", "A", 3, None),
        ),
        "split, subset, n_rows, n_units, n_unit_numbers, max_cycle, size_rank",
        [
            ("train", "A", 2, 2, 2, 3, 1),
            ("train", "B", 2, 1, 1, 9, 2),
            ("train", "all", 4, 3, 2, 9, None),
            ("test", "A", 1, 1, 1, 4, 1),
            ("test", "all", 1, 1, 1, 4, None),
            ("all", "all", 5, 4, 2, 9, None),
        ],
    ),
    exploration.profile_raw_files: Case(
        make_delivery_tables(
            {
                "train_FD001.txt": [
                    "1 1 0.5 7",
                    "1\t1 5e-1 7.0 ",
                    "",
                    "1 2 0.5 ERR",
                    "1.0 3",
                    " ".join(["1"] * 27),
                ],
                "RUL_FD001.txt": ["5"],
            }
        ),
        "file_name, n_rows, n_rejected, n_units, n_duplicates, incomplete_columns, constant_columns",
        [
            (
                "train_FD001.txt",
                3,
                2,
                1,
                1,
                ENGINES.measures[1:],
                ["unit_number", "ops_1", "ops_2"],
            )
        ],
    ),
    exploration.unit_trajectories: Case(
        readings(
            ("test", "A", 1, 1, 0.0),
            *(("train", "A", unit, 1, unit) for unit in range(9, 3, -1)),
            ("train", "a", 9, 1, NAN),
        ),
        "record_id, unit_number, unit_rank, reading",
        [
            (2, 9, 1, 9.0),
            (3, 8, 2, 8.0),
            (4, 7, 3, 7.0),
            (5, 6, 4, 6.0),
            (6, 5, 5, 5.0),
            (8, 9, 1, None),
        ],
        "sensor = 'sensor_2'",
    ),
    # A is quadratic, so the slopes of its three full windows rise linearly. In B, level and mean both fall linearly.
    exploration.trend_life_correlation: Case(
        readings(
            *make_series("train", "A", 1, [cycle**2 for cycle in range(22)]),
            *make_series("train", "B", 1, [6, 4, 2]),
            *make_series("train", "C", 1, [0.1] * 21),
        ),
        "subset, n_slopes, r_slope, IF(subset = 'A', NULL, r_level), IF(subset = 'A', NULL, r_mean)",
        [
            ("A", 3, -1.0, None, None),
            ("B", 0, None, 1.0, 1.0),
            ("C", 2, None, None, None),
        ],
        "sensor = 'sensor_2'",
    ),
    exploration.degradation_curves: Case(
        readings(
            *make_series("train", "A", 1, [1, None, 3]),
            ("train", "A", 2, 1, 2),
            *[("train", "B", 1, 1, 7)] * 2,
        ),
        "subset, sensor, rul, n_values, n_units, mean_z, std_z",
        [
            ("A", "sensor_2", 2, 1, 1, -1.0, None),
            ("A", "sensor_2", 0, 2, 2, 0.5, ROOT_HALF),
            ("B", "sensor_2", 0, 2, 1, 0.0, 0.0),
        ],
    ),
    exchange.document_field_census: Case(
        documents(
            '{"RUL": 1, "rul": null}',
            '{"RUL": 2, "\\u0052UL": "2", "split": 5}',
            '{"split": " Test"}',
            "[]",
            '{"RUL"',
        ),
        "route, field_name, n_documents, n_present, n_filled, n_numbers, n_strings, kept",
        [
            ("truth", "RUL", 2, 2, 2, 1, 1, True),
            ("truth", "rul", 2, 1, 0, 0, 0, False),
            ("truth", "split", 2, 1, 1, 1, 0, True),
            ("test", "split", 1, 1, 1, 0, 1, True),
        ],
    ),
    exchange.label_raw_test_files: Case(
        make_delivery_tables(
            {
                "test_FD001.txt": ["1 5", "1 2", "2 1", "3 1", "4 1", "1 x"],
                "RUL_FD001.txt": ["10 ", "", "n/a", "-3"],
            },
            {"test_FD001.txt": ["1 9"]},
        ),
        "delivery_id, line_no, truth, rul",
        [
            (1, 1, 10, 10),
            (1, 2, 10, 13),
            (1, 3, None, None),
            (1, 4, -3, -3),
            (1, 5, None, None),
            (2, 1, None, None),
        ],
    ),
    features.constant_columns: Case(
        readings(
            *make_series("train", "A", 1, [5, 5]),
            *make_series("train", "B", 1, [5, None]),
            *make_series("train", "C", 1, [NAN, None]),
            ("train", None, 1, 1, 5),
            ("test", "A", 1, 1, 6),
        ),
        "measure, verdict, constant_in",
        [
            ("sensor_2", "partly_constant", ["A", "C"]),
            ("sensor_3", "constant", ["A", "B", "C"]),
        ],
        "measure IN ('sensor_2', 'sensor_3')",
    ),
    features.sensor_differences: Case(
        readings(
            *(
                ("train", "A", 1, *pair)
                for pair in [(9, 10.0), (1, 1.0), (1, 4.0), (10, NAN), (11, 5.0)]
            ),
            ("test", "A", 1, 2, 8.0),
        ),
        "record_id, sensor_2_diff",
        [(1, 6.0), (2, 0.0), (3, 3.0), (4, 0.0), (5, 0.0), (6, 0.0)],
    ),
    features.normalize_uploads: Case(
        readings(*make_series("train", "A", 1, [0, 4]), ("train", None, 1, 1, 2))
        | make_upload_tables(
            fleets.format_upload_text(
                [
                    *(
                        {"subset": subset, "sensor_2": 6, "sensor_3": 1}
                        for subset in (" a", None, "Z")
                    ),
                    {"subset": "A"},
                ]
            ),
            fleets.format_upload_text([{"subset": "A"}], ",", COLUMNS[1:]),
        ),
        "upload_id, row_no, subset, used_global, sensor_2_zn, sensor_3_zn",
        [
            (1, 1, "A", False, 2**0.5, None),
            (1, 2, None, False, 4.0, None),
            (1, 3, "Z", True, 2.0, None),
            (1, 4, "A", False, None, None),
        ],
    ),
    features.pooled_label_inflation: Case(
        readings(
            *make_series("train", "A", 1, [0, 0]),
            *make_series("train", "B", 1, [0] * 5),
            *make_series("train", "A", 2, [0] * 4),
        ),
        "subset, n_units, n_inflated_units, n_rows, n_inflated_rows, mean_excess, max_excess",
        [("A", 2, 1, 6, 2, 1.0, 3), ("B", 1, 0, 5, 0, 0.0, 0)],
    ),
    # The train decile edges are 0, 1, ..., 10, so the last bin holds 2/11. The only in-range value falls in that bin.
    drift.upload_drift: Case(
        readings(*make_series("train", "A", 1, range(11)))
        | make_upload_tables("sensor_2,sensor_3\n10,ERR\n10.5,\n"),
        "measure, n_values, psi",
        [
            (
                "sensor_2",
                2,
                9 / 11 * math.log(11 / 2) + 9 * (1e-6 - 1 / 11) * math.log(11e-6),
            ),
            ("sensor_3", 0, 0.0),
        ],
        "measure IN ('sensor_2', 'sensor_3')",
    ),
    # In A, the KS statistic is exactly at the 0.2 threshold, and all in-range values fall in one bin.
    drift.drift_summary_by_subset: Case(
        readings(
            *make_series("train", "A", 1, [1]),
            *make_series("test", "A", 1, [1, 1, 1, 1, 2]),
            *make_series("test", "B", 1, [1]),
            *make_series("train", "C", 1, [0, 1]),
            *make_series("test", "C", 1, [1]),
            ("test", None, 1, 1, 1),
        ),
        "subset, checked_features, n_warn, n_drift, status",
        [("A", 24, 0, 0, "PASS"), ("B", 24, 1, 0, "WARN"), ("C", 24, 0, 1, "FAIL")],
    ),
    # For the second delivery, the largest ECDF difference occurs just below its only value.
    drift.delivery_drift: Case(
        readings(*make_series("train", "A", 1, [1, 2, 3, 4]))
        | make_delivery_tables(
            {
                "train_FD001.txt": ["1 1 0 0 0 0 1", "1 1 0 0 0 0 2"],
                "test_FD004.txt": ["1 1 0 0 0 0 3", "1 1 0 0 0 0 4"],
            },
            {"test_FD001.txt": ["1 1 0 0 0 0 3.5", "x 1 0 0 0 0 1"]},
            {"notes.md": ["1 1 0 0 0 0 1"]},
        ),
        "delivery_id, n_values, ks, level",
        [(1, 4, 0.0, "OK"), (2, 1, 0.75, "DRIFT"), (3, 0, 1.0, "DRIFT")],
        "measure = 'sensor_2'",
    ),
    history.last_cycle_errors: Case(
        predictions(
            (1, "A", 1, 9, 5, NAN, 0),
            (1, "A", 1, 8, 5, 1.0, 0),
            (1, "A", 1, 8, 5, 9.0, 1),
            (1, "A", 1, 8, 5, 8.0, 1),
            (1, "A", 2, 1, 5, 2.0, 0),
            (1, "B", 1, 1, 5, 9.0, 0),
            (1, "B", 2, 1, None, 9.0, 0),
            (2, "A", 1, 1, 0, 0.0, 0),
        ),
        "run_id, subset, unit_number, last_cycle, error, miss_rank",
        [
            (1, "B", 1, 1, 4.0, 1),
            (1, "A", 1, 8, 3.0, 2),
            (1, "A", 2, 1, -3.0, 3),
            (2, "A", 1, 1, 0.0, 1),
        ],
    ),
    history.units_nearest_failure: Case(
        predictions(
            *((1, "A", unit, 1, None, 7.0, 0) for unit in range(1, 22)),
            (1, "a", 21, 2, None, -9.0, 0),
            (2, "A", 21, 2, None, -1.0, 0),
            (3, "A", 21, 3, None, None, 0),
        ),
        "urgency, unit_number, prediction, run_id",
        [(1, 21, -1.0, 2), *((unit + 1, unit, 7.0, 1) for unit in range(1, 20))],
    ),
    history.cv_versus_holdout: Case(
        predictions(
            (1, None, 1, 1, 5, 6.0, 0),
            (1, "A", 1, 2, 5, 12.0, 0),
            (1, "A", 1, 3, 5, NAN, 0),
            (2, "A", 1, 1, 5, 2.0, 0),
        )
        | {
            "cv_trials": [
                *trials(1, 1, [1.0] * 5),
                *trials(1, 1, [NAN], day=1),
                *trials(1, 2, [1.0, 2.0, 2.0, 2.0, 3.0]),
                *trials(2, 1, [0.0] * 5),
                *trials(3, 1, [4.0] * 5),
                *trials(4, 1, [4.0] * 4),
            ]
        },
        "run_id, cv_rmse_mean, n_test, test_rmse, rmse_ratio",
        [(1, 2.0, 2, 5.0, 2.5), (2, 0.0, 1, 3.0, None), (3, 4.0, 0, None, None)],
    ),
    history.errors_by_remaining_life: Case(
        predictions(
            *(
                (1, "A", 1, 1, *pair, 0)
                for pair in [
                    (0, 1.0),
                    (24, 17.0),
                    (25, 25.0),
                    (-1, 1.0),
                    (None, 1.0),
                    (3, None),
                ]
            )
        ),
        "band_start, n_rows, mae, rmse, bias, late_share",
        [
            (-25, 1, 2.0, 2.0, 2.0, 1.0),
            (0, 2, 4.0, 5.0, -3.0, 0.5),
            (25, 1, 0.0, 0.0, 0.0, 0.0),
        ],
    ),
}


@pytest.fixture(scope="module")
def started(request, spark, tmp_path_factory):
    data_dirs = {query: tmp_path_factory.mktemp("case") for query in CASES}

    def run_case(query):
        case = CASES[query]
        result_df = query(
            spark, fleets.write_data_folder(data_dirs[query], case.tables)
        ).filter(case.where)
        return [
            row[0] for row in result_df.selectExpr(f"struct({case.columns})").collect()
        ]

    yield from run_queries_concurrently(request, run_case)


@of(*CASES)
def test_query_matches_hand_computed_result(result, query):
    assert_same_rows(result, CASES[query].expected)
