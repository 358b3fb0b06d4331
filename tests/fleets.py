"""Small fleet datasets for tests. All readings, files and documents are synthetic, as are their data quality issues."""

from __future__ import annotations

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from wearline.layout import ENGINES
from wearline.sources.tables import INTEGER_SENSORS, SCHEMAS

START = datetime(2025, 1, 6)
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_table(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write rows to Parquet using the declared schema of ``table_name``."""
    schema = pa.schema(
        (column, ARROW_TYPES[dtype])
        for column, dtype in map(str.split, SCHEMAS[table_name].split(", "))
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_data_folder(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write every declared table to ``folder``. Tables missing from ``tables`` are written empty."""
    for name in SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def make_engine_readings(
    rng: random.Random,
    split: str,
    subset: str,
    unit: int,
    lifetime: int,
    observed_cycles: int | None = None,
) -> list[dict]:
    """Generate readings for one engine, with sensor drift that increases toward end of life."""
    baseline = 10 * int(subset[-1])
    readings = []
    for cycle in range(1, (observed_cycles or lifetime) + 1):
        wear = math.exp((cycle - lifetime) / 15)
        row = {
            name: round(
                baseline + 100 * index + (index % 5) * wear + rng.gauss(0, 0.2), 2
            )
            for index, name in enumerate(ENGINES.measures)
        }
        row |= {name: round(row[name]) for name in INTEGER_SENSORS}
        row |= {
            "ops_1": rng.choice([0.0, 0.5, 2.0]),
            "ops_3": float(baseline),
            "sensor_16": 0.047,
        }
        row["sensor_12"] = row["sensor_7"] / 2
        readings.append(
            {
                "unit_number": unit,
                "time_in_cycles": cycle,
                **row,
                "subset": subset,
                "split": split,
            }
        )
    return readings


def stored(readings: list[dict], interval_hours: float = 2) -> list[dict]:
    """Add ingestion metadata (``record_id`` and ``loaded_at``) to each reading."""
    return [
        {
            "record_id": record_id,
            **row,
            "loaded_at": START + timedelta(hours=interval_hours * record_id),
        }
        for record_id, row in enumerate(readings, 1)
    ]


def make_valid_fleet(
    train_units: int = 3, test_units: int = 2, seed: int = 1
) -> dict[str, list[dict]]:
    """Generate telemetry and RUL ground truth that pass every check, with the given engine counts per subset."""
    rng = random.Random(seed)
    readings = []
    ground_truth = []
    for subset in ENGINES.known_regimes:
        for unit in range(1, train_units + 1):
            readings += make_engine_readings(
                rng, "train", subset, unit, rng.randint(30, 50)
            )
        for unit in range(1, test_units + 1):
            lifetime = rng.randint(35, 50)
            rul = rng.randint(1, 12)
            readings += make_engine_readings(
                rng, "test", subset, unit, lifetime, lifetime - rul
            )
            ground_truth.append({"subset": subset, "unit_number": unit, "rul": rul})
    return {"telemetry": stored(readings), "rul_truth": ground_truth}


def make_delivery_lines(delivery_id: int, fleet: dict[str, list[dict]]) -> list[dict]:
    """Serialize a fleet as the raw file lines of one delivery."""
    files = {}
    for row in fleet["telemetry"]:
        line = " ".join(str(row[name]) for name in ENGINES.reading_columns[:-2])
        files.setdefault(f"{row['split']}_{row['subset']}.txt", []).append(line)
    for row in fleet["rul_truth"]:
        files.setdefault(f"RUL_{row['subset']}.txt", []).append(f"{row['rul']} ")
    return make_file_lines(delivery_id, files)


def make_file_lines(delivery_id: int, files: dict[str, list[str]]) -> list[dict]:
    return [
        {
            "delivery_id": delivery_id,
            "file_name": file_name,
            "line_no": line_no,
            "line": line,
        }
        for file_name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]


def write_delivery_folder(folder: Path, lines: list[dict]) -> None:
    folder.mkdir(parents=True)
    for line in lines:
        with (folder / line["file_name"]).open("a") as file:
            file.write(line["line"] + "\n")


def documents(
    fleet: dict[str, list[dict]], extra_bodies: tuple[str, ...] = ()
) -> list[dict]:
    """Serialize a fleet's telemetry and ground truth as a single collection of JSON documents."""
    bodies = [
        json.dumps({name: row[name] for name in ENGINES.reading_columns})
        for row in fleet["telemetry"]
    ]
    for row in fleet["rul_truth"]:
        bodies.append(
            json.dumps(
                {
                    "0": row["rul"],
                    "subset": row["subset"],
                    "unit_number": row["unit_number"],
                }
            )
        )
    return [
        {"doc_id": doc_id, "inserted_at": START + timedelta(hours=doc_id), "body": body}
        for doc_id, body in enumerate([*bodies, *extra_bodies], 1)
    ]


def format_upload_text(
    readings: list[dict], separator: str = ",", columns: list[str] | None = None
) -> str:
    columns = columns or ENGINES.reading_columns
    lines = [
        columns,
        *(
            ["" if row.get(name) is None else str(row[name]) for name in columns]
            for row in readings
        ),
    ]
    return "".join(separator.join(line) + "\n" for line in lines)


def make_uploads(contents: list[str], first_id: int = 1) -> list[dict]:
    return [
        {
            "upload_id": upload_id,
            "file_name": "engines.csv",
            "received_at": START,
            "content": content,
        }
        for upload_id, content in enumerate(contents, first_id)
    ]


def make_dirty_fleet() -> dict[str, list[dict]]:
    """Generate all eight tables with every kind of data quality issue and with heavily skewed keys."""
    rng = random.Random(7)
    return {
        "telemetry": _make_dirty_telemetry(rng),
        "rul_truth": [
            dict(zip(("subset", "unit_number", "rul"), row))
            for row in [
                ("FD001", 1, 9),
                (" fd001", 1, 7),
                ("FD002", 1, None),
                ("FD003", 1, -2),
                ("FD004", 1, 5),
                ("FD004", 1, 5),
                ("FD004", 99, 3),
                (None, 1, 4),
                ("FD002", None, 8),
                ("FD007", 1, 11),
                ("FD002", 5, 0),
            ]
        ],
        "fleet_lines": _make_dirty_lines(rng),
        "fleet_documents": documents(
            make_valid_fleet(1, 1),
            (
                "",
                "[]",
                "12",
                "{}",
                '{"split": "train", "unit_number": 3',
                '{"split": " TEST\\t", "unit_number": 12.0}',
                '{"split": "train", "subset": 4, "unit_number": 1.5, "time_in_cycles": "7", "ops_1": "ERR", "ops_2": 1e2}',
                '{"split": "holdout", "subset": "FD001"}',
                '{"RUL": null, "rul": 5, "subset_id": " fd002", "note": "点検"}',
                '{"value": 7.0, "id": "FD003", "unit_number": 9223372036854775808}',
                '{"RUL": "9", "subset": "FD001"}',
                '{"split": "test", "split": "train", "sensor_2": true, "logger": {"split": "test"}, "spare": null}',
            ),
        ),
        "upload_files": _make_dirty_uploads(rng),
        "past_predictions": [
            {
                "run_id": rng.choice([1, 1, 1, 2, 3, 4]),
                "unit_number": rng.choice([None, *[1] * 20, *range(2, 40)]),
                "time_in_cycles": rng.choice([None, *range(1, 6)]),
                "subset": rng.choice(["FD001", "FD001", " fd001", "FD002", None]),
                "split": rng.choice(["test", "test", "test", "Test\t", "train", None]),
                "rul": rng.choice([None, 0, *range(5, 15)]),
                "prediction": rng.choice(
                    [None, math.nan, math.inf, *(step / 2 for step in range(-4, 30))]
                ),
                "scored_at": START + timedelta(days=rng.randint(0, 2)),
            }
            for _ in range(1500)
        ],
        "cv_trials": [
            {
                "run_id": rng.choice([1, 1, 2, 5]),
                "model": rng.choice(
                    ["random_forest", "adaboost", "boosted_trees", "Ridge"]
                ),
                "candidate": rng.randint(1, 3),
                "params": rng.choice(
                    [
                        '{"depth": null, "features": "sqrt"}',
                        '{"depth": 4, "rate": 0.1}',
                        '{"depth": [4]}',
                        "{}",
                        "depth=4",
                    ]
                ),
                "fold": rng.randint(0, 6),
                "rmse": rng.choice([None, math.nan, *[10.0] * 12, 10.5, 12.25]),
                "finished_at": START + timedelta(hours=rng.randint(0, 2)),
            }
            for _ in range(1200)
        ],
        "run_log": [
            {
                "run_id": rng.choice([1] * 40 + list(range(2, 90))),
                "model": rng.choice([None, None, None, "adaboost", "random_forest"]),
                **dict(
                    zip(
                        ("kind", "entry_name"),
                        rng.choice(
                            [
                                ("tag", "status"),
                                ("param", "train_rows"),
                                ("metric", "test_mae"),
                                ("metric", "test_rmse"),
                                ("tag", "test_rmse"),
                            ]
                        ),
                    )
                ),
                "entry_value": rng.choice(
                    [
                        None,
                        "nan",
                        "finished",
                        "12",
                        "1e1",
                        str(round(rng.uniform(5, 20), 3)),
                    ]
                ),
                "logged_at": START + timedelta(microseconds=rng.randint(0, 20)),
            }
            for _ in range(1500)
        ],
    }


def _make_dirty_telemetry(rng: random.Random) -> list[dict]:
    readings = []
    for subset in ENGINES.known_regimes:
        readings += make_engine_readings(
            rng, "train", subset, 1, rng.randint(22, 30)
        ) + make_engine_readings(rng, "test", subset, 1, 30, 21)
    for unit in range(10, 50):
        readings += make_engine_readings(rng, "train", "FD001", unit, rng.randint(1, 3))
    hot_key_readings = make_engine_readings(rng, "train", "FD002", 2, 350)
    readings += [
        row for row in hot_key_readings if rng.random() > 0.1
    ] + make_engine_readings(rng, "test", "FD007", 1, 30, 8)
    readings += [
        {**hot_key_readings[99], "sensor_2": float(rng.randint(0, 3))}
        for _ in range(120)
    ]
    readings += [dict(row) for row in rng.sample(readings, 25)]

    dirty_values = [
        *((name, None) for name in ENGINES.reading_key),
        ("subset", " fd002\t"),
        ("subset", ""),
        ("subset", 'FD"0,\r\n1\r'),
        ("split", "\vTRAIN\f"),
        ("split", "holdout"),
        ("ops_1", -0.0),
        ("ops_1", math.nan),
        ("ops_2", None),
        ("sensor_3", math.inf),
        ("sensor_4", -math.inf),
        ("sensor_6", None),
        ("sensor_6", math.nan),
        ("sensor_17", None),
        ("sensor_9", 1e7),
        ("time_in_cycles", -3),
    ]
    for name, value in dirty_values * 4 + [("sensor_6", None)] * 15:
        rng.choice(readings)[name] = value
    for row in readings:
        if (row["split"], row["subset"]) == ("train", "FD003"):
            row["sensor_20"] = None
    readings += [
        {**hot_key_readings[0], "unit_number": 3, "sensor_6": missing}
        for missing in (None, math.nan)
    ]
    readings += make_engine_readings(
        rng, "test", "FD002", 5, 10, 6
    ) + make_engine_readings(rng, "test", "FD002", 6, 10, 6)
    rng.shuffle(readings)
    rows = stored(readings)
    for row in rng.sample(rows, 80):
        row["loaded_at"] = START + timedelta(days=rng.randint(0, 60))
    return [{**row, "record_id": 3 * row["record_id"] - 500} for row in rows]


def _make_dirty_lines(rng: random.Random) -> list[dict]:
    values = " ".join(["1.5"] * 24)
    dirty_lines = [
        f"1 1 {values}  \r",
        f"1\t1 {values.replace('1.5', '15e-1')}",
        "",
        " \t",
        "# logger restarted",
        f"1 2 {values} 9",
        "1 3 NaN ERR 1e999 0x10 1f .5 +2. -0",
        "2 1",
        "2.0 2",
        "3",
        "+3 007 1",
        "99999999999999999999 1",
        "70 1",
    ]
    rul_lines = ["5 ", "", "n/a", "-3", "4 4", *map(str, range(80))]
    lines = (
        make_delivery_lines(1, make_valid_fleet(1, 1))
        + make_file_lines(
            2,
            {
                "test_FD001.txt": dirty_lines + [f"1 9 {values}"] * 60,
                "train_FD002.txt": dirty_lines,
                "RUL_FD001.txt": rul_lines,
                "test_FD003.txt": ["1 1"],
                "train_FD004.txt": ["", " "],
                "train_FD005.txt": dirty_lines,
                "test_FD001.txt.bak": dirty_lines,
            },
        )
        + make_file_lines(3, {"readme.txt": ["nothing here"]})
    )
    rng.shuffle(lines)
    return lines


def _make_dirty_uploads(rng: random.Random) -> list[dict]:
    valid_rows = make_engine_readings(rng, "test", "FD001", 1, 20, 6)
    columns = ENGINES.reading_columns
    dirty_rows = [
        {
            **valid_rows[0],
            "unit_number": " 7 ",
            "ops_1": "NaN",
            "ops_2": "ERR",
            "sensor_1": "1e400",
            "subset": " fd002",
        },
        {
            **valid_rows[1],
            "time_in_cycles": "2.0",
            "sensor_17": 2.5,
            "subset": None,
            "note": '"probe ""B"", swapped"',
        },
        {
            **valid_rows[2],
            "subset": "FD007",
            "split": None,
            "sensor_2": '"5.5"',
            "checked": "TRUE",
        },
    ]
    return make_uploads(
        [
            format_upload_text(valid_rows),
            format_upload_text(valid_rows, "\t", columns[::-1]),
            "\ufeff"
            + format_upload_text(valid_rows).replace("\n", "\r\n\r\n").rstrip(),
            format_upload_text(
                dirty_rows, ",", ["note", *columns, "sensor_2", "checked"]
            ),
            format_upload_text(
                [{**row, "checked": "false"} for row in valid_rows],
                ",",
                [*columns, "checked"],
            ).replace("ops_1", " ops_1 "),
            format_upload_text(valid_rows)
            + "1,7,0.5\n"
            + ",".join(["3"] * 40)
            + "\n \n",
            format_upload_text(valid_rows, ",", columns[1:]),
            format_upload_text(valid_rows).upper(),
            format_upload_text(valid_rows, "\t") + "a comma, too early\n",
            format_upload_text(
                make_engine_readings(rng, "test", "FD004", 2, 1200), "\t"
            )
            + "a comma, too late\n",
            format_upload_text([]),
            "",
            "\n\r\n",
        ]
    )
