"""End-to-end CLI tests, from raw files to scores."""

from __future__ import annotations

import json

import pytest

from tests import fleets
from wearline.cli import main


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        main(list(map(str, args)))
        return json.loads(capsys.readouterr().out)

    return run_cli


def test_each_delivery_folder_gets_its_own_drift_report(run, sound_data, tmp_path):
    train_rows = [
        row for row in fleets.make_valid_fleet()["telemetry"] if row["split"] == "train"
    ]
    for name, readings in (("north/7", train_rows), ("south/7", train_rows[:30])):
        lines = fleets.make_delivery_lines(0, {"telemetry": readings, "rul_truth": []})
        fleets.write_delivery_folder(tmp_path / "in" / name, lines)
    assert run(
        "screen", tmp_path / "in", f"{sound_data}/telemetry.parquet", tmp_path / "out"
    ) == {"PASS": 1, "FAIL": 1}
    assert [
        len(path.read_text().splitlines())
        for path in sorted(tmp_path.glob("out/*/*/*/*.json"))
    ] == [24, 24, 1, 1]


def test_conform_validates_documents_against_saved_manifest(run, sound_data, tmp_path):
    fleet = fleets.make_valid_fleet(1, 1)
    fleet["telemetry"][-1]["sensor_17"] = 0.5
    (tmp_path / "documents.json").write_text(
        "\n".join(document["body"] for document in fleets.documents(fleet))
    )
    conform_args = (
        "conform",
        tmp_path / "documents.json",
        tmp_path / "manifests",
        tmp_path / "findings",
    )
    with pytest.raises(SystemExit, match="There is no manifest"):
        run(*conform_args)
    run("manifest", f"{sound_data}/telemetry.parquet", tmp_path / "manifests")
    assert run(*conform_args) == {"passed": {"train": True, "test": False}}


def test_export_writes_table_as_csv(run, tmp_path):
    (tmp_path / "table.tsv").write_text("a\tb\t a\n1\t\t3\n")
    run("export", tmp_path / "table.tsv", tmp_path / "csv", "--drop-empty")
    assert [path.read_text() for path in tmp_path.glob("csv/*.csv")] == ["a\n1\n"]


def test_query_prints_result_rows(run, sound_data):
    assert len(run("query", "unit_lifetimes", sound_data, "--show", 3)) == 3


def test_user_error_exits_with_message(run, tmp_path):
    with pytest.raises(SystemExit, match="There is no run yet"):
        run("resume", tmp_path)
