"""Export readings for tools outside Spark."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from wearline.functions.sql import finite_or_null, ident, to_aliased_columns
from wearline.layout import ENGINES, Layout
from wearline.operators.readings import get_raw_train_and_test
from wearline.sources.delimited import read_back_csv, write_csv


def export_csv(
    readings: DataFrame,
    path: str,
    drop_columns: Iterable[str] = (),
    layout: Layout = ENGINES,
) -> DataFrame:
    """Writes raw readings to the CSV folders ``dataset=train`` and ``dataset=test``, and returns them read back.

    The columns in ``drop`` are left out if they exist. Text stays as stored, and non-finite numbers become null.
    """
    measure_exprs = {
        name: finite_or_null(ident(name))
        for name in layout.measures
        if name in readings.columns
    }
    df = (
        get_raw_train_and_test(readings, layout)
        .select(
            layout.record,
            "dataset",
            layout.unit,
            layout.cycle,
            layout.regime,
            layout.split,
            *to_aliased_columns(measure_exprs),
        )
        .drop(*drop_columns)
    )
    write_csv(df, path, partition_by=["dataset"])
    return read_back_csv(readings.sparkSession, path, df.schema).select(*df.columns)


def write_in_series_order(
    readings: DataFrame, path: str, layout: Layout = ENGINES
) -> None:
    """Write valid readings to Parquet, globally sorted by unit and cycle when the files are read in name order.

    The row id is part of the sort key, so range partitioning can split even one very long series evenly.
    """
    readings.orderBy(*layout.unit_key, *layout.series_order).write.parquet(path)
