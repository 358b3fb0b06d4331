"""Cleaning and filtering of readings, the first step of nearly every job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, FloatType

from wearline.functions.sql import (
    to_column_map,
    normalize_regime,
    normalize_split,
    finite_or_null,
    ident,
    literal,
)
from wearline.layout import ENGINES, TEST, TRAIN, Layout

OTHER = "other"


def clean_readings(df: DataFrame, layout: Layout = ENGINES) -> DataFrame:
    """Trim and uppercase the regime, trim and lowercase the split, and cast measures to double (null if non-finite).

    Works on any table with a subset of these columns, including ground truth and predictions.
    """
    cleaning_exprs = {
        layout.regime: normalize_regime(ident(layout.regime), layout.known_regimes),
        layout.split: normalize_split(ident(layout.split)),
        **{name: finite_or_null(ident(name)) for name in layout.measures},
    }
    return df.withColumns(
        to_column_map(
            {
                name: cleaning_exprs[name]
                for name in df.columns
                if name in cleaning_exprs
            }
        )
    )


def nan_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in floating-point columns. All other values, including infinities, are unchanged."""
    float_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (DoubleType, FloatType))
    ]
    return df.withColumns(
        to_column_map({name: f"nanvl({ident(name)}, NULL)" for name in float_cols})
    )


def filter_splits(df: DataFrame, *splits: str, layout: Layout = ENGINES) -> DataFrame:
    """Filter cleaned rows to the given splits (train and test by default)."""
    return df.filter(
        f"{ident(layout.split)} IN ({', '.join(map(literal, splits or (TRAIN, TEST)))})"
    )


def has_required_ids(layout: Layout = ENGINES) -> str:
    """Build a SQL predicate that checks that every reading key column is non-null."""
    return (
        "("
        + " AND ".join(f"{ident(name)} IS NOT NULL" for name in layout.reading_key)
        + ")"
    )


def get_valid_readings(
    df: DataFrame, *splits: str, layout: Layout = ENGINES
) -> DataFrame:
    """Clean raw rows and keep those with a complete reading key in the given splits (train and test by default)."""
    return filter_splits(
        clean_readings(df.filter(has_required_ids(layout)), layout),
        *splits,
        layout=layout,
    )


def with_dataset(df: DataFrame, layout: Layout = ENGINES) -> DataFrame:
    """Add ``dataset`` (train, test or other) without cleaning, for data quality checks that need the raw values."""
    split = normalize_split(ident(layout.split))
    return df.withColumns(
        to_column_map(
            dataset=f"CASE {split} WHEN '{TRAIN}' THEN '{TRAIN}' WHEN '{TEST}' THEN '{TEST}' ELSE '{OTHER}' END"
        )
    )


def get_raw_train_and_test(df: DataFrame, layout: Layout = ENGINES) -> DataFrame:
    """Return the raw train and test rows with a ``dataset`` column added."""
    tagged = df.withColumns(to_column_map(dataset=normalize_split(ident(layout.split))))
    return tagged.filter(f"dataset IN ('{TRAIN}', '{TEST}')")
