"""Raw deliveries: folders of headerless text files, one file per dataset and regime.

``train_<regime>.txt`` and ``test_<regime>.txt`` contain one whitespace-delimited reading per line: unit, cycle and the
measures. ``RUL_<regime>.txt`` contains one number per line, and the test unit is identified only by line position.

The functions operate on a DataFrame of lines with columns ``delivery_id``, ``file_name``, ``line_no`` and ``line``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wearline.functions.sql import (
    to_column_map,
    finite_or_null,
    ident,
    literal,
    to_aliased_columns,
    parse_decimal,
    parse_integer,
    trim_whitespace,
)
from wearline.layout import ENGINES, TEST, TRAIN, TRUTH, Layout
from wearline.plans.segments import with_row_number
from wearline.plans.staging import materialize
from wearline.sources.files import Files
from wearline.sources.lines import LINE_NO

DELIVERY_ID_COLUMN = "delivery_id"
FILE_PREFIXES = {TRAIN: "train_", TEST: "test_", TRUTH: "RUL_"}
# In Java regular expressions, whitespace means ASCII whitespace only.
FIELD_PATTERN = r"\S++"


def _folder_and_id_sql(spark: SparkSession, root: str) -> tuple[str, str]:
    """Return SQL expressions for the parent folder of a file under ``root`` and for that folder's ``delivery_id``."""
    folder_sql = "regexp_extract(_metadata.file_path, '^[^/]*(?://[^/]*)?/(.*)/', 1)"
    relative_path_sql = f"regexp_extract({folder_sql}, '^(?:[^/]*/){{0,{Files(spark).depth(root)}}}(.*)', 1)"
    numeric_id_sql = parse_integer(relative_path_sql)
    return (
        folder_sql,
        f"IF(STRING({numeric_id_sql}) = {relative_path_sql}, {numeric_id_sql}, xxhash64({relative_path_sql}))",
    )


def list_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """List the ``delivery_id`` and ``folder`` of every folder with files at or under ``root``. No file is opened.

    The ID is derived from the full path relative to the root, so always use the same root for a given store. A path
    that is a plain integer is used as the ID; any other, such as ``north/7`` or ``07``, is hashed. The root itself is
    identified by its folder name. Raise ``ValueError`` if the IDs of two folders collide.
    """
    folder_sql, delivery_id_sql = _folder_and_id_sql(spark, root)
    files_df = spark.read.format("binaryFile").load(root, recursiveFileLookup=True)
    deliveries_df = materialize(
        files_df.select(
            *to_aliased_columns(
                {DELIVERY_ID_COLUMN: delivery_id_sql}, folder=folder_sql
            )
        ).distinct()
    )
    collisions_df = (
        deliveries_df.groupBy(DELIVERY_ID_COLUMN)
        .agg(*to_aliased_columns(one="min(folder)", other="max(folder)"))
        .filter("one != other")
    )
    if collision := collisions_df.first():
        raise ValueError(
            f"The folders /{collision.one} and /{collision.other} would both be delivery {collision[DELIVERY_ID_COLUMN]}."
        )
    return deliveries_df


def read_delivery_folders(spark: SparkSession, root: str) -> DataFrame:
    """Read the text files of the deliveries under ``root`` (see ``list_deliveries``) into a DataFrame of lines.

    Large files are read in several splits, so lines are numbered by split offset and then by order within the split.
    Each delivery also gets an empty placeholder line with no file name, so checks see deliveries with no text files.
    """
    placeholders_df = list_deliveries(spark, root).select(
        DELIVERY_ID_COLUMN, *to_aliased_columns(file_name="''", line_no="1L", line="''")
    )
    text_df = spark.read.text(
        root, recursiveFileLookup=True, pathGlobFilter="*.txt", lineSep="\n"
    )
    lines_df = text_df.select(
        *to_aliased_columns(
            delivery_id=_folder_and_id_sql(spark, root)[1],
            file_name="_metadata.file_name",
            split_start="_metadata.file_block_start",
            read_order="monotonically_increasing_id()",
            line="value",
        )
    )
    numbered_df = with_row_number(
        materialize(lines_df),
        [DELIVERY_ID_COLUMN, "file_name"],
        ["split_start", "read_order"],
        LINE_NO,
    )
    return numbered_df.select(*placeholders_df.columns).union(placeholders_df)


def select_dataset_lines(
    lines_df: DataFrame,
    *datasets: str,
    layout: Layout = ENGINES,
    keep_blank: bool = False,
) -> DataFrame:
    """Select the given datasets' lines, adding ``is_blank`` and the ``dataset`` and regime parsed from the file name.

    Unrecognized files are filtered out, as are blank lines unless ``keep_blank`` is set.
    """
    file_names = [
        f"{FILE_PREFIXES[dataset]}{regime}.txt"
        for dataset in datasets
        for regime in layout.known_regimes
    ]
    when_clauses = " ".join(
        f"WHEN startswith(file_name, '{FILE_PREFIXES[name]}') THEN '{name}'"
        for name in datasets
    )
    tagged_df = lines_df.filter(
        f"file_name IN ({', '.join(map(literal, file_names))})"
    ).withColumns(
        to_column_map(
            {
                "dataset": f"CASE {when_clauses} END",
                layout.regime: "substring(left(file_name, length(file_name) - length('.txt')), instr(file_name, '_') + 1)",
                "is_blank": f"line NOT RLIKE {literal(FIELD_PATTERN)}",
            }
        )
    )
    return tagged_df if keep_blank else tagged_df.filter("NOT is_blank")


def parse_readings(tagged_df: DataFrame, layout: Layout = ENGINES) -> DataFrame:
    """Add unit, cycle, the measures and ``rejected_because`` to train and test lines from ``select_dataset_lines``.

    A line is rejected if it has too many fields (e.g. two concatenated lines) or does not start with two integers.
    Measures that are missing or not finite numbers become null and do not cause a rejection.
    """
    tokenized_df = tagged_df.withColumns(
        to_column_map(_fields=f"regexp_extract_all(line, {literal(FIELD_PATTERN)}, 0)")
    )
    parsed_df = tokenized_df.withColumns(
        to_column_map(
            {
                layout.unit: parse_integer("get(_fields, 0)"),
                layout.cycle: parse_integer("get(_fields, 1)"),
                **{
                    name: parse_decimal(f"get(_fields, {index})")
                    for index, name in enumerate(layout.measures, 2)
                },
            }
        )
    )
    return parsed_df.withColumns(
        to_column_map(
            {name: finite_or_null(ident(name)) for name in layout.measures},
            rejected_because=f"""CASE
            WHEN size(_fields) > {2 + len(layout.measures)} THEN 'too_many_fields'
            WHEN {ident(layout.unit)} IS NULL OR {ident(layout.cycle)} IS NULL THEN 'unreadable_unit_or_cycle'
        END""",
        )
    ).drop("_fields")


def extract_readings(
    lines_df: DataFrame, layout: Layout = ENGINES, keep_blank: bool = False
) -> DataFrame:
    """Select and parse the train and test lines; see ``select_dataset_lines`` and ``parse_readings``."""
    return parse_readings(
        select_dataset_lines(
            lines_df, TRAIN, TEST, layout=layout, keep_blank=keep_blank
        ),
        layout,
    )


def extract_truth(lines_df: DataFrame, layout: Layout = ENGINES) -> DataFrame:
    """Parse the ground truth, assigning each file's n-th non-blank line to unit n.

    An unparseable line keeps its unit number and yields a null value.
    """
    tagged_df = select_dataset_lines(lines_df, TRUTH, layout=layout)
    target_cols = to_aliased_columns(
        {layout.target: parse_integer(trim_whitespace("line"))}
    )
    truth_df = materialize(
        tagged_df.select(
            DELIVERY_ID_COLUMN, "dataset", layout.regime, LINE_NO, *target_cols
        )
    )
    return with_row_number(
        truth_df, [DELIVERY_ID_COLUMN, layout.regime], [LINE_NO], layout.unit
    )
