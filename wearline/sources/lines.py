"""Read text files as numbered lines or records, with the same result however a file is split across tasks.

A task knows the line order within its own split, but not what precedes it. Each split is therefore aggregated to one
row, running totals over that small table are computed in file order, and the offsets are joined back onto the lines.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from wearline.functions.quotes import follow_quotes
from wearline.functions.sql import array, to_column_map, literal, to_aliased_columns
from wearline.plans.joins import SkewAwareLookup
from wearline.plans.segments import PRECEDING_ROWS_FRAME, with_running_aggregates
from wearline.plans.staging import materialize, materialize_compressed
from wearline.sources.files import Files

FILE, SPLIT = "file_name", "_split_start"
LINE_NO, ROW_NO = "line_no", "row_no"
SEPARATORS = (",", "\t")
# Matches the contents of a quoted field.
QUOTED_TEXT_PATTERN = '(?:[^"]++|"")*+'


def file_name(depth: int) -> str:
    """Return SQL for a row's file path, decoded from Spark's URI, without its first ``depth`` directories."""
    pattern = literal(f"^[^/]*(?://[^/]*)?/(?:[^/]*/){{0,{depth}}}(.*)")
    return f"url_decode(replace(regexp_extract(_metadata.file_path, {pattern}, 1), '+', '%2B'))"


def scan_lines(
    spark: SparkSession,
    location: str | Sequence[str],
    root: str | None = None,
    **options: object,
) -> DataFrame:
    """Read text files recursively, returning each ``line`` with its file, split and ``_order`` within the split.

    File names are relative to ``root``, which defaults to the deepest directory containing all locations. Only a line
    feed ends a line, and a file's leading byte-order mark is dropped. ``options`` are passed to Spark's text reader.
    """
    paths = [location] if isinstance(location, str) else list(location)
    text_df = spark.read.options(
        **{"recursiveFileLookup": True, "lineSep": "\n", **options}
    ).text(paths)
    file_path_sql = file_name(Files(spark).shared_depth([root] if root else paths))
    position_exprs = {
        FILE: file_path_sql,
        SPLIT: "_metadata.file_block_start",
        "_order": "monotonically_increasing_id()",
    }
    return text_df.select(*to_aliased_columns(position_exprs, line="value"))


def restore_scan_order(lines_df: DataFrame) -> DataFrame:
    """Repartition and sort so that each split's lines are consecutive again after a shuffle."""
    return lines_df.repartition(FILE, SPLIT).sortWithinPartitions(FILE, SPLIT, "_order")


def number_non_blank_lines(scanned_df: DataFrame, number: str) -> DataFrame:
    """Return the non-blank lines with their file and their original ``line_no`` in that file.

    The column named by ``number`` is a 1-based sequence across all files, ordered by file name. The lines are not
    shuffled as long as the table of splits can be broadcast.
    """
    lines_df = materialize(scanned_df)
    split_key = [FILE, SPLIT]
    # A split's rows are consecutive within a partition, and checkpointing preserves that order.
    non_blank_df = lines_df.filter(r"line RLIKE '\\S'").withColumns(
        to_column_map(_place="monotonically_increasing_id()")
    )
    line_counts_df = lines_df.groupBy(*split_key).agg(
        *to_aliased_columns(n_lines="count(*)", first_order="min(_order)")
    )
    non_blank_counts_df = non_blank_df.groupBy(*split_key).agg(
        *to_aliased_columns(n_filled="count(*)", first_place="min(_place)")
    )
    lines_before_sql = f"sum(n_lines) OVER (PARTITION BY {FILE} ORDER BY {SPLIT} {PRECEDING_ROWS_FRAME})"
    splits_df = materialize(
        line_counts_df.join(non_blank_counts_df, split_key, "left").withColumns(
            to_column_map(lines_before=lines_before_sql)
        )
    )
    offsets_df = with_running_aggregates(
        splits_df, [], split_key, {"filled_before": ("sum", "n_filled")}
    ).select(
        *split_key,
        *to_aliased_columns(
            _to_line="coalesce(lines_before, 0) + 1 - first_order",
            _to_number="coalesce(filled_before, 0) + 1 - first_place",
        ),
    )
    return (
        SkewAwareLookup(offsets_df, split_key)
        .attach(non_blank_df, "_order")
        .select(
            *to_aliased_columns({number: "_place + _to_number"}),
            FILE,
            *to_aliased_columns({LINE_NO: "_order + _to_line"}),
            "line",
        )
    )


class DelimitedRecords(NamedTuple):
    """Records parsed from delimited files, with a per-file summary.

    Attributes:
        rows: Each ``record`` with its file, ``_separator`` and zero-based ``row_no`` within the file.
        files: One row per non-empty file, with ``n_records`` and an ``unclosed_quote`` flag. A record with an unclosed
            quote runs to the end of the file and is excluded.
    """

    rows: DataFrame
    files: DataFrame


def split_records(scanned_df: DataFrame) -> DelimitedRecords:
    """Assemble scanned lines into records, handling multiline quoted fields. Requires each file's ``_separator``.

    A quote only opens a quoted field at the start of the field. Empty lines outside quotes and a record's trailing
    carriage return are dropped. Whether a split starts inside quotes depends on all preceding splits, so each is
    evaluated for both initial states. This needs no shuffle, but each split's lines must still be consecutive and in
    scan order.
    """
    split_key = [FILE, SPLIT]
    file_window = f"PARTITION BY {FILE}"

    def ends_record_sql(quote_state: str) -> str:
        return f"INT({quote_state} = 0 AND line NOT IN ('', '\\r'))"

    from_quoted_sql = _ends_in_quotes_sql("""concat('"', line)""")
    transition_sql = array(
        [
            _ends_in_quotes_sql("line"),
            f"""IF(contains(line, '"'), {from_quoted_sql}, 1)""",
        ]
    )
    schema = f"{scanned_df.schema.toNullable().toDDL()}, _after array<int>, _before array<int>, _ended array<bigint>"
    transitions_df = scanned_df.withColumns(to_column_map(_effect=transition_sql))
    lines_df = materialize_compressed(
        transitions_df.mapInArrow(partial(follow_quotes, key=split_key), schema)
    )

    last_line_agg = to_aliased_columns(_last="max(struct(_order, _after, _ended))")
    splits_df = (
        lines_df.groupBy(*split_key)
        .agg(*last_line_agg)
        .select(
            *split_key,
            *to_aliased_columns(_effect="_last._after", _ended="_last._ended"),
        )
    )
    splits_df = _compose_state_transitions(
        splits_df, f"{file_window} ORDER BY {SPLIT}"
    ).select(
        *split_key,
        *to_aliased_columns(
            _start="_before[0]", _end="_after[0]", _records="_ended[_before[0]]"
        ),
    )
    record_offset = to_column_map(
        _earlier=f"coalesce(sum(_records) OVER ({file_window} ORDER BY {SPLIT} {PRECEDING_ROWS_FRAME}), 0)"
    )
    splits_df = splits_df.withColumns(record_offset).withColumns(
        to_column_map(_total=f"sum(_records) OVER ({file_window})")
    )
    split_lookup = SkewAwareLookup(splits_df, split_key, weight="_records")

    numbered_df = split_lookup.attach(lines_df, "_order").withColumns(
        to_column_map(
            {
                ROW_NO: f"_earlier + _ended[_start] - {ends_record_sql('_after[_start]')}"
            },
            _is_part="_before[_start] + _after[_start] > 0",
        )
    )
    record_key = [FILE, "_separator", ROW_NO]
    single_line_df = numbered_df.filter(
        "NOT _is_part AND line NOT IN ('', '\\r')"
    ).select(*record_key, *to_aliased_columns(record="line"))
    multiline_df = (
        numbered_df.filter(f"_is_part AND {ROW_NO} < _total")
        .groupBy(*record_key)
        .agg(
            *to_aliased_columns(
                record=f"array_join(sort_array(collect_list(struct({SPLIT}, _order, line))).line, '\\n')"
            )
        )
    )
    strip_cr_sql = (
        "IF(endswith(record, '\\r'), left(record, length(record) - 1), record)"
    )
    file_aggs = to_aliased_columns(
        n_records="sum(_records)", unclosed_quote=f"max_by(_end, {SPLIT}) = 1"
    )
    return DelimitedRecords(
        single_line_df.union(multiline_df).withColumns(
            to_column_map(record=strip_cr_sql)
        ),
        split_lookup.table.groupBy(FILE).agg(*file_aggs),
    )


def _ends_in_quotes_sql(text: str) -> str:
    """Return SQL that evaluates to 1 if ``text``, starting outside quotes, ends inside a quoted field, else 0."""

    def build_pattern(separator: str) -> str:
        return literal(
            f'^(?:(?:"{QUOTED_TEXT_PATTERN}"|(?!"))[^{separator}]*+{separator})*+"{QUOTED_TEXT_PATTERN}\\z'
        )

    cases = " ".join(
        f"WHEN _separator = {literal(sep)} THEN INT({text} RLIKE {build_pattern(sep)})"
        for sep in SEPARATORS
    )
    return f"""CASE WHEN NOT contains({text}, '"') THEN 0 {cases} END"""


def _compose_state_transitions(transitions_df: DataFrame, window: str) -> DataFrame:
    """Replace each transition (``_effect``) with the states ``_before`` and ``_after`` it, per initial window state.

    All three are arrays indexed by state: 1 inside quotes and 0 outside. A transition preserves, toggles or sets the
    state. The current state is thus the last one set (or the initial one), with all subsequent toggles applied.
    """
    running_window = f"OVER ({window} ROWS UNBOUNDED PRECEDING)"
    return (
        transitions_df.withColumns(
            to_column_map(
                _flips=f"INT(count_if(_effect[0] > _effect[1]) {running_window} % 2)"
            )
        )
        .withColumns(
            to_column_map(
                _set=f"last(IF(_effect[0] = _effect[1], _effect[0] ^ _flips, NULL), true) {running_window}"
            )
        )
        .withColumns(
            to_column_map(
                _after=array(
                    f"coalesce(_set, {initial_state}) ^ _flips"
                    for initial_state in (0, 1)
                )
            )
        )
        .withColumns(
            to_column_map(_before=f"lag(_after, 1, array(0, 1)) OVER ({window})")
        )
        .drop("_effect", "_flips", "_set")
    )


def split_fields_sql(record: str) -> str:
    """Return SQL that splits a record on the ``_separator`` column. Only records with quotes need the slower regex."""
    field_pattern = f"concat(_separator, {literal(f'((?:"{QUOTED_TEXT_PATTERN}"?)?+[^')}, _separator, ']*+)')"
    quoted_pattern = literal(f'(?s)^"({QUOTED_TEXT_PATTERN})"?(.*)')
    unquoted_sql = f"""concat(replace(regexp_extract(text, {quoted_pattern}, 1), '""', '"'), regexp_extract(text, {quoted_pattern}, 2))"""
    return f"""IF(contains({record}, '"'),
        transform(regexp_extract_all(_separator || {record}, {field_pattern}),
            text -> IF(startswith(text, '"'), {unquoted_sql}, text)),
        split({record}, _separator))"""
