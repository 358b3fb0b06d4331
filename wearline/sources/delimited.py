"""CSV and TSV tables whose files share one header. For files with differing schemas, see ``uploads``."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, from_csv, inline, lit
from pyspark.sql.types import StructField, StructType

from wearline.functions.sql import ASCII_WHITE_SPACE
from wearline.sources.files import Files
from wearline.sources.lines import (
    FILE,
    ROW_NO,
    SEPARATORS,
    scan_lines,
    split_fields_sql,
    split_records,
)

# A file is treated as tab-separated if this many leading bytes contain a tab and no comma.
SNIFF_BYTES = 4096

_CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Spark also reads a quoted empty field as null, unless nullValue is a sentinel that never occurs in the data.
_READ_OPTIONS = {**_CSV_DIALECT, "nullValue": uuid.uuid4().hex}


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write CSV files with headers that round-trip losslessly through ``read_back_csv`` or ``read_csv``.

    Nulls are written as empty fields and empty strings as a pair of quotes. Whitespace is preserved.
    """
    df.write.partitionBy(*partition_by).options(
        **_CSV_DIALECT, header=True, lineSep="\n"
    ).csv(path)


def read_back_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | str,
    **options: object,
) -> DataFrame:
    """Read ``write_csv`` output, including partition columns. One task wrote each file, so one task reads it."""
    reader = spark.read.options(
        **_READ_OPTIONS, **options, header=True, multiLine=True, lineSep="\n"
    )
    return reader.csv(path, schema=schema, enforceSchema=False)


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | str | None = None,
    separator: str = ",",
) -> DataFrame:
    """Read files of any size in parallel splits, even with multiline quoted fields; see ``split_records``.

    Without a schema, an extra pass infers the types from all values. Raise ``ValueError`` if a quote is never closed,
    or if a file's header differs from the other headers or from the schema.
    """
    if separator not in SEPARATORS:
        raise ValueError(f"The separator must be one of {SEPARATORS}.")
    records = split_records(
        scan_lines(spark, path).withColumn("_separator", lit(separator))
    )
    if malformed_file := records.files.filter("unclosed_quote").first():
        raise ValueError(f"A quote in {malformed_file[FILE]} is never closed.")
    declared_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    header_rows = (
        records.rows.filter(f"{ROW_NO} = 0")
        .selectExpr(split_fields_sql("record"))
        .distinct()
        .take(2)
    )
    distinct_headers = {tuple(header) for header, in header_rows} | (
        {tuple(declared_schema.names)} if declared_schema else set()
    )
    if len(distinct_headers) != 1:
        raise ValueError(
            f"Expected one header in {path}, but there are these: {sorted(distinct_headers)}"
        )

    data_df = records.rows.filter(f"{ROW_NO} > 0").select("record")
    options = {**_READ_OPTIONS, "sep": separator}
    columns = distinct_headers.pop()
    data_types = [
        field.dataType
        for field in declared_schema or _infer_schema(data_df, len(columns), options)
    ]
    positional_schema = StructType(
        [
            StructField(f"_{index}", data_type)
            for index, data_type in enumerate(data_types)
        ]
    )
    return data_df.select(
        inline(array(from_csv("record", positional_schema.simpleString(), options)))
    ).toDF(*columns)


def _infer_schema(
    records_df: DataFrame, width: int, options: dict[str, str]
) -> StructType:
    """Run Spark's CSV schema inference through the JVM reader.

    The Python API would require an RDD, which would send every record to a Python worker.
    """
    spark = records_df.sparkSession
    # Prepend a placeholder, because the first record determines the number of columns.
    csv_df = (
        spark.range(0, 1, 1, 1)
        .select(lit(options["sep"].join(['""'] * width)))
        .union(records_df)
    )
    java_dataset = getattr(csv_df._jdf, "as")(
        spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(
        spark.read.options(**options, inferSchema=True)._jreader.csv(java_dataset),
        spark,
    ).schema


def read_delimited(spark: SparkSession, path: str) -> DataFrame:
    """Read one file with ``read_csv``, detecting the separator, inferring types and trimming column names."""
    head_bytes = Files(spark).head(path, SNIFF_BYTES)
    df = read_csv(
        spark,
        path,
        separator="\t" if b"\t" in head_bytes and b"," not in head_bytes else ",",
    )
    return df.toDF(*(name.strip(ASCII_WHITE_SPACE) for name in df.columns))
