"""Load readings into stores from raw deliveries and from incremental monthly loads."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wearline.functions.sql import (
    to_column_map,
    ident,
    quote_identifiers,
    to_aliased_columns,
)
from wearline.layout import ENGINES, Layout
from wearline.operators.columns import union_by_name
from wearline.operators.readings import nan_as_null
from wearline.plans.joins import SkewAwareLookup, sift
from wearline.plans.segments import top_n_per_group
from wearline.plans.staging import (
    materialize,
    run_concurrently,
    create_literal_df,
    ensure_parallelism,
    work_folder,
)
from wearline.sources.deliveries import (
    DELIVERY_ID_COLUMN,
    FILE_PREFIXES,
    LINE_NO,
    select_dataset_lines,
    extract_readings,
    extract_truth,
)
from wearline.sources.stores import (
    DeduplicatingStore,
    VersionedFolder,
    range_bucket_sql,
    series_buckets_sql,
)

log = logging.getLogger(__name__)

DELIVERIES_PER_PARTITION = 8


def document_store(
    spark: SparkSession, location: str, layout: Layout = ENGINES
) -> DeduplicatingStore:
    """Return the JSON document store for deliveries. Each document is keyed by its source line."""
    key_types = {
        DELIVERY_ID_COLUMN: "bigint",
        "dataset": "string",
        layout.regime: "string",
        LINE_NO: "bigint",
    }
    column_types = {
        **key_types,
        layout.unit: "bigint",
        layout.cycle: "bigint",
        **dict.fromkeys(layout.measures, "double"),
        layout.target: "bigint",
        layout.split: "string",
    }
    schema = StructType.fromDDL(
        ", ".join(
            f"{ident(name)} {data_type}" for name, data_type in column_types.items()
        )
    )
    partition_exprs = [range_bucket_sql(DELIVERY_ID_COLUMN, DELIVERIES_PER_PARTITION)]
    return DeduplicatingStore(
        spark, f"{location}/documents", schema, list(key_types), "json", partition_exprs
    )


def load_deliveries(
    lines_df: DataFrame, location: str, layout: Layout = ENGINES
) -> dict[str, int]:
    """Load raw file lines into the ``document_store`` and return the number of documents inserted per dataset.

    Readings are deduplicated by unit and cycle within each file, keeping the first. Readings have a split and truth
    rows do not, which is how ingestion distinguishes them. Inserts are idempotent: reloading the same lines adds none.

    Also publishes a new version of ``<location>/combined`` with the tables ``readings`` (partitioned by dataset),
    ``truth`` and ``rejected`` (invalid lines with their rejection reasons).
    """
    spark = lines_df.sparkSession
    if select_dataset_lines(
        lines_df, *FILE_PREFIXES, layout=layout, keep_blank=True
    ).isEmpty():
        raise FileNotFoundError("The deliveries hold no train, test or truth file.")
    file_key = [DELIVERY_ID_COLUMN, "dataset", layout.regime]
    parsed_df = materialize(
        extract_readings(ensure_parallelism(lines_df), layout).withColumns(
            to_column_map(line="nvl2(rejected_because, line, NULL)")
        )
    )
    valid_df = parsed_df.filter("rejected_because IS NULL").select(
        *file_key, LINE_NO, layout.unit, layout.cycle, *layout.measures
    )
    readings_df = top_n_per_group(
        valid_df, [*file_key, layout.unit, layout.cycle], LINE_NO
    )
    rejected_df = parsed_df.filter("rejected_because IS NOT NULL").select(
        DELIVERY_ID_COLUMN, "file_name", LINE_NO, "line", "rejected_because"
    )
    truth_df = extract_truth(lines_df, layout)

    with VersionedFolder(spark, f"{location}/combined").publish() as folder:
        run_concurrently(
            spark,
            [
                lambda: readings_df.write.partitionBy("dataset").parquet(
                    f"{folder}/readings"
                ),
                lambda: truth_df.write.parquet(f"{folder}/truth"),
                lambda: rejected_df.write.parquet(f"{folder}/rejected"),
            ],
        )
    written_readings_df = spark.read.schema(readings_df.schema).parquet(
        f"{folder}/readings"
    )
    written_truth_df = spark.read.schema(truth_df.schema).parquet(f"{folder}/truth")
    documents_df = union_by_name(
        [
            written_readings_df.withColumns(to_column_map({layout.split: "dataset"})),
            written_truth_df,
        ]
    )
    inserted_counts = document_store(spark, location, layout).append(
        documents_df,
        counts={dataset: f"dataset = '{dataset}'" for dataset in FILE_PREFIXES},
    )
    log.info("Inserted documents: %s", inserted_counts)
    return inserted_counts


def append_monthly_loads(
    readings_df: DataFrame, location: str, layout: Layout = ENGINES
) -> DataFrame:
    """Append raw readings to a deduplicating store one calendar month at a time and return per-load statistics.

    Each load is deduplicated by reading key, keeping the lowest row id. ``n_conflicting`` counts the skipped rows
    whose measures differ from the stored values, i.e. corrections that were not applied.
    """
    spark = readings_df.sparkSession
    loaded_at = ident(layout.loaded_at)
    # Spark sorts fastest when the leading column has high cardinality.
    key_columns = list(dict.fromkeys([layout.unit, *layout.reading_key]))
    store = DeduplicatingStore(
        spark,
        location,
        readings_df.schema,
        key_columns,
        partition_by=series_buckets_sql(spark, layout),
    )
    # Scan the input once and stage it partitioned by month, so each load reads only its own partition.
    loads_df = readings_df.withColumns(
        to_column_map(load_month=f"trunc(DATE({loaded_at}), 'month')")
    )
    staging_path = work_folder(spark, "loads")
    loads_df.write.partitionBy("load_month").parquet(staging_path)
    loads_df = spark.read.schema(loads_df.schema).parquet(staging_path)

    num_stored, load_stats = store.read().count(), []
    for month, num_incoming in sorted(loads_df.groupBy("load_month").count().collect()):
        num_inserted = store.append(
            loads_df.filter(f"load_month = DATE '{month}'"),
            first_by=ident(layout.record),
        )["rows"]
        num_stored += num_inserted
        load_stats.append((month, num_incoming, num_inserted, num_stored))

    return (
        create_literal_df(
            spark,
            load_stats,
            "load_month date, n_offered bigint, n_inserted bigint, n_stored bigint",
        )
        .join(
            _find_conflicts(loads_df, store.read(near=loads_df), layout)
            .groupBy("load_month")
            .count(),
            "load_month",
            "left",
        )
        .withColumns(
            to_column_map(
                n_skipped="n_offered - n_inserted", n_conflicting="coalesce(count, 0)"
            )
        )
        .select(
            "load_month",
            "n_offered",
            "n_inserted",
            "n_skipped",
            "n_conflicting",
            "n_stored",
        )
    )


def _find_conflicts(
    incoming_df: DataFrame, stored_df: DataFrame, layout: Layout
) -> DataFrame:
    """Return the incoming rows whose measures differ from the stored row with the same key.

    Stored rows are immutable, so every load can be compared with the final state of the store. Only skipped rows can
    conflict, and finding them by id first avoids shuffling the measures of all other rows.
    """
    join_key = layout.reading_key
    measures_sql = f"struct({quote_identifiers(layout.measures)})"
    skipped_df = incoming_df.select(layout.record, *join_key).join(
        stored_df, layout.record, "left_anti"
    )
    skipped_key_lookup = SkewAwareLookup(
        skipped_df.select(*join_key).distinct(), join_key
    )
    stored_df, incoming_df = (
        sift(df, skipped_key_lookup.table, join_key)[0]
        for df in (stored_df, incoming_df)
    )
    stored_measures_df = nan_as_null(
        skipped_key_lookup.attach(stored_df, layout.record, "left_semi")
    ).select(*join_key, *to_aliased_columns(kept=measures_sql))
    return (
        SkewAwareLookup(stored_measures_df, join_key)
        .attach(nan_as_null(incoming_df), layout.record, "inner")
        .filter(f"{measures_sql} != kept")
    )
