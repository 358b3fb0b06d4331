"""Streaming jobs for incoming documents and uploaded files. See ``runner.start`` for ``folder`` and ``every``."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wearline.functions.sql import to_aliased_columns
from wearline.jobs.folder_scoring import FolderScores
from wearline.jobs.runs import load_model
from wearline.jobs.scoring import score_batch
from wearline.layout import ENGINES, Layout
from wearline.sources.documents import DOCUMENT, with_route
from wearline.sources.upload_folders import arriving_names
from wearline.streaming.runner import StreamJob, for_each_batch, start

FILES_PER_BATCH = 1000


def route_documents(
    stream: DataFrame, folder: str, layout: Layout = ENGINES, every: str | None = None
) -> StreamJob:
    """Append each document, unchanged, to ``<folder>/routes/route=<route>`` using the exactly-once file sink."""
    spark = stream.sparkSession
    path = f"{folder}/routes"
    routed_df = with_route(stream, layout).drop("document")
    writer = (
        routed_df.writeStream.format("parquet")
        .partitionBy("route")
        .option("path", path)
    )
    return StreamJob(
        start(spark, writer, folder, every),
        lambda: spark.read.schema(routed_df.schema).parquet(path),
    )


def summarize_daily_routing(routed_df: DataFrame) -> DataFrame:
    """Return the document count and the minimum and maximum document id per route and insertion date."""
    return routed_df.groupBy(
        "route", *to_aliased_columns(load_day="DATE(inserted_at)")
    ).agg(
        *to_aliased_columns(
            n_documents="count(*)",
            first_doc_id=f"min({DOCUMENT})",
            last_doc_id=f"max({DOCUMENT})",
        )
    )


def score_uploads(
    stream: DataFrame, model_location: str, folder: str, every: str | None = None
) -> StreamJob:
    """Score each upload independently and write Parquet tables partitioned by batch; see ``score_batch``.

    The model is loaded once, when the stream starts. Files with missing columns are reported and do not fail the query.
    """
    spark = stream.sparkSession
    writer = stream.writeStream.foreachBatch(
        partial(score_batch, load_model(spark, model_location), folder)
    )
    query = start(spark, writer, folder, every)
    return StreamJob(
        query, lambda: spark.read.parquet(f"{folder}/predictions").drop("batch")
    )


def score_arriving_files(
    spark: SparkSession,
    input_dir: str,
    model_location: str,
    folder: str,
    every: str | None = None,
    passthrough_columns: Sequence[str] = (),
) -> StreamJob:
    """Score each new file under ``input_dir`` as ``score_folder`` does. The stream contains only file names."""
    results = FolderScores(spark, folder)
    model = load_model(spark, model_location)

    def score_files(file_names_df: DataFrame) -> None:
        results.score(
            model,
            input_dir,
            passthrough_columns,
            [name for name, in file_names_df.collect()],
        )

    return StreamJob(
        for_each_batch(
            arriving_names(spark, input_dir, FILES_PER_BATCH),
            score_files,
            folder,
            every,
        ),
        results.read,
    )
