"""Score a table of uploaded files with a saved model. To score a folder of files, see ``folder_scoring``."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from wearline.jobs.runs import load_model
from wearline.ml.preprocessing import get_feature_selector
from wearline.ml.scoring import predict_uploads
from wearline.plans.staging import run_concurrently, temporary_copies
from wearline.sources.stores import (
    KeyedTable,
    range_bucket_sql,
    write_partition_if_absent,
)
from wearline.sources.uploads import UPLOAD, open_uploads

UPLOADS_PER_PARTITION = 1024
_FILE_COLUMNS = (UPLOAD, "file_name", "missing_columns")


class UploadResults:
    """The scoring output tables: ``predictions``, and ``files`` with each upload's name and missing columns.

    Both are keyed by upload, so rescoring an upload replaces its rows in both tables.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        partition_exprs = [range_bucket_sql(UPLOAD, UPLOADS_PER_PARTITION)]
        self.predictions = KeyedTable(
            spark, f"{folder}/predictions", [UPLOAD], partition_exprs
        )
        self.files = KeyedTable(spark, f"{folder}/files", [UPLOAD], partition_exprs)

    def rejected(self) -> DataFrame:
        """Return the files that were not scored, along with their missing columns."""
        return self.files.read().filter("size(missing_columns) > 0")

    def score(self, model: PipelineModel, uploads: DataFrame) -> None:
        files_df = open_uploads(uploads, get_feature_selector(model).layout)
        run_concurrently(
            uploads.sparkSession,
            [
                lambda: self.predictions.upsert(
                    predict_uploads(model, files_df), delete=uploads
                ),
                lambda: self.files.upsert(files_df.select(*_FILE_COLUMNS)),
            ],
        )


def score_batch(
    model: PipelineModel, folder: str, uploads: DataFrame, batch: int
) -> None:
    """Score uploads into partition ``batch`` of the plain Parquet tables ``predictions`` and ``files`` in ``folder``.

    Partition writes are atomic and idempotent, so replaying a batch writes only its missing partitions.
    """

    def write_predictions() -> None:
        with temporary_copies(uploads.sparkSession):
            write_partition_if_absent(
                predict_uploads(model, files_df), f"{folder}/predictions/batch={batch}"
            )

    files_df = open_uploads(uploads, get_feature_selector(model).layout)
    run_concurrently(
        uploads.sparkSession,
        [
            write_predictions,
            lambda: write_partition_if_absent(
                files_df.select(*_FILE_COLUMNS), f"{folder}/files/batch={batch}"
            ),
        ],
    )


def score_uploads(
    uploads: DataFrame, model_location: str, folder: str
) -> UploadResults:
    """Score the uploads with the model at ``model_location`` (see ``load_model``), without refitting any stage."""
    results = UploadResults(uploads.sparkSession, folder)
    results.score(load_model(uploads.sparkSession, model_location), uploads)
    return results
