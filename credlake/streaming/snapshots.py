"""Continuous extraction of registry issuance rows from page fetches.

Extraction is a per-page function, so the stream needs no state: each
micro-batch of new snapshots is parsed by the same plan as the batch job and
appended to the registry issuance source table. The file sink's commit log and
the stream checkpoint make the append exactly-once: after a restart, pages of
committed batches are skipped and an interrupted batch is written again in
full, never twice.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from credlake.plans.extract import registry_issuances

REGISTRY_ISSUANCE_SCHEMA = (
    "page_id bigint, row_idx int, issued_date string, issued_qty decimal(38,6), project_name string, "
    "supplier string, methodology string, durability string, project_url string, project_id string"
)


class SnapshotExtraction:
    """Appends header-keyed issuance rows of newly fetched pages to a Parquet table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    @property
    def table_path(self) -> str:
        return f"{self.folder}/registry_issuances"

    @property
    def checkpoint_path(self) -> str:
        return f"{self.folder}/checkpoint"

    def start(self, pages: DataFrame, available_now: bool = False, processing_time: str | None = None
              ) -> StreamingQuery:
        writer = (
            registry_issuances(pages)
            .writeStream.format("parquet")
            .outputMode("append")
            .option("path", self.table_path)
            .option("checkpointLocation", self.checkpoint_path)
        )
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif processing_time:
            writer = writer.trigger(processingTime=processing_time)
        return writer.start()

    def table(self) -> DataFrame:
        """The registry issuance table as committed so far."""
        try:
            return self.spark.read.schema(REGISTRY_ISSUANCE_SCHEMA).parquet(self.table_path)
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" not in str(exc):
                raise
            return self.spark.createDataFrame([], REGISTRY_ISSUANCE_SCHEMA)
