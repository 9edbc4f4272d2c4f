"""A register of single issuances, kept up to date while saved issuance lists arrive.

Spark's streaming state holds the newest and the oldest sighting of every issuance and their number. It is committed
with the progress, so a restart neither loses nor repeats a page. Each micro-batch writes the issuances it changed,
as they now stand, into a folder of its own. A replayed batch overwrites that folder with the same rows.

The register is the last version of each issuance. So that readers need not go through all batches ever written, every
``generation`` batches the whole register is written again. Readers start one generation back: if
the latest whole copy is still being written, the one before it and the changes since then are complete.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from credlake.plans.registers import KEY, issuance_register, sightings

SCHEMA = (
    "project_id string, serial string, issued_date string, issued_qty decimal(38,6), supplier string, methodology string, "
    "durability string, first_qty decimal(38,6), sightings bigint, corrected boolean"
)


class IssuanceRegister:
    """Upserts issuances from micro-batches of saved lists. One folder holds the register and the stream's progress."""

    def __init__(self, spark: SparkSession, folder: str, generation: int = 50):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.generation = generation

    @property
    def changes_path(self) -> str:
        return f"{self.folder}/changes"

    def _changes(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(f"{SCHEMA}, generation int, batch_id bigint").parquet(self.changes_path)
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc):
                return None
            raise

    def process_batch(self, changed: DataFrame, batch_id: int) -> None:
        """Write the issuances that a micro-batch changed, or the whole register when a generation starts."""
        generation = batch_id // self.generation
        if batch_id % self.generation == 0 and batch_id > 0:
            before = self._latest(self._changes().where(F.col("batch_id") < batch_id))
            kept = before.join(changed.select(*KEY), KEY, "left_anti")
            changed = kept.unionByName(changed)
        changed.write.mode("overwrite").parquet(f"{self.changes_path}/generation={generation}/batch_id={batch_id}")

    def start(self, pages: DataFrame, available_now: bool = False, processing_time: str | None = None) -> StreamingQuery:
        """Keep the register from a stream of saved lists, which may arrive in any order."""
        writer = (
            issuance_register(sightings(pages)).writeStream.outputMode("update").foreachBatch(self.process_batch)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
        )
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif processing_time:
            writer = writer.trigger(processingTime=processing_time)
        return writer.start()

    def _latest(self, changes: DataFrame) -> DataFrame:
        last = changes.agg(F.max("generation")).first()[0] or 0
        columns = [c for c in changes.columns if c not in (*KEY, "generation", "batch_id")]
        newest = changes.where(F.col("generation") >= last - 1).groupBy(*KEY).agg(
            F.max_by(F.struct(*columns), "batch_id").alias("now"))
        return newest.select(*KEY, *[F.col(f"now.{c}").alias(c) for c in columns])

    def table(self) -> DataFrame:
        """The register as it stands."""
        changes = self._changes()
        return self.spark.createDataFrame([], SCHEMA) if changes is None else self._latest(changes)
