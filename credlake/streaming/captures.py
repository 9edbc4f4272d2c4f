"""Continuous consolidation of paged registry crawls.

Crawl rows land in micro-batches; a crawl's pages may be split over several
batches and crawls may land out of capture order. The consolidated table must at
every idle point equal the batch consolidation over everything landed so far.

A crawl's cut depends on all of its pages, and a late page can move the cut of
its own crawl and change which copy of a signature is the earliest, so earlier
output can be retracted. Each micro-batch therefore upserts three tables in the
job's folder. The last two are partitioned by hash buckets, and only touched buckets are
rewritten (dynamic partition overwrite):

``landed``        every landed row, as it came, under ``batch_id=<n>``. A replayed batch
                  overwrites its own folder, so it never doubles.
``kept``          where the first-seen rows before each crawl's cut stand, with the digests
                  of their signatures, by crawl bucket. All crawls of a touched bucket
                  are recomputed from ``landed``.
``consolidated``  one row per signature, by signature bucket. Buckets that a touched crawl
                  has or had rows in are recomputed: digests decide which copy stays, and
                  only then are whole rows fetched from ``landed``.

Whole rows are written twice and shuffled once. Landed rows are not sorted into buckets, which
would take much memory or another shuffle. For the same reason each task writes its own files
into the buckets of the other tables.

Every step is a deterministic function of the landed rows, so a restart that
replays a batch reproduces the same tables: no row is lost or repeated. Marker rows
(NULL ``capture_id``) tell in ``kept`` which signature buckets a crawl bucket had rows in,
and see to it that every recomputed bucket is replaced, even by nothing; readers drop them.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from credlake.plans.captures import (
    ISSUANCE_CAPTURES,
    CaptureSpec,
    EARLIEST,
    capture_cuts,
    digested,
    finished,
    first_digests,
    kept_rows,
    output_columns,
    output_schema,
    rows_at,
)
from credlake.operators.dedup import first_per_key

# Hash buckets of the kept table (by crawl) and of the result (by signature). A
# micro-batch rewrites only the buckets it touches; raise these for larger tables
# so one bucket stays a few hundred megabytes.
CAPTURE_BUCKETS = 16
SIGNATURE_BUCKETS = 16


def _bucket(columns: list[str], n: int):
    return F.pmod(F.xxhash64(*[F.col(c) for c in columns]), F.lit(n)).cast("int")


class CaptureConsolidation:
    """Upserts the consolidated crawl table from micro-batches of raw crawl rows."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        spec: CaptureSpec = ISSUANCE_CAPTURES,
        capture_buckets: int = CAPTURE_BUCKETS,
        signature_buckets: int = SIGNATURE_BUCKETS,
    ):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.spec = spec
        self.capture_buckets = capture_buckets
        self.signature_buckets = signature_buckets

    @property
    def landed_path(self) -> str:
        return f"{self.folder}/landed"

    @property
    def kept_path(self) -> str:
        return f"{self.folder}/kept"

    @property
    def consolidated_path(self) -> str:
        return f"{self.folder}/consolidated"

    @property
    def checkpoint_path(self) -> str:
        return f"{self.folder}/checkpoint"

    def _read(self, path: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(path)
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
                return None
            raise

    def _buckets_of(self, df: DataFrame, *columns: str) -> list:
        # At most (signature buckets x crawl buckets) small integer tuples.
        rows = df.select(*columns).distinct().collect()
        return sorted(r[0] if len(columns) == 1 else tuple(r) for r in rows)

    def _markers(self, schema: str, keys: list) -> DataFrame:
        return self.spark.createDataFrame([k if isinstance(k, tuple) else (k,) for k in keys], schema)

    def _overwrite_buckets(self, df: DataFrame, path: str, *columns: str) -> None:
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("compression", "zstd")
            .partitionBy(*columns)
            .parquet(path)
        )

    def _kept_pairs(self, touched: list[int]) -> list[tuple[int, int]]:
        kept = self._read(self.kept_path)
        if kept is None:
            return []
        # Marker rows count: after a stop between the two table writes, they alone tell which
        # signature buckets lost rows and are still to be redone.
        return self._buckets_of(kept.where(F.col("cbucket").isin(touched)), "sbucket", "cbucket")

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Land one micro-batch and upsert the kept and consolidated tables."""
        spec = self.spec
        landed_batch = f"{self.landed_path}/batch_id={batch_id}"
        cbucket = _bucket(["capture_id"], self.capture_buckets)
        # Which buckets the written rows belong to is gathered while they are written, so they are not read again for it.
        landed, redone = Observation(), Observation()
        batch.observe(landed, F.collect_set(cbucket).alias("buckets")).write.mode("overwrite").option(
            "compression", "zstd").parquet(landed_batch)
        touched = sorted(landed.get["buckets"])
        if not touched:
            return

        all_landed = self.spark.read.parquet(self.landed_path)
        firsts = first_digests(digested(all_landed.where(cbucket.isin(touched)), spec))
        kept = kept_rows(firsts, capture_cuts(firsts, spec)).select(
            "*",
            _bucket(["digest"], self.signature_buckets).alias("sbucket"),
            cbucket.alias("cbucket"),
        )
        markers = self._markers("sbucket int, cbucket int", self._kept_pairs(touched))
        marked = kept.unionByName(markers, allowMissingColumns=True)
        self._overwrite_buckets(
            marked.observe(redone, F.collect_set("sbucket").alias("buckets")), self.kept_path, "cbucket")
        redo = sorted(redone.get["buckets"])
        if not redo:
            return

        candidates = self.spark.read.parquet(self.kept_path).where(
            F.col("sbucket").isin(redo) & F.col("capture_id").isNotNull()
        )
        winners = rows_at(all_landed, first_per_key(candidates, ["digest"], EARLIEST, [], digested=True), spec)
        rows = finished(winners, spec).withColumn("sbucket", _bucket(["digest"], self.signature_buckets)).drop("digest")
        self._overwrite_buckets(
            rows.unionByName(self._markers("sbucket int", redo), allowMissingColumns=True), self.consolidated_path, "sbucket"
        )

    def start(self, rows: DataFrame, available_now: bool = False, processing_time: str | None = None
              ) -> StreamingQuery:
        """Run ``process_batch`` over a stream of raw crawl rows, keeping progress in the folder."""
        writer = (
            rows.writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", self.checkpoint_path)
            .queryName(f"consolidate_{self.spec.kind}_{abs(hash(self.folder)) % 10**8}")
        )
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif processing_time:
            writer = writer.trigger(processingTime=processing_time)
        return writer.start()

    def table(self) -> DataFrame:
        """The consolidated table as it stands, in the batch job's columns."""
        df = self._read(self.consolidated_path)
        columns = output_columns(self.spec)
        if df is None:
            return self.spark.createDataFrame([], output_schema(self.spec))
        return df.where(F.col("capture_id").isNotNull()).select(*columns)
