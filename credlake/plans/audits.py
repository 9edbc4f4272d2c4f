"""Audits that account for what was collected: every crawled row, every fetch, and every monitoring period."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from credlake.functions.text import has_value
from credlake.operators.dedup import first_per_key
from credlake.plans.captures import (
    EARLIEST, CaptureSpec, capture_cuts, digested, first_digests, kept_rows, signature_digest, stop_report,
)
from credlake.sources.tables import spread

# Fates of the rows that a crawl's stop or the page limit drops.
DROPPED = ["missing_page", "no_new_rows", "page_limit"]


def crawl_row_audit(
    captures: DataFrame, spec: CaptureSpec, dropped_only: bool = False, firsts: DataFrame | None = None, brief: bool = False
) -> DataFrame:
    """Each crawled row with all its columns, its ``fate``, and whether its content was ``lost``.

    A row is dropped by its crawl's stop ('missing_page' or 'no_new_rows') or the page limit; it repeats an earlier row
    of its crawl or one that another crawl supplied; or it is kept. A dropped row is lost if no kept row says the same.

    Rows find each other by digests of their signatures, and each crawl's stop is sent to every task. So only the columns
    that are used later are shuffled, and with ``dropped_only`` only dropped rows. With ``brief`` only dropped rows have
    all their columns filled in, the others just capture, page and row number. ``firsts`` are the ``first_digests`` of the
    crawls, which are used several times; a stored copy spares finding them anew.
    """
    own = F.struct("capture_id", "digest").alias("_own")
    firsts = first_digests(digested(captures, spec)) if firsts is None else firsts
    kept = kept_rows(firsts, capture_cuts(firsts, spec))
    winners = first_per_key(kept, ["digest"], EARLIEST, [], digested=True).select("digest", F.col("capture_id").alias("_winner"))
    # Whether another crawl supplied the kept row. Null if no kept row has the signature.
    elsewhere = F.when(F.col("_winner").isNotNull(), F.coalesce(F.col("_winner") != F.col("_own.capture_id"), F.lit(False)))
    known = firsts.select("digest", own, F.struct("page_number", "row_no").alias("_first")).join(winners, "digest", "left").select(
        "_own", "_first", elsewhere.alias("_elsewhere"))

    stops = stop_report(captures, spec, firsts).select("capture_id", "stop_page", "stop_reason")
    dropped = F.when(F.col("page_number") >= F.col("stop_page"), F.col("stop_reason")).when(
        (F.col("page_number") > spec.page_limit) | (F.col("page_number") < 1), F.lit("page_limit"))
    others = [c for c in captures.columns if c not in ("capture_id", "page_number", "row_no")]
    rest = F.when(dropped.isNotNull(), F.struct(*others)) if brief else F.struct(*others)
    rows = spread(captures).withColumn("digest", signature_digest(spec)).join(F.broadcast(stops), "capture_id", "left").select(
        own, "page_number", "row_no", rest.alias("_rest"), dropped.alias("_dropped"))
    if dropped_only:
        rows = rows.where(F.col("_dropped").isNotNull())
    fate = (
        F.when(F.col("_dropped").isNotNull(), F.col("_dropped"))
        .when(F.struct("page_number", "row_no") != F.col("_first"), F.lit("repeat_in_crawl"))
        .when(F.col("_elsewhere"), F.lit("repeat_of_other_crawl"))
        .otherwise(F.lit("kept"))
    )
    held = {"capture_id": F.col("_own.capture_id"), **{c: F.col(f"_rest.{c}") for c in others}}
    return rows.join(known, "_own", "left").select(
        *[held.get(c, F.col(c)).alias(c) for c in captures.columns], fate.alias("fate"),
        (F.col("_dropped").isNotNull() & F.col("_elsewhere").isNull()).alias("lost"))


def source_freshness(
    pages: DataFrame, issuance_pages: DataFrame, project_crawls: DataFrame, issuance_crawls: DataFrame
) -> DataFrame:
    """Per dataset: fetches, failed ones, the dates of the last fetch and success, and failures since then."""
    good = F.coalesce((F.col("http_status") == 200) & has_value("html"), F.lit(False)).alias("good")
    fetches = pages.select(F.col("page_name").alias("dataset"), "captured_at", good).unionByName(
        issuance_pages.select(F.lit("project issuances").alias("dataset"), "captured_at", good))
    for name, crawl in (("project crawl", project_crawls), ("issuance crawl", issuance_crawls)):
        fetches = fetches.unionByName(crawl.groupBy("capture_id", "page_number").agg(
            F.max("captured_at").alias("captured_at")
        ).select(F.lit(name).alias("dataset"), "captured_at", F.lit(True).alias("good")))
    # Failures per time are few, so those after the last success are counted in a second, small step.
    per_time = fetches.groupBy("dataset", "captured_at").agg(
        F.count("*").alias("fetches"), F.count_if(~F.col("good")).alias("failed"))
    last = fetches.groupBy("dataset").agg(F.max(F.when(F.col("good"), F.col("captured_at"))).alias("success"))
    since = F.col("success").isNull() | (F.col("captured_at") > F.col("success"))
    return per_time.join(last, "dataset").groupBy("dataset").agg(
        F.when(F.col("dataset").startswith("jcm_"), F.lit("jcm_mn")).otherwise(F.lit("puro_earth")).alias("source_id"),
        F.sum("fetches").alias("fetches"), F.sum("failed").alias("failed"),
        F.max("captured_at").cast("date").alias("last_fetch"), F.max("success").cast("date").alias("last_success"),
        F.coalesce(F.sum(F.when(since, F.col("failed"))), F.lit(0)).alias("failed_since"),
    )


def period_gaps(ledger: DataFrame) -> DataFrame:
    """Monitoring periods that overlap an earlier one of their reference, or leave days before them uncovered."""
    periods = ledger.select("reference_no", "monitoring_start", "monitoring_end").distinct().filter(
        "monitoring_end >= monitoring_start")
    before = Window.partitionBy("reference_no").orderBy("monitoring_start", "monitoring_end").rowsBetween(
        Window.unboundedPreceding, -1)
    overlap = F.col("monitoring_start") <= F.col("covered_until")
    apart = F.datediff("monitoring_start", "covered_until")
    shared = F.datediff(F.least("monitoring_end", "covered_until"), "monitoring_start") + 1
    return periods.withColumn("covered_until", F.max("monitoring_end").over(before)).filter(overlap | (apart > 1)).select(
        "reference_no", "monitoring_start", "monitoring_end", "covered_until",
        F.when(overlap, F.lit("overlap")).otherwise(F.lit("gap")).alias("finding"),
        F.when(overlap, shared).otherwise(apart - 1).alias("days"),
    )
