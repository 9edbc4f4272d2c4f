"""Consolidation of paged registry crawls.

A crawl (capture) reads a listing page by page. Within a capture a row is
*first-seen* when its signature has not appeared on an earlier position. The
capture is cut at the first page, from 1 to the page limit, that is missing or
has no first-seen row. Kept rows of all captures are then deduplicated on the
signature, keeping the earliest (captured_at, capture_id, page_number, row_no).

Every step is a grouped aggregate (map-side combined, so a signature or capture
holding a large share of rows does not land whole in one task) or a window over
at most ``limit`` page rows per capture.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credlake.functions.numbers import parse_decimal
from credlake.functions.text import squish
from credlake.operators.dedup import first_per_key
from credlake.sources.tables import spread


@dataclass(frozen=True)
class CaptureSpec:
    kind: str
    signature: tuple[str, ...]
    text_columns: tuple[str, ...]
    page_limit: int
    # Comma-grouped quantity text parsed into ``<name>_value``, if any.
    quantity: str | None = None


PROJECT_CAPTURES = CaptureSpec(
    kind="projects",
    signature=("project_id", "project_name", "supplier", "methodology", "country"),
    text_columns=("project_id", "project_name", "supplier", "methodology", "country", "project_url", "source_url"),
    page_limit=50,
)
ISSUANCE_CAPTURES = CaptureSpec(
    kind="issuances",
    signature=("issued_date", "issued_qty", "project_id", "project_name", "supplier", "methodology", "durability"),
    text_columns=(
        "issued_date", "issued_qty", "project_id", "project_name", "supplier", "methodology", "durability",
        "project_url", "source_url",
    ),
    page_limit=100,
    quantity="issued_qty",
)

_POSITION = ["page_number", "row_no"]
# Order deciding which copy of a signature survives across crawls.
EARLIEST = ["captured_at", "capture_id", "page_number", "row_no"]


def squished(captures: DataFrame, spec: CaptureSpec) -> DataFrame:
    keep = ["capture_id", "page_number", "row_no", "captured_at"]
    return spread(captures).select(*keep, *[squish(c).alias(c) for c in spec.text_columns])


def cleaned(name: str) -> Column:
    """A squished text column. Plain text with single spaces, as nearly all is, needs no replacement."""
    c = F.col(name)
    odd = c.rlike("[^ -~]") | c.contains("  ") | c.startswith(" ") | c.endswith(" ")
    return F.when(odd, squish(c)).otherwise(c)


def signature_digest(spec: CaptureSpec) -> Column:
    """128 bits of the SHA-256 of a row's signature.

    Cleaned text holds no unit separator, so the parts of a signature cannot run together. The digest is never null, and
    declared so: else joins add checks for null to one use of the digests, and Spark makes them anew for every use.
    """
    parts = [F.coalesce(F.concat(F.lit("="), cleaned(c)), F.lit("")) for c in spec.signature]
    return F.coalesce(F.unhex(F.substring(F.sha2(F.concat_ws("\x1f", *parts), 256), 1, 32)), F.lit(b""))


def digested(captures: DataFrame, spec: CaptureSpec) -> DataFrame:
    """Where each row stands and the digest of its signature, for work that compares texts but returns none."""
    return captures.select("capture_id", "page_number", "row_no", "captured_at", signature_digest(spec).alias("digest"))


def first_digests(rows: DataFrame) -> DataFrame:
    """One row per (capture, digest): its earliest position within the capture."""
    return first_per_key(rows, ["digest", "capture_id"], _POSITION, ["captured_at"], digested=True)


def capture_cuts(firsts: DataFrame, spec: CaptureSpec) -> DataFrame:
    """Per capture: ``cut_page``, the first page in 1..limit+1 without a first-seen row.

    The set of pages (at most ``limit``) with first-seen rows is gathered per
    capture by a combining aggregate, so its state is bounded by the page limit.
    """
    in_range = (F.col("page_number") >= 1) & (F.col("page_number") <= spec.page_limit)
    good = firsts.groupBy("capture_id").agg(
        F.collect_set(F.when(in_range, F.col("page_number"))).alias("good_pages")
    )
    all_pages = F.sequence(F.lit(1), F.lit(spec.page_limit + 1))
    return good.select("capture_id", F.array_min(F.array_except(all_pages, F.col("good_pages"))).alias("cut_page"))


def kept_rows(firsts: DataFrame, stops: DataFrame) -> DataFrame:
    """First-seen rows on pages before the cut.

    The cuts, one short row per crawl, are sent to every task, so the much larger listing is not shuffled for them.
    """
    s = F.broadcast(stops.select("capture_id", "cut_page"))
    return (
        firsts.join(s, "capture_id")
        .where((F.col("page_number") >= 1) & (F.col("page_number") < F.col("cut_page")))
        .drop("cut_page")
    )


def rows_at(captures: DataFrame, places: DataFrame, spec: CaptureSpec) -> DataFrame:
    """The rows at the given places that have the given digests, with cleaned texts and the digest. Copies of a row count once.

    The places are hashed, since sorting whole rows to find them would take much more memory.
    """
    place = F.xxhash64("capture_id", "page_number", "row_no")
    wanted = places.select(place.alias("_wanted"), F.col("digest").alias("_digest")).hint("shuffle_hash")
    position = ["captured_at", "capture_id", "page_number", "row_no"]
    rows = captures.select(place.alias("_place"), signature_digest(spec).alias("_own"), *position, *spec.text_columns)
    found = rows.join(wanted, (F.col("_place") == F.col("_wanted")) & (F.col("_own") == F.col("_digest")))
    # Grouped by the columns that the join has already brought together, so nothing is shuffled again.
    return found.groupBy("_wanted", "_digest").agg(
        *[F.min(cleaned(c)).alias(c) for c in spec.text_columns], *[F.min(c).alias(c) for c in position]).drop("_wanted").withColumnRenamed("_digest", "digest")


def consolidate(captures: DataFrame, spec: CaptureSpec) -> DataFrame:
    """Deduplicated rows over all captures, with the earliest copy's capture and page.

    Returns the signature, project_url, capture_id, page_number and source_url,
    plus ``captured_at`` and ``row_no`` of the kept copy for ordering downstream.

    Which rows are kept is settled by digests of their signatures. Whole rows are shuffled once, to those that are kept.
    """
    firsts = first_digests(digested(captures, spec))
    kept = kept_rows(firsts, capture_cuts(firsts, spec))
    rows = rows_at(captures, first_per_key(kept, ["digest"], EARLIEST, [], digested=True), spec)
    return finished(rows.drop("digest"), spec)


def finished(consolidated: DataFrame, spec: CaptureSpec) -> DataFrame:
    """Add the parsed quantity, when the listing has one."""
    if spec.quantity is None:
        return consolidated
    return consolidated.withColumn(f"{spec.quantity}_value", parse_decimal(F.col(spec.quantity)))


def consolidated_projects(captures: DataFrame) -> DataFrame:
    return consolidate(captures, PROJECT_CAPTURES)


def consolidated_issuances(captures: DataFrame) -> DataFrame:
    return consolidate(captures, ISSUANCE_CAPTURES)


PROJECT_CAPTURE_COLUMNS = [
    "project_id", "project_name", "supplier", "methodology", "country", "project_url", "capture_id",
    "page_number", "source_url",
]
ISSUANCE_CAPTURE_COLUMNS = [
    "issued_date", "issued_qty", "project_id", "project_name", "supplier", "methodology", "durability",
    "issued_qty_value", "project_url", "capture_id", "page_number", "source_url",
]


def output_columns(spec: CaptureSpec) -> list[str]:
    return ISSUANCE_CAPTURE_COLUMNS if spec.quantity else PROJECT_CAPTURE_COLUMNS


def output_schema(spec: CaptureSpec) -> str:
    """DDL of the consolidated table, for an empty result."""
    def kind(c: str) -> str:
        return "int" if c == "page_number" else "decimal(38,6)" if c.endswith("_value") else "string"

    return ", ".join(f"{c} {kind(c)}" for c in output_columns(spec))


def stop_report(captures: DataFrame, spec: CaptureSpec, firsts: DataFrame | None = None) -> DataFrame:
    """Per capture: how far it was kept and why it stopped. ``firsts`` are its ``first_digests``, if they are at hand."""
    rows = digested(captures, spec)
    firsts = first_digests(rows) if firsts is None else firsts
    cuts = capture_cuts(firsts, spec)
    kept = kept_rows(firsts, cuts).groupBy("capture_id").agg(F.count(F.lit(1)).alias("kept_rows"))
    pages = rows.groupBy("capture_id").agg(
        F.max("page_number").alias("max_page"), F.collect_set(F.when(
            (F.col("page_number") >= 1) & (F.col("page_number") <= spec.page_limit), F.col("page_number")
        )).alias("pages")
    )
    stops = pages.join(cuts, "capture_id", "left").select(
        "capture_id", "max_page", F.coalesce("cut_page", F.lit(1)).alias("cut_page"),
        F.array_contains("pages", F.coalesce("cut_page", F.lit(1))).alias("present"),
    )
    limit = F.lit(spec.page_limit)
    stop_page = F.when(F.col("cut_page") <= F.least(limit, F.col("max_page")), F.col("cut_page"))
    return (
        stops.join(kept, "capture_id", "left")
        .select(
            F.lit(spec.kind).alias("kind"),
            "capture_id",
            F.col("max_page").cast("int").alias("max_page"),
            stop_page.cast("int").alias("stop_page"),
            F.when(stop_page.isNotNull(), stop_page - 1)
            .otherwise(F.least(F.col("max_page"), limit))
            .cast("int")
            .alias("last_kept_page"),
            F.coalesce(F.col("kept_rows"), F.lit(0)).cast("bigint").alias("kept_rows"),
            F.when(stop_page.isNotNull() & ~F.col("present"), F.lit("missing_page"))
            .when(stop_page.isNotNull(), F.lit("no_new_rows"))
            .when(F.col("max_page") > limit, F.lit("page_limit"))
            .otherwise(F.lit("end"))
            .alias("stop_reason"),
        )
    )
