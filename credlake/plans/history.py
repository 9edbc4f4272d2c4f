"""What changed at the registries over time, read from their saved pages and crawls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from credlake.functions.dates import parse_issue_date
from credlake.functions.text import blank_to_null, clean_country, has_value, repair_text
from credlake.plans.captures import ISSUANCE_CAPTURES, squished
from credlake.plans.extract import flatten_ledger, host_projects
from credlake.schemas import HOST, REMOVALS

# Fields of a host project whose change is logged.
WATCHED = ["status", "project_title", "host_country_participant", "japanese_participant", "methodology_no"]


def host_project_changes(pages: DataFrame) -> DataFrame:
    """Projects that the host programme added, removed or changed from one saved listing to the next.

    Listings are numbered by fetch time, and each is joined with the one before it by project. A page without rows is no
    listing, so a broken fetch removes nothing. Of a reference listed twice, the last row counts. Only listings, one
    row each, are put in order by one task; their rows stay distributed by project and listing.
    """
    rows = host_projects(pages.where(F.col("http_status") == 200), ["captured_at"])
    in_order = Window.orderBy("captured_at", "page_id")
    listings = rows.select("page_id", "captured_at").distinct().withColumn("number", F.row_number().over(in_order))
    state = rows.where(blank_to_null("reference_no").isNotNull()).groupBy("page_id", "reference_no").agg(
        F.max_by(F.struct(*WATCHED), "row_idx").alias("state"))
    numbered = state.join(listings, "page_id").select("reference_no", "number", "state")
    before = numbered.select("reference_no", (F.col("number") + 1).alias("number"), F.col("state").alias("previous"))
    now, then = F.col("state"), F.col("previous")
    compared = numbered.join(before, ["reference_no", "number"], "full").where(~now.eqNullSafe(then))
    change = F.when(then.isNull(), "added").when(now.isNull(), "removed").otherwise("changed")
    # The rows of the last listing have no later listing to be missing from; the inner join leaves them out.
    return compared.join(listings, "number").select(
        "reference_no", "page_id", F.to_date("captured_at").alias("seen_on"), change.alias("change"),
        now["status"].alias("status"), then["status"].alias("previous_status"))


VERSIONED = ["project_name", "supplier", "methodology", "country"]


def registry_project_history(captures: DataFrame) -> DataFrame:
    """The versions of every crawled project: how it was listed, from when to when, and which version is current.

    A version lasts while a project's repaired values stay the same from one sighting to the next; values that return later
    start a new one. A project's sightings are put in order together. There is about one for each crawl that lists it.
    """
    values = [blank_to_null(clean_country(c) if c == "country" else repair_text(c)).alias(c) for c in VERSIONED]
    place = ["captured_at", "capture_id", "page_number", "row_no"]
    rows = captures.where(has_value("project_id")).select("project_id", *place, F.struct(*values).alias("listed"))
    in_order = Window.partitionBy("project_id").orderBy(*place)
    first = F.row_number().over(in_order) == 1
    starts = first | ~F.col("listed").eqNullSafe(F.lag("listed").over(in_order))
    numbered = rows.withColumn("starts", starts.cast("int")).withColumn("version", F.sum("starts").over(in_order))
    versions = numbered.groupBy("project_id", "version").agg(
        F.first("listed").alias("listed"), F.min("captured_at").alias("first_seen"), F.max("captured_at").alias("last_seen"),
        F.count(F.lit(1)).alias("sightings"))
    newest = F.max("version").over(Window.partitionBy("project_id"))
    return versions.select(
        "project_id", "version", *[F.col(f"listed.{c}").alias(c) for c in VERSIONED], "first_seen", "last_seen", "sightings",
        (F.col("version") == newest).alias("is_current"))


def issuance_lag(captures: DataFrame, pages: DataFrame) -> DataFrame:
    """Days from issue to first capture, as exact quartiles per registry and year of issue.

    Every crawled row counts, also after a crawl's stop. Lags are whole days, so the exact quartiles need one count per
    distinct lag, whatever the number of issuances. Issue dates that cannot be read form one row per registry.
    """
    first = F.min("captured_at").alias("captured_at")
    crawled = squished(captures, ISSUANCE_CAPTURES).groupBy(*ISSUANCE_CAPTURES.signature).agg(first)
    allocations = flatten_ledger(pages, ["captured_at"]).groupBy(
        "reference_no", "monitoring_period_raw", "country", "issuance_date_raw", "issuance_date", "issued_amount").agg(first)
    issued = crawled.select(F.lit(REMOVALS[0]).alias("source_id"), parse_issue_date("issued_date").alias("issued"), "captured_at")
    issued = issued.unionByName(
        allocations.select(F.lit(HOST[0]).alias("source_id"), F.col("issuance_date").alias("issued"), "captured_at"))
    lag = F.when(F.col("issued").isNotNull(), F.datediff(F.to_date("captured_at"), "issued"))
    lagged = issued.select("source_id", F.year("issued").cast("int").alias("issue_year"), lag.alias("lag"))
    quartiles = F.percentile("lag", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    found = lagged.groupBy("source_id", "issue_year").agg(
        F.count(F.lit(1)).alias("issuances"), F.min("lag").alias("min_days"), quartiles.alias("q"),
        F.max("lag").alias("max_days"), F.count_if(F.col("lag") < 0).alias("early"))
    return found.select(
        "source_id", "issue_year", "issuances", "min_days", F.get("q", F.lit(0)).alias("q1_days"),
        F.get("q", F.lit(1)).alias("median_days"), F.get("q", F.lit(2)).alias("q3_days"), "max_days", "early")
