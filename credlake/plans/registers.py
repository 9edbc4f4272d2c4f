"""The removal registry's own issuance lists, saved page by page for single projects.

A page lists issuances by serial. It may be fetched again later, show corrected quantities, or repeat a row of the page
before. Serials tell issuances apart that the crawled listing cannot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credlake.functions.numbers import QUANTITY, parse_decimal
from credlake.functions.text import blank_to_null
from credlake.functions.urls import project_id_from_url
from credlake.operators.aggregates import total_quantity
from credlake.operators.filters import non_blank
from credlake.plans.extract import keyed, keyed_rows
from credlake.sources.pages import with_html

KEY = ["project_id", "serial"]
# Where a sighting stands among all sightings of its serial.
SEEN = ["captured_at", "page_id", "row_idx"]
LISTED = ["issued_date", "issued_qty", "supplier", "methodology", "durability"]


def project_pages(pages: DataFrame) -> DataFrame:
    """Fetched issuance lists that name a project in their URL, with its ``project_id``."""
    fetched = with_html(pages.where(F.col("http_status") == 200))
    return fetched.withColumn("project_id", project_id_from_url("url")).where(F.col("project_id").isNotNull())


def sightings(pages: DataFrame) -> DataFrame:
    """One row per table row that shows a serial: the key, where it was seen, and what it said."""
    rows = keyed_rows(project_pages(pages), ["project_id", "captured_at"])

    def text(name: str) -> Column:
        return keyed(name)["text"].alias(name)

    return rows.select(
        "project_id", text("serial"), *SEEN, text("issued_date"), parse_decimal(keyed("issued_qty")["text"]).alias("issued_qty"),
        text("supplier"), text("methodology"), text("durability"),
    ).where(F.col("serial") != "")


def issuance_register(seen: DataFrame) -> DataFrame:
    """One row per issuance, as last seen, with its first quantity and the number of sightings.

    Smallest, largest and count do not depend on the order in which sightings arrive, and are combined before the
    shuffle, so a busy project is no burden. The same plan keeps the register of a stream.
    """
    register = seen.groupBy(*KEY).agg(
        F.max(F.struct(*SEEN, *LISTED)).alias("newest"), F.min(F.struct(*SEEN, "issued_qty")).alias("oldest"),
        F.count(F.lit(1)).alias("sightings"),
    )
    newest, oldest = F.col("newest.issued_qty"), F.col("oldest.issued_qty")
    return register.select(
        *KEY, *[F.col(f"newest.{c}").alias(c) for c in LISTED], oldest.alias("first_qty"), "sightings",
        (~newest.eqNullSafe(oldest)).alias("corrected"),
    )


def issuance_crosscheck(pages: DataFrame, crawled: DataFrame) -> DataFrame:
    """Issuances and quantity of each project in the registry's own lists and in the crawled table.

    Of a list that was fetched repeatedly, the latest fetch counts, also if it has no rows. ``disagrees`` is null for
    projects without a saved list, where there is nothing to check.
    """
    lists = project_pages(pages).groupBy("url", "project_id").agg(F.max(F.struct("captured_at", "page_id")).alias("latest"))
    latest = lists.select(F.col("latest.page_id").alias("page_id"))
    single = sightings(pages).join(latest, "page_id", "left_semi").groupBy(*KEY).agg(
        F.max_by("issued_qty", F.struct(*SEEN)).alias("issued_qty"))
    counted = single.groupBy("project_id").agg(F.count(F.lit(1)).alias("issuances"), total_quantity("issued_qty").alias("quantity"))
    register = lists.select("project_id").distinct().join(counted, "project_id", "left").select(
        "project_id", F.lit(True).alias("saved"), F.col("issuances").alias("register_issuances"),
        F.col("quantity").alias("register_quantity"))
    crawl = non_blank(crawled, "project_id").groupBy("project_id").agg(
        F.count(F.lit(1)).alias("crawl_issuances"), total_quantity("issued_qty_value").alias("crawl_quantity"))
    both = register.join(crawl, "project_id", "full").select(
        "project_id", "saved",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("register_issuances", "crawl_issuances")],
        *[F.coalesce(c, F.lit(0)).cast(QUANTITY).alias(c) for c in ("register_quantity", "crawl_quantity")],
    )
    difference = (F.col("register_quantity") - F.col("crawl_quantity")).cast(QUANTITY)
    return both.withColumn("difference", difference).select(
        "project_id", "register_issuances", "crawl_issuances", "register_quantity", "crawl_quantity", "difference",
        F.when(F.col("saved"), F.col("difference") != 0).alias("disagrees"))


def values_digest(quantity: str) -> Column:
    """128 bits of the SHA-256 of what a row says of an issuance, with null as empty text and the quantity as a number.

    Each part follows its length, so the parts cannot run together.
    """
    texts = [F.col(c) for c in ("project_id", "issued_date", "supplier", "methodology", "durability")]
    parts = [F.coalesce(c, F.lit("")) for c in (*texts, F.col(quantity).cast(QUANTITY).cast("string"))]
    return F.unhex(F.substring(F.sha2(F.concat_ws(" ", *[x for c in parts for x in (F.length(c).cast("string"), c)]), 256), 1, 32))


def corrected_issuances(seen: DataFrame, crawled: DataFrame) -> DataFrame:
    """The crawled issuances, corrected by what the registry's own lists say.

    ``seen`` are sightings. A crawled row is known to the register if any sighting of a serial showed its values, also a
    quantity that was corrected since; the register's row then replaces it. Other crawled rows stay, without a serial.
    ``origin`` tells where an issuance was found: both, register or crawl.

    Both sides are compared by digests of their values, so the texts of the crawled rows are shuffled only once.
    """
    shown = seen.select(*KEY, values_digest("issued_qty").alias("_values")).distinct()
    crawl = crawled.select("project_id", *LISTED[:1], F.col("issued_qty_value").alias("issued_qty"), *LISTED[2:],
                           values_digest("issued_qty_value").alias("_values"))
    matched = shown.join(crawl.select("_values"), "_values", "left_semi").select(*KEY).distinct().withColumn("origin", F.lit("both"))
    register = issuance_register(seen).join(matched, KEY, "left").withColumn("origin", F.coalesce("origin", F.lit("register")))
    rest = crawl.join(shown.select("_values"), "_values", "left_anti").withColumn("serial", F.lit(None).cast("string")).withColumn(
        "origin", F.lit("crawl"))
    columns = [*KEY, *LISTED, "origin"]
    both = register.select(*columns).unionByName(rest.select(*columns))
    return both.select(*[F.col(c) if c == "issued_qty" else blank_to_null(c).alias(c) for c in columns])
