"""Extraction jobs: saved registry pages to typed source tables and page reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from credlake.functions.classify import (
    HOST_FILE_TITLES,
    document_category,
    document_section,
    file_title,
    link_title,
)
from credlake.functions.dates import parse_compact_date, parse_period, parse_short_date
from credlake.functions.numbers import QUANTITY, parse_decimal, parse_integer
from credlake.functions.text import clean_country, repair_text, snake_case, squish
from credlake.functions.urls import (
    embedded_href,
    file_format,
    html_unescape,
    last_path_segment,
    project_id_from_url,
    strip_markup,
)
from credlake.operators.dedup import first_per_key
from credlake.sources.pages import anchors, endpoints, exposed_data, links, outlines, page_profiles, table_rows


def pages_named(pages: DataFrame, names: Sequence[str]) -> DataFrame:
    return pages.where(F.col("page_name").isin(list(names)))


def _cell(i: int) -> Column:
    return F.get(F.col("cells"), i)


def first_table_body(pages: DataFrame, names: Sequence[str], min_cells: int, keep: Sequence[str] = ()) -> DataFrame:
    """Rows of each page's first table, without its first row, having at least min_cells cells."""
    rows = table_rows(pages_named(pages, names), keep)
    return rows.where((F.col("table_idx") == 0) & (F.col("row_idx") > 0) & (F.size("cells") >= min_cells))


# --- host-programme listings -------------------------------------------------

HOST_METHODOLOGY_CELLS = [
    "methodology_code", "host_country", "title", "status", "latest_version", "approval_date_raw",
    "proposed_methodology_code", "proponent", "sectoral_scope", "public_input_start_raw", "public_input_end_raw",
]


def host_methodologies(pages: DataFrame) -> DataFrame:
    """Approved-methodology listing pages to the typed methodology source table."""
    rows = first_table_body(pages, ["jcm_methodologies"], 8)
    named = rows.select("page_id", "row_idx", *[_cell(i).alias(n) for i, n in enumerate(HOST_METHODOLOGY_CELLS)])
    return named.select(
        "page_id", "row_idx", "methodology_code", "host_country", "title", "status", "latest_version",
        "approval_date_raw", parse_short_date("approval_date_raw").alias("approval_date"),
        "proposed_methodology_code", "proponent", "sectoral_scope",
        "public_input_start_raw", parse_compact_date("public_input_start_raw").alias("public_input_start"),
        "public_input_end_raw", parse_compact_date("public_input_end_raw").alias("public_input_end"),
    )


HOST_PROJECT_CELLS = [
    "reference_no", "host_country", "project_title", "status", "registration_date_raw",
    "host_country_participant", "japanese_participant", "methodology_no_raw", "methodology_title_raw",
]


def host_projects(pages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Registered-project listing pages to the typed project source table, with the page's ``keep`` columns."""
    rows = first_table_body(pages, ["jcm_projects"], 9, keep)
    named = rows.select(
        "page_id", "row_idx", "page_url", *keep, *[_cell(i).alias(n) for i, n in enumerate(HOST_PROJECT_CELLS)]
    )
    return named.select(
        "page_id", "row_idx", "reference_no", "host_country", "project_title", "status", "registration_date_raw",
        parse_short_date("registration_date_raw").alias("registration_date"),
        "host_country_participant", "japanese_participant",
        "methodology_no_raw", strip_markup("methodology_no_raw").alias("methodology_no"),
        "methodology_title_raw", strip_markup("methodology_title_raw").alias("methodology_title"),
        embedded_href(html_unescape(F.col("methodology_no_raw")), F.col("page_url")).alias("methodology_url"), *keep,
    )


def host_projects_with_prefix(projects: DataFrame, prefix: str = "MN") -> DataFrame:
    """The subset whose reference starts with a country prefix."""
    return projects.where(F.col("reference_no").startswith(prefix))


# --- issuance ledger -----------------------------------------------------------

# Parties of the bilateral ledger: allocations go to one of these countries.
LEDGER_PARTIES = ["Mongolia", "Japan"]
LEDGER_HEADER_CELLS = ["Project title", "Reference number"]
REFERENCE_PATTERN = r"^MN\d{3}$"

LEDGER_COLUMNS = [
    "page_id", "row_idx", "project_title", "reference_no", "monitoring_period_raw", "monitoring_start",
    "monitoring_end", "decision_date_raw", "decision_date", "total_notified", "country", "notified_amount",
    "issuance_date_raw", "issuance_date", "issued_amount",
]


def classified_ledger_rows(pages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """First-table rows of ledger pages with their row kind."""
    rows = table_rows(pages_named(pages, ["jcm_issuance"]), keep).where(F.col("table_idx") == 0)
    c0, n = _cell(0), F.size("cells")
    kind = (
        F.when((n == 0) | c0.isin(LEDGER_HEADER_CELLS), F.lit("header"))
        .when((n == 1) & ~c0.rlike(REFERENCE_PATTERN) & ~c0.isin(LEDGER_PARTIES), F.lit("title"))
        .when(c0.rlike(REFERENCE_PATTERN), F.lit("full"))
        .when((c0 == "") & (n >= 7) & F.coalesce(_cell(1).contains(" - "), F.lit(False)), F.lit("continuation"))
        .when(c0.isin(LEDGER_PARTIES), F.lit("allocation"))
        .otherwise(F.lit("reject"))
    )
    return rows.select("page_id", "row_idx", "cells", kind.alias("kind"), *keep)


def flatten_ledger(pages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Ragged ledger tables to one row per credit allocation, with the page's ``keep`` columns.

    Title, (reference, total) and (period, decision date) are carried down the
    page's rows independently; a window per page keeps each page in one task,
    which is bounded by the page itself.
    """
    rows = classified_ledger_rows(pages, keep)
    kind = F.col("kind")
    upto = Window.partitionBy("page_id").orderBy("row_idx").rowsBetween(Window.unboundedPreceding, 0)

    def carried(cond: Column, *values: Column) -> Column:
        return F.last(F.when(cond, F.struct(*values)), ignorenulls=True).over(upto)

    is_full, is_cont = kind == "full", kind == "continuation"
    state = rows.select(
        "page_id", "row_idx", "kind", "cells", *keep,
        carried(kind == "title", _cell(0).alias("v")).alias("_title"),
        carried(is_full, _cell(0).alias("ref"), _cell(3).alias("total")).alias("_ref"),
        carried(is_full | is_cont, _cell(1).alias("period"), _cell(2).alias("decision")).alias("_period"),
    )
    offset = F.when(kind == "full", 4).when(kind == "continuation", 3).otherwise(0)

    def emitted(i: int) -> Column:
        return F.get(F.col("cells"), offset + i)

    out = state.where(kind.isin("full", "continuation", "allocation")).select(
        "page_id", "row_idx", *keep,
        F.col("_title.v").alias("project_title"),
        F.col("_ref.ref").alias("reference_no"),
        F.col("_period.period").alias("monitoring_period_raw"),
        F.col("_period.decision").alias("decision_date_raw"),
        parse_integer(F.col("_ref.total")).alias("total_notified"),
        emitted(0).alias("country"),
        parse_integer(emitted(1)).alias("notified_amount"),
        emitted(2).alias("issuance_date_raw"),
        parse_integer(emitted(3)).cast(QUANTITY).alias("issued_amount"),
    )
    start, end = parse_period(F.col("monitoring_period_raw"))
    return out.where(F.col("country").isin(LEDGER_PARTIES)).select(
        "page_id", "row_idx", "project_title", "reference_no", "monitoring_period_raw",
        start.alias("monitoring_start"), end.alias("monitoring_end"),
        "decision_date_raw", parse_short_date("decision_date_raw").alias("decision_date"),
        "total_notified", "country", "notified_amount",
        "issuance_date_raw", parse_short_date("issuance_date_raw").alias("issuance_date"),
        "issued_amount", *keep,
    )


def ledger_rejects(pages: DataFrame) -> DataFrame:
    """Ledger rows that match no row rule, for review."""
    return classified_ledger_rows(pages).where(F.col("kind") == "reject").select("page_id", "row_idx", "cells")


# --- rules and forms -------------------------------------------------------------

def rules_catalog(pages: DataFrame, file_titles: Sequence[tuple[str, str]] = HOST_FILE_TITLES) -> DataFrame:
    """Downloadable documents linked from rules pages, one per (title, format, URL).

    A file whose name holds one of the listed fragments takes the title of the first such fragment. Others are titled by
    their link text without format tags, else by their file name.
    """
    a = anchors(pages_named(pages, ["jcm_rules"]))
    href = F.trim(F.col("href"))
    links = a.where(F.col("href").isNotNull() & (href != "") & ~href.startswith("#")).select(
        "page_id", "pos", "text", F.col("page_url").alias("source_url"), F.col("link_url").alias("file_url")
    )
    typed = links.withColumn("file_format", file_format("file_url")).where(F.col("file_format") != "HTML")
    name = last_path_segment("file_url")
    title = F.coalesce(file_title(name, file_titles), link_title(F.col("text"), name))
    titled = typed.withColumn("document_title", title)
    firsts = first_per_key(titled, ["document_title", "file_format", "file_url"], ["page_id", "pos"], ["source_url"])
    return firsts.select(
        "document_title", "file_format", "file_url",
        document_section(F.col("document_title"), F.col("file_format")).alias("section"),
        document_category(F.col("document_title")).alias("category"),
        "source_url",
    )


def rules_catalog_sorted(pages: DataFrame) -> DataFrame:
    return rules_catalog(pages).orderBy("category", "section", "document_title", "file_format", "file_url")


# --- removal-registry listings ----------------------------------------------------

def keyed_rows(pages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """First-table rows having <td> cells, with td cells paired to snake-cased headers.

    ``pairs`` holds (key, cell) for positions that have both a non-blank header and
    a td cell; a later duplicate header wins when looked up with ``keyed``.
    """
    rows = table_rows(pages, keep).where((F.col("table_idx") == 0) & ~F.col("is_header"))
    tds = F.filter(
        F.arrays_zip(F.col("cells").alias("text"), F.col("tags").alias("tag"), F.col("hrefs").alias("href")),
        lambda x: x["tag"] == "td",
    )
    keys = F.transform(F.col("headers"), lambda h: snake_case(h))
    pairs = F.filter(
        F.zip_with(keys, F.col("tds"), lambda k, c: F.struct(k.alias("key"), c.alias("cell"))),
        lambda p: p["key"].isNotNull() & (p["key"] != "") & p["cell"].isNotNull(),
    )
    return rows.select("page_id", "row_idx", "page_url", *keep, tds.alias("tds"), "headers").select(
        "page_id", "row_idx", "page_url", *keep, "tds", pairs.alias("pairs")
    )


def keyed(key: str) -> Column:
    """The cell under header ``key`` (last duplicate wins), or NULL."""
    return F.try_element_at(F.filter(F.col("pairs"), lambda p: p["key"] == F.lit(key)), F.lit(-1))["cell"]


def registry_projects(pages: DataFrame) -> DataFrame:
    """Saved registry project pages to header-keyed project rows."""
    rows = keyed_rows(pages_named(pages, ["registry_projects"]))
    url = F.get(F.col("tds"), 0)["href"]
    return rows.select(
        "page_id", "row_idx",
        repair_text(keyed("project")["text"]).alias("project_name"),
        repair_text(keyed("supplier")["text"]).alias("supplier"),
        repair_text(keyed("methodology")["text"]).alias("methodology"),
        clean_country(keyed("country")["text"]).alias("country"),
        url.alias("project_url"),
        project_id_from_url(url).alias("project_id"),
    )


def registry_issuances(pages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Saved registry issuance pages to header-keyed issuance rows with parsed quantities."""
    rows = keyed_rows(pages_named(pages, ["registry_issuances", "capture_issuances"]), keep)
    url = F.coalesce(keyed("project")["href"], F.get(F.col("tds"), 2)["href"])
    return rows.select(
        "page_id", "row_idx",
        squish(keyed("issued_date")["text"]).alias("issued_date"),
        parse_decimal(keyed("issued_qty")["text"]).alias("issued_qty"),
        repair_text(keyed("project")["text"]).alias("project_name"),
        repair_text(keyed("supplier")["text"]).alias("supplier"),
        repair_text(keyed("methodology")["text"]).alias("methodology"),
        repair_text(keyed("durability")["text"]).alias("durability"),
        url.alias("project_url"),
        project_id_from_url(url).alias("project_id"), *keep,
    )


# --- saved pages of paged crawls ------------------------------------------------------

# Body-row cells of a paged crawl listing, in column order; a row needs all of them.
CRAWL_PAGE_CELLS = {
    "issuances": ["issued_date", "issued_qty", "project_name", "supplier", "methodology", "durability"],
    "projects": ["project_name", "supplier", "methodology", "country"],
}


def crawl_page_rows(pages: DataFrame, kind: str) -> DataFrame:
    """Body rows of saved crawl pages (page kind ``capture_<kind>``) as crawl rows.

    Cells are taken by position from each row's <td> cells, for rows with at least
    as many cells as the listing has columns. The project link is the row's first
    link whose URL contains '/projects/'; the project id is its path segment after
    '/projects/'. Rows keep their crawl, page number and fetch time, and their
    document position orders them within the page.
    """
    names = CRAWL_PAGE_CELLS[kind]
    crawl = pages_named(pages, [f"capture_{kind}"]).where(
        F.col("capture_id").isNotNull() & F.col("page_number").isNotNull()
    )
    position = ["capture_id", "page_number", "captured_at"]
    rows = table_rows(crawl, position).where(~F.col("is_header"))
    tds = F.filter(F.arrays_zip(F.col("cells").alias("text"), F.col("tags").alias("tag"), F.col("hrefs").alias("href")),
                   lambda x: x["tag"] == "td")
    body = rows.withColumn("tds", tds).where(F.size("tds") >= len(names))
    link = F.try_element_at(
        F.filter(F.transform("tds", lambda x: x["href"]), lambda h: h.contains("/projects/")), F.lit(1)
    )
    cells = [F.get(F.col("tds"), i)["text"].alias(n) for i, n in enumerate(names)]
    if kind == "projects":
        cells[3] = clean_country(F.get(F.col("tds"), 3)["text"]).alias("country")
    return body.select(
        F.struct("table_idx", "row_idx").alias("row_no"), *cells, link.alias("project_url"),
        F.coalesce(project_id_from_url(link), F.lit("")).alias("project_id"), *position, F.col("page_url").alias("source_url"),
    )


# --- generic page reports ----------------------------------------------------------

def html_table_rows(pages: DataFrame) -> DataFrame:
    """Every <tr> of every table of every page, with cell texts and a header flag."""
    return table_rows(pages).select("page_id", "table_idx", "row_idx", "cells", "is_header")


def harvest_links(pages: DataFrame) -> DataFrame:
    """Distinct resolved targets of each page's navigational links, with their first position among these links."""
    return links(pages)


def discover_endpoints(pages: DataFrame) -> DataFrame:
    """API-like and data URLs found in links, scripts and raw page text."""
    return endpoints(pages)


def html_length() -> Column:
    return F.coalesce(F.length("html"), F.lit(0)).cast("bigint")


def profile_pages(pages: DataFrame) -> DataFrame:
    """Per page: size, table count, useful-link count and notes."""
    found = page_profiles(
        pages.withColumn("html_length", html_length()), ["page_name", "url", "http_status", "html_length"])
    notes = F.concat_ws(
        "; ",
        F.when(F.col("tables_found") > 0, F.lit("HTML tables present")).otherwise(F.lit("No HTML tables found")),
        F.when(F.col("has_app_root"), F.lit("page may be JavaScript-rendered")),
        F.when(F.col("links_found") == 0, F.lit("no useful links found in static HTML")),
    )
    return found.select(
        "page_id", "page_name", "url", F.col("http_status").cast("int").alias("http_status"), "html_length",
        "tables_found", "links_found", notes.alias("notes"),
    )


REGISTRY_LISTINGS = ["registry_projects", "registry_issuances"]
LISTING_PAGES = [*REGISTRY_LISTINGS, "capture_issuances"]


def snapshot_note() -> Column:
    """Whether a saved page holds any text."""
    blank = F.col("html").isNull() | (F.trim(F.col("html")) == "")
    return F.when(blank, F.lit("missing saved snapshot")).otherwise(F.lit("saved snapshot scan"))


def access_notes(pages: DataFrame, page_size: int = 10) -> DataFrame:
    """Rows and data endpoints that each saved listing page exposes in static HTML."""
    listing = pages_named(pages, LISTING_PAGES).withColumn("html_length", html_length()).withColumn("notes", snapshot_note())
    found = exposed_data(listing, ["page_name", "url", "http_status", "html_length", "notes"])
    rows = F.coalesce(F.col("first_table_rows") - 1, F.lit(0))
    return found.select(
        "page_id", "page_name", "url", F.col("http_status").cast("int").alias("http_status"), "html_length",
        rows.alias("rows_detected"), F.col("data_urls").alias("useful_links_detected"),
        (rows > page_size).alias("more_than_page"), "notes",
    )


def page_outline(pages: DataFrame, link_sample: int = 100, row_sample: int = 5) -> DataFrame:
    """Structure census per page: title, headings, link sample and first rows of each table."""
    return outlines(pages, ["page_name", "url"], link_sample, row_sample).select(
        "page_id", "page_name", "url", "title", "headings", "links_total", "link_sample", "tables_found", "rows_per_table",
        "table_samples",
    )
