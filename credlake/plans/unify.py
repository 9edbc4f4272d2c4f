"""Unified tables: conform the three registries to shared columns and link them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credlake.functions.classify import evidence_stage, page_title, titled_format
from credlake.functions.numbers import QUANTITY
from credlake.functions.text import blank_to_null, has_value, normalize_text
from credlake.functions.urls import detail_url
from credlake.operators.joins import counted_lookup, repeated, substring_matches
from credlake.operators.ranks import with_rank
from credlake.plans.extract import LISTING_PAGES, REGISTRY_LISTINGS, pages_named, profile_pages, snapshot_note
from credlake.schemas import (
    CATALOGUE,
    DOCUMENT_COLUMNS,
    EVIDENCE_COLUMNS,
    HOST,
    HOST_CREDIT_UNIT,
    ISSUANCE_COLUMNS,
    LINK_COLUMNS,
    METHODOLOGY_COLUMNS,
    PROFILE_COLUMNS,
    PROJECT_COLUMNS,
    REMOVAL_CREDIT_UNIT,
    REMOVALS,
)
from credlake.sources.tables import with_row_position

_NUMERIC = {
    "estimated_annual_credits": QUANTITY,
    "issued_quantity": QUANTITY,
    "project_count": "bigint",
    "approval_date": "date",
    "related_projects_count": "bigint",
    "related_documents_count": "bigint",
    "countries_count": "bigint",
}


def conform(mapping: dict[str, Column], columns: list[str], source: tuple[str, str]) -> list[Column]:
    """Select list in ``columns`` order: mapped values, source constants, NULL for absent fields.

    Text becomes NULL when empty; typed fields are cast to their declared type.
    """
    out = []
    for name in columns:
        if name == "source_id":
            e = F.lit(source[0])
        elif name == "source_name":
            e = F.lit(source[1])
        elif name in mapping:
            e = mapping[name]
        else:
            e = F.lit(None)
        t = _NUMERIC.get(name)
        e = e.cast(t) if t else blank_to_null(e.cast("string"))
        out.append(e.alias(name))
    return out


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


# --- projects ------------------------------------------------------------------

def unified_projects(host_projects: DataFrame, export: DataFrame, registry_projects: DataFrame) -> DataFrame:
    """Union of host, catalogue and registry projects; repeated keys stay."""
    c = F.col
    host = host_projects.select(*conform({
        "source_project_id": c("reference_no"), "project_name": c("project_title"), "country": c("host_country"),
        "status": c("status"), "methodology_name": c("methodology_title"),
        "developer_or_supplier": c("host_country_participant"), "project_url": c("source_url"),
    }, PROJECT_COLUMNS, HOST))
    cat = export.select(*conform({
        "source_project_id": c("gs_id"), "project_name": c("project_name"), "country": c("country"),
        "status": c("status"), "project_type": c("project_type"), "methodology_name": c("methodology"),
        "developer_or_supplier": c("project_developer_name"),
        "estimated_annual_credits": c("estimated_annual_credits"), "project_url": detail_url(c("gs_id")),
    }, PROJECT_COLUMNS, CATALOGUE))
    reg = registry_projects.select(*conform({
        "source_project_id": c("project_id"), "project_name": c("project_name"), "country": c("country"),
        "methodology_name": c("methodology"), "developer_or_supplier": c("supplier"),
        "project_url": c("project_url"),
    }, PROJECT_COLUMNS, REMOVALS))
    return union_all([host, cat, reg])


# --- issuances -----------------------------------------------------------------

def unified_issuances(
    ledger: DataFrame, host_projects: DataFrame, registry_issuances: DataFrame, registry_projects: DataFrame
) -> DataFrame:
    """Ledger allocations and registry issuances with methodology and country.

    Host rows take the project's methodology (recipient country stays); registry
    rows take the project's host country. NULL keys match each other and
    duplicate project keys fan out, as lookups do.
    """
    return repeated(counted_issuances(ledger, host_projects, registry_issuances, registry_projects))


def counted_issuances(
    ledger: DataFrame, host_projects: DataFrame, registry_issuances: DataFrame, registry_projects: DataFrame
) -> DataFrame:
    """The unified issuances with rows that an issuance repeats given once, and their number in ``copies``.

    Issuances and projects without an id all match each other. The full table grows with the product of their
    numbers, this one with the issuances. Figures over issuances are taken from it.
    """
    c = F.col
    led = counted_lookup(ledger, host_projects, "reference_no", "reference_no", ["methodology_title"], ["issuance_date", "issued_amount"])
    host = led.select(*conform({
        "source_project_id": c("reference_no"), "project_name": c("project_title"),
        "issuance_date": F.date_format(c("issuance_date"), "yyyy-MM-dd"),
        "issued_quantity": c("issued_amount"), "credit_unit": F.lit(HOST_CREDIT_UNIT),
        "methodology_name": c("_r_methodology_title"), "country": c("country"), "source_url": c("source_url"),
    }, ISSUANCE_COLUMNS, HOST), "copies")
    reg = counted_lookup(
        registry_issuances, registry_projects, "project_id", "project_id", ["country"], ["issued_date", "issued_qty_value"])
    removal = reg.select(*conform({
        "source_project_id": c("project_id"), "project_name": c("project_name"),
        "issuance_date": c("issued_date"), "issued_quantity": c("issued_qty_value"),
        "credit_unit": F.lit(REMOVAL_CREDIT_UNIT), "methodology_name": c("methodology"),
        "durability": c("durability"), "country": c("_r_country"), "source_url": c("source_url"),
    }, ISSUANCE_COLUMNS, REMOVALS), "copies")
    return union_all([host, removal])


# --- methodologies ---------------------------------------------------------------

HOST_METHODOLOGY_NOTE = "Parsed from JCM Mongolia-Japan methodology listing"
CATALOGUE_METHODOLOGY_NOTE = "Distinct methodology labels from Gold Standard project export"
REMOVAL_METHODOLOGY_NOTE = "Distinct methodology labels from Puro Earth registry projects"


def unified_methodologies(host_methodologies: DataFrame, export: DataFrame, registry_projects: DataFrame) -> DataFrame:
    """Host listing rows plus one row per distinct label of catalogue and registry projects."""
    c = F.col
    host = host_methodologies.select(*conform({
        "methodology_id": c("methodology_code"), "methodology_code": c("methodology_code"),
        "methodology_name": c("title"), "status": c("status"), "version": c("latest_version"),
        "approval_date": c("approval_date"), "sectoral_scope": c("sectoral_scope"),
        "project_count": F.lit(None), "source_url": c("source_url"), "notes": F.lit(HOST_METHODOLOGY_NOTE),
    }, METHODOLOGY_COLUMNS, HOST))
    labels = export.where(c("methodology").isNotNull() & (c("methodology") != "")).groupBy("methodology").agg(
        F.count(F.lit(1)).alias("n")
    )
    cat = labels.select(*conform({
        "methodology_id": c("methodology"), "methodology_name": c("methodology"), "project_count": c("n"),
        "notes": F.lit(CATALOGUE_METHODOLOGY_NOTE),
    }, METHODOLOGY_COLUMNS, CATALOGUE))
    reg_labels = (
        registry_projects.where(c("methodology").isNotNull() & (c("methodology") != ""))
        .groupBy("methodology")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min_by(c("source_url"), F.struct("captured_at", "capture_id", "page_number", "row_no")).alias("url"),
        )
    )
    reg = reg_labels.select(*conform({
        "methodology_id": c("methodology"), "methodology_name": c("methodology"), "project_count": c("n"),
        "source_url": c("url"), "notes": F.lit(REMOVAL_METHODOLOGY_NOTE),
    }, METHODOLOGY_COLUMNS, REMOVALS))
    return union_all([host, cat, reg])


# --- documents -------------------------------------------------------------------

HOST_DOCUMENT_NOTE = "Parsed from JCM Mongolia-Japan rules/forms listing"
# The registry's own pages that count as documents, with their categories.
RECON_PAGES = {
    "document_library": "methodologies, methodology documents",
    "registry_home": "registry overview",
}
RECON_TYPE = "source reconnaissance page"


def unified_documents(rules_forms: DataFrame, page_snapshots: DataFrame, page_notes: bool = True) -> DataFrame:
    """Rules and forms, the registry's document and home pages, and notes on what its listing pages show.

    The ids of rules and forms hold the stored row position. Each kind of registry page counts once, by its first
    snapshot. Only these snapshots are parsed, and without ``page_notes`` none is.
    """
    c = F.col
    rules = with_row_position(rules_forms, "_pos")
    host = rules.select(*conform({
        "document_id": F.concat(F.lit(HOST[0] + ":"), c("_pos").cast("string"), F.lit(":"),
                                F.coalesce(c("document_title"), F.lit(""))),
        "document_title": c("document_title"), "document_category": c("category"),
        "document_type": c("section"), "file_format": c("file_format"), "document_url": c("file_url"),
        "source_url": c("source_url"), "related_entity": c("host_country"), "notes": F.lit(HOST_DOCUMENT_NOTE),
    }, DOCUMENT_COLUMNS, HOST))
    recon_pages = pages_named(page_snapshots, list(RECON_PAGES))
    earliest = recon_pages.groupBy("page_name").agg(
        F.min_by(c("page_id"), F.struct("captured_at", "page_id")).alias("page_id"))
    category = F.create_map(*[F.lit(v) for pair in RECON_PAGES.items() for v in pair])[c("page_name")]
    recon_pages = recon_pages.join(earliest.select("page_id"), "page_id", "left_semi")
    profiles = profile_pages(recon_pages) if page_notes else recon_pages.withColumn("notes", F.lit(None).cast("string"))
    recon = profiles.select(*conform({
        "document_id": F.concat(F.lit(REMOVALS[0] + ":recon:"), c("page_name")),
        "document_title": page_title(c("page_name")), "document_category": category, "document_type": F.lit(RECON_TYPE),
        "file_format": F.lit("HTML"), "document_url": c("url"), "source_url": c("url"),
        "related_entity": F.lit(REMOVALS[1]), "notes": c("notes"),
    }, DOCUMENT_COLUMNS, REMOVALS))
    return union_all([host, recon, access_note_documents(page_snapshots)])


def access_note_documents(page_snapshots: DataFrame) -> DataFrame:
    """One document per saved listing page of the registry's projects and issuances, numbered among all listing pages."""
    c = F.col
    listings = pages_named(page_snapshots, LISTING_PAGES).select("page_id", "page_name", "url", snapshot_note().alias("notes"))
    ranked = with_rank(listings, "page_id", "_rank").where(c("page_name").isin(REGISTRY_LISTINGS))
    listed = F.regexp_replace("page_name", "^registry_", "")
    return ranked.select(*conform({
        "document_id": F.concat_ws(":", F.lit(REMOVALS[0]), F.lit("access_note"), c("_rank").cast("string"), listed),
        "document_title": F.concat(F.lit("Dynamic access note: "), listed),
        "document_category": F.lit("registry access notes"), "document_type": F.lit("access note"),
        "file_format": F.lit("CSV note"), "document_url": c("url"), "source_url": c("url"), "related_entity": listed,
        "notes": c("notes"),
    }, DOCUMENT_COLUMNS, REMOVALS))


# --- methodology links and profiles ---------------------------------------------------

# Host-programme methodology code inside a methodology label.
HOST_CODE_PATTERN = r"\b(MN_AM\d+)\b"


def methodology_links(projects: DataFrame) -> DataFrame:
    """One link per project whose methodology, trimmed, is not blank."""
    c = F.col
    code = F.when(c("source_id") == HOST[0], blank_to_null(F.regexp_extract(c("methodology_name"), HOST_CODE_PATTERN, 1)))
    return projects.where(has_value("methodology_name")).select(
        "source_id", "source_name", "methodology_name", code.alias("methodology_code"),
        "source_project_id", "project_name", "country", "project_url",
    ).select(*LINK_COLUMNS)


def _link_stats(links: DataFrame, key: str) -> DataFrame:
    c = F.col
    example = F.min_by(
        F.struct(c("project_name").alias("name"), c("project_url").alias("url")),
        F.struct("source_project_id", "project_name", "project_url"),
    )
    return links.groupBy("source_id", key).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct(F.when(c("country").isNotNull() & (c("country") != ""), c("country"))).alias("countries"),
        example.alias("example"),
    )


# Shortest methodology name that is matched against document titles.
MIN_NAME_MATCH = 10


def mention_pairs(methodologies: DataFrame, documents: DataFrame) -> DataFrame:
    """(source_id, methodology_code, methodology_name, document_id, document_title, matched_on).

    A same-source document title mentions a methodology when its lower-cased title
    contains the trimmed, lower-cased code (non-blank), or name (10+ characters).
    Pairs come from an exact substring join, never from comparing all pairs.
    """
    c = F.col
    keys = methodologies.select("source_id", "methodology_code", "methodology_name").distinct()
    kinds = F.array(*[
        F.struct(F.lit(kind).alias("kind"), normalize_text(f"methodology_{kind}").alias("pattern"), F.lit(least).alias("least"))
        for kind, least in (("code", 1), ("name", MIN_NAME_MATCH))])
    patterns = keys.select("*", F.inline(kinds)).where(F.length("pattern") >= c("least")).drop("least")
    docs = documents.select("source_id", "document_id", "document_title", F.lower("document_title").alias("title_lc")).where(
        c("title_lc").isNotNull()
    )
    hits = substring_matches(docs, patterns, "source_id", "title_lc", "pattern")
    return hits.groupBy(
        c("p_source_id").alias("source_id"), c("p_methodology_code").alias("methodology_code"),
        c("p_methodology_name").alias("methodology_name"), c("t_document_id").alias("document_id"),
        c("t_document_title").alias("document_title"),
    ).agg(F.when(F.max(F.col("p_kind") == "code"), F.lit("code")).otherwise(F.lit("name")).alias("matched_on"))


NO_DOCUMENT_NOTE = "no clear methodology-specific document match"


def methodology_profiles(methodologies: DataFrame, links: DataFrame, documents: DataFrame) -> DataFrame:
    """One profile per methodology row: link statistics by name (else code) and mentions."""
    c = F.col
    by_name = _link_stats(links, "methodology_name").select(
        c("source_id").alias("_ns"), c("methodology_name").alias("_nk"), F.struct("n", "countries", "example").alias("_by_name")
    )
    by_code = _link_stats(links.where(has_value("methodology_code")), "methodology_code").select(
        c("source_id").alias("_cs"), c("methodology_code").alias("_ck"), F.struct("n", "countries", "example").alias("_by_code")
    )
    doc_counts = (
        mention_pairs(methodologies, documents)
        .groupBy("source_id", "methodology_code", "methodology_name")
        .agg(F.count_distinct("document_id").alias("docs"))
        .select(c("source_id").alias("_ds"), c("methodology_code").alias("_dc"), c("methodology_name").alias("_dn"), "docs")
    )
    m = methodologies
    j = (
        m.join(by_name, (m.source_id == c("_ns")) & (m.methodology_name == c("_nk")), "left")
        .join(by_code, (m.source_id == c("_cs")) & has_value(m.methodology_code) & (m.methodology_code == c("_ck")), "left")
        .join(
            doc_counts,
            (m.source_id == c("_ds")) & m.methodology_code.eqNullSafe(c("_dc")) & m.methodology_name.eqNullSafe(c("_dn")),
            "left",
        )
    )
    stats = F.coalesce(c("_by_name"), c("_by_code"))
    docs = F.coalesce(c("docs"), F.lit(0))
    base_note = F.coalesce(F.trim(c("notes")), F.lit(""))
    note = F.when(docs == 0, F.concat(base_note, F.lit("; " + NO_DOCUMENT_NOTE))).otherwise(base_note)
    note = F.regexp_replace(note, r"^[; ]+|[; ]+$", "")
    return j.select(
        m.source_id, m.source_name, m.methodology_name, m.methodology_code, m.version,
        F.coalesce(stats["n"], F.lit(0)).cast("bigint").alias("related_projects_count"),
        docs.cast("bigint").alias("related_documents_count"),
        F.coalesce(stats["countries"], F.lit(0)).cast("bigint").alias("countries_count"),
        stats["example"]["name"].alias("example_project_name"),
        stats["example"]["url"].alias("example_project_url"),
        blank_to_null(note).alias("notes"),
    ).select(*PROFILE_COLUMNS)


# --- evidence seed -------------------------------------------------------------------

HOST_EVIDENCE_NOTE = "Seeded from JCM rules/forms title; PDF/DOCX contents not parsed"
REMOVAL_EVIDENCE_NOTE = "Seeded from Puro document-library/reconnaissance title only; contents not parsed"


def evidence_seed(rules_forms: DataFrame, documents: DataFrame) -> DataFrame:
    """Rules documents classified by stage, plus registry methodology/library documents."""
    c = F.col
    host = rules_forms.select(*conform({
        "evidence_stage": evidence_stage(c("document_title")),
        "evidence_document_type": titled_format(c("document_title"), c("file_format")),
        "document_title": c("document_title"), "document_url": c("file_url"),
        "relevance_note": F.lit(HOST_EVIDENCE_NOTE),
    }, EVIDENCE_COLUMNS, HOST))

    def has(col, word):
        return F.coalesce(F.lower(c(col)).contains(word), F.lit(False))

    picked = documents.where(
        (c("source_id") == REMOVALS[0])
        & (has("document_title", "methodolog") | has("document_title", "document library")
           | has("document_category", "methodolog") | has("document_category", "document")
           | has("document_url", "document-library"))
    )
    reg = picked.select(*conform({
        "evidence_stage": F.lit("methodology_approval"), "evidence_document_type": c("document_type"),
        "document_title": c("document_title"), "document_url": c("document_url"),
        "relevance_note": F.lit(REMOVAL_EVIDENCE_NOTE),
    }, EVIDENCE_COLUMNS, REMOVALS))
    return union_all([host, reg])
