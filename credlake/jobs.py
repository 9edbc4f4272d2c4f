"""Runnable jobs: each takes a SparkSession and the folder of raw registry inputs.

Every function returns a lazy DataFrame; callers decide whether to show, count or
write it. Search jobs take their parameters as keyword arguments; with none they
return every row.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credlake.plans import (
    audits, captures, catalogue, comparisons, explore, extract, history, ingest, market, quality, registers, unify, validation,
)
from credlake.plans.model import RegistryModel
from credlake.schemas import METHODOLOGY_COLUMNS
from credlake.sources import pages
from credlake.streaming.state import shared_root

Facets = Mapping[str, Iterable[str]] | None


def model(spark: SparkSession, folder: str) -> RegistryModel:
    """The registry model of one input folder: raw tables and lazily derived ones."""
    return RegistryModel(spark, folder)


def stored_model(spark: SparkSession, folder: str, store: str | None = None) -> RegistryModel:
    """A model that writes each derived table once, for reports that take many figures from the same tables.

    The tables go to ``store``, by default a new folder under the session's checkpoint folder.
    """
    return RegistryModel(spark, folder, store or f"{shared_root(spark)}/credlake-tables/{uuid.uuid4().hex}")


# --- source tables ----------------------------------------------------------------

def ingest_project_export(spark: SparkSession, folder: str) -> DataFrame:
    """The catalogue export with snake-cased headers, trimmed id, parsed credits and flags."""
    return model(spark, folder).export.select(*ingest.EXPORT_COLUMNS)


def export_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Export lines per status, top 10 countries and top 10 project types."""
    return ingest.export_summary(model(spark, folder).export_projects)


def consolidate_project_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Paged project crawls merged into one deduplicated project table."""
    return model(spark, folder).registry_projects.select(*captures.PROJECT_CAPTURE_COLUMNS)


def consolidate_issuance_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Paged issuance crawls merged into one deduplicated issuance table."""
    return model(spark, folder).registry_issuances.select(*captures.ISSUANCE_CAPTURE_COLUMNS)


def consolidate_issuance_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Saved pages of paged issuance crawls, read positionally and merged like crawl rows."""
    rows = extract.crawl_page_rows(model(spark, folder).page_snapshots, "issuances")
    return captures.consolidate(rows, captures.ISSUANCE_CAPTURES).select(*captures.ISSUANCE_CAPTURE_COLUMNS)


def capture_stop_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per crawl: pages kept, rows kept and why the crawl stopped."""
    m = model(spark, folder)
    return captures.stop_report(m.capture_projects, captures.PROJECT_CAPTURES).unionByName(
        captures.stop_report(m.capture_issuances, captures.ISSUANCE_CAPTURES)
    )


def capture_row_audit(spark: SparkSession, folder: str, review_dir: str | None = None) -> DataFrame:
    """What became of every crawled row: kept, repeated or dropped, and whether its content was lost.

    The dropped rows are written with all their columns to ``review_dir``, one table per listing; by default to a
    new folder under the session's checkpoint folder. Each listing is audited once, and both tables are taken from the
    stored audit.
    """
    m = stored_model(spark, folder)
    review_dir = review_dir or f"{shared_root(spark)}/credlake-reviews/{uuid.uuid4().hex}"
    out = []
    for rows, spec in ((m.capture_projects, captures.PROJECT_CAPTURES), (m.capture_issuances, captures.ISSUANCE_CAPTURES)):
        firsts = m.derived(f"first_{spec.kind}", captures.first_digests(captures.digested(rows, spec)))
        audit = m.derived(f"audited_{spec.kind}", audits.crawl_row_audit(rows, spec, firsts=firsts, brief=True))
        audit.where(F.col("fate").isin(audits.DROPPED)).write.parquet(f"{review_dir}/{spec.kind}")
        out.append(audit.select(F.lit(spec.kind).alias("kind"), "capture_id", "page_number", "row_no", "fate", "lost"))
    return out[0].unionByName(out[1])


def source_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """When each dataset was last collected, and how many fetches have failed since."""
    m = model(spark, folder)
    return audits.source_freshness(m.page_snapshots, m.issuance_pages, m.capture_projects, m.capture_issuances)


def ledger_period_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Monitoring periods of each ledger reference that overlap earlier ones or leave a gap after them."""
    return audits.period_gaps(model(spark, folder).ledger_records)


def registry_issuance_crosscheck(spark: SparkSession, folder: str) -> DataFrame:
    """Per project: issuances and quantity in the registry's own lists against the crawled issuance table."""
    m = model(spark, folder)
    return registers.issuance_crosscheck(m.issuance_pages, m.registry_issuances)


def host_project_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Host-programme projects added, removed or changed from one saved listing to the next."""
    return history.host_project_changes(model(spark, folder).page_snapshots)


def issuance_lag(spark: SparkSession, folder: str) -> DataFrame:
    """How long after issue each issuance was first captured, per registry and year of issue."""
    m = model(spark, folder)
    return history.issuance_lag(m.capture_issuances, m.page_snapshots)


def project_track_record(spark: SparkSession, folder: str) -> DataFrame:
    """The issuance record of every project: quantity, first and last issue, active years, share of its registry."""
    m = model(spark, folder)
    return comparisons.project_track_record(m.projects, m.ledger_records, m.registry_issuances)


def cross_registry_projects(spark: SparkSession, folder: str) -> DataFrame:
    """Projects listed under the same name and country in several registries."""
    return comparisons.cross_registry_projects(model(spark, folder).projects)


def build_corrected_issuances(spark: SparkSession, folder: str) -> DataFrame:
    """Crawled issuances with quantities, serials and missing rows from the registry's own lists.

    The lists are read once; what they show is written to the checkpoint folder, since it is compared in several ways.
    So are the crawled issuances, with the columns that are compared.
    """
    m = stored_model(spark, folder)
    crawled = model(spark, folder).registry_issuances.select(
        "project_id", "issued_date", "issued_qty_value", "supplier", "methodology", "durability")
    return registers.corrected_issuances(
        m.derived("sightings", registers.sightings(m.issuance_pages)), m.derived("crawled_issuances", crawled))


def build_registry_project_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version in which the crawls listed each registry project."""
    return history.registry_project_history(model(spark, folder).capture_projects)


def build_developer_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Projects, markets, estimates and issued removals of every developer and supplier."""
    m = model(spark, folder)
    return market.developer_profiles(m.projects, m.registry_issuances)


def removal_market_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """How concentrated removals are among suppliers, per year of issue and methodology."""
    return market.removal_market_concentration(model(spark, folder).registry_issuances)


def issuance_outliers(spark: SparkSession, folder: str, factor: float = 100) -> DataFrame:
    """Issuances whose quantity is far from what their project usually gets."""
    return market.issuance_outliers(model(spark, folder).registry_issuances, factor)


def ledger_vintages(spark: SparkSession, folder: str) -> DataFrame:
    """Credits of the host programme by project, recipient country and calendar year of the reductions."""
    return market.ledger_vintages(model(spark, folder).ledger_records)


def extract_host_methodologies(spark: SparkSession, folder: str) -> DataFrame:
    """Methodology listing pages of the host programme as the typed methodology source table."""
    return extract.host_methodologies(model(spark, folder).page_snapshots)


def extract_host_projects(spark: SparkSession, folder: str) -> DataFrame:
    """Project listing pages of the host programme as the typed registered-project table, markup decoded."""
    return extract.host_projects(model(spark, folder).page_snapshots)


def extract_host_projects_mn(spark: SparkSession, folder: str) -> DataFrame:
    """Registered host-programme projects whose reference starts with 'MN'."""
    return extract.host_projects_with_prefix(extract.host_projects(model(spark, folder).page_snapshots), "MN")


def ledger_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger table rows that match no row rule, kept for review beside the flattened ledger."""
    return extract.ledger_rejects(model(spark, folder).page_snapshots)


def flatten_issuance_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Ragged ledger pages flattened to one row per credit allocation, parent values carried down."""
    return extract.flatten_ledger(model(spark, folder).page_snapshots)


def extract_rules_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Downloadable rules and forms documents linked from the rules pages, with format, title and section."""
    return extract.rules_catalog(model(spark, folder).page_snapshots)


def extract_registry_projects(spark: SparkSession, folder: str) -> DataFrame:
    """Removal-registry project pages as header-keyed rows with repaired text and clean countries."""
    return extract.registry_projects(model(spark, folder).page_snapshots)


def extract_registry_issuances(spark: SparkSession, folder: str) -> DataFrame:
    """Removal-registry issuance pages as header-keyed rows with parsed quantities and project links."""
    return extract.registry_issuances(model(spark, folder).page_snapshots)


def html_table_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every table row of every saved page with its cell texts, for inspecting any page kind."""
    return extract.html_table_rows(model(spark, folder).page_snapshots)


def harvest_links(spark: SparkSession, folder: str) -> DataFrame:
    """Each page's distinct navigational link targets with the position of their first occurrence."""
    return extract.harvest_links(model(spark, folder).page_snapshots)


def discover_endpoints(spark: SparkSession, folder: str) -> DataFrame:
    """API-like and data URLs found in each page's links, scripts and raw text, to plan further crawls."""
    return extract.discover_endpoints(model(spark, folder).page_snapshots)


def profile_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: size, tables, useful links and whether it looks script-rendered."""
    return extract.profile_pages(model(spark, folder).page_snapshots)


def page_faults(spark: SparkSession, folder: str) -> DataFrame:
    """Pages that could not be read to their end, with the reason."""
    return pages.page_faults(model(spark, folder).page_snapshots)


def access_notes(spark: SparkSession, folder: str) -> DataFrame:
    """Per registry listing page: rows and data endpoints its static HTML exposes."""
    return extract.access_notes(model(spark, folder).page_snapshots)


def page_outline(spark: SparkSession, folder: str) -> DataFrame:
    """Structure census of each page: title, headings, link samples and first rows of every table."""
    return extract.page_outline(model(spark, folder).page_snapshots)


# --- unified tables -----------------------------------------------------------------

def build_unified_projects(spark: SparkSession, folder: str) -> DataFrame:
    """Projects of all registries conformed to the shared project columns, repeated keys kept."""
    return model(spark, folder).projects


def build_unified_issuances(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger allocations and registry issuances conformed to the shared issuance columns."""
    return model(spark, folder).issuances


def build_unified_methodologies(spark: SparkSession, folder: str) -> DataFrame:
    """The methodology dimension: host listing rows plus distinct labels used by projects."""
    return model(spark, folder).methodologies.select(*METHODOLOGY_COLUMNS)


def build_unified_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The document index: rules and forms plus the registry's document and home pages."""
    return model(spark, folder).documents


def build_methodology_links(spark: SparkSession, folder: str) -> DataFrame:
    """One link per unified project that names a methodology, with host-programme codes extracted."""
    return model(spark, folder).links


def build_methodology_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per methodology: linked projects, countries, an example project and mentioning documents."""
    return model(spark, folder).profiles


def build_evidence_seed(spark: SparkSession, folder: str) -> DataFrame:
    """Rules and registry documents classified into evidence stages of the project cycle."""
    return model(spark, folder).evidence


def document_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Same-source documents whose titles mention a methodology's code or name."""
    m = model(spark, folder)
    pairs = unify.mention_pairs(m.methodologies, m.document_titles)
    ids = m.methodologies.select("source_id", "methodology_id", "methodology_code", "methodology_name")
    j = ids.join(
        pairs,
        (ids.source_id == pairs.source_id)
        & ids.methodology_code.eqNullSafe(pairs.methodology_code)
        & ids.methodology_name.eqNullSafe(pairs.methodology_name),
    )
    return j.select(ids.source_id, "methodology_id", "document_id", "document_title", "matched_on").distinct()


def methodology_link_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Linked project rows and distinct countries per methodology name and per code."""
    return quality.methodology_link_stats(model(spark, folder).links)


# --- explorer -------------------------------------------------------------------------

def project_search(spark: SparkSession, folder: str, query: str = "", facets: Facets = None) -> DataFrame:
    """Unified projects matching a text query and facet selections; no parameters returns all."""
    return explore.project_search(model(spark, folder).projects, query, facets)


def issuance_search(spark: SparkSession, folder: str, query: str = "", facets: Facets = None) -> DataFrame:
    """Unified issuances matching a text query and facet selections; no parameters returns all."""
    return explore.issuance_search(model(spark, folder).issuances, query, facets)


def document_search(spark: SparkSession, folder: str, query: str = "", facets: Facets = None) -> DataFrame:
    """Documents whose title or URL holds a query, by source and document type facets."""
    return explore.document_search(model(spark, folder).documents, query, facets)


def methodology_search(spark: SparkSession, folder: str, query: str = "", facets: Facets = None) -> DataFrame:
    """Methodologies whose name, code, id or scope holds a query, by source facet."""
    return explore.methodology_search(model(spark, folder).methodologies, query, facets)


def evidence_search(spark: SparkSession, folder: str, query: str = "", facets: Facets = None) -> DataFrame:
    """Evidence seed rows whose title or relevance note holds the query, by stage and type facets."""
    return explore.evidence_search(model(spark, folder).evidence, query, facets)


def profile_search(spark: SparkSession, folder: str, query: str = "", facets: Facets = None) -> DataFrame:
    """Methodology profiles whose name, code or notes hold the query, by source facet."""
    return explore.profile_search(model(spark, folder).profiles, query, facets)


def export_filtered_projects(spark: SparkSession, folder: str, query: str = "", facets: Facets = None) -> DataFrame:
    """A project search in download order; write it with ``credlake.sources.tables.write_csv``."""
    return explore.export_view(explore.project_search(model(spark, folder).projects, query, facets))


def write_filtered_projects_csv(
    spark: SparkSession, folder: str, path: str, query: str = "", facets: Facets = None
) -> DataFrame:
    """Write the filtered project view as one headered CSV file in download order; return the view."""
    from credlake.sources.tables import write_csv

    found = explore.project_search(model(spark, folder).projects, query, facets)
    write_csv(explore.export_view(found, one_partition=True), path, single_file=True)
    return explore.export_view(found)


def facet_values(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct non-blank values of each facet column of projects and issuances, for filter menus."""
    m = model(spark, folder)
    return explore.facet_values(m.projects, m.counted_issuances)


def active_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Registries that contribute any project or issuance."""
    m = model(spark, folder)
    return explore.active_sources(m.projects, m.counted_issuances)


def quantity_by_methodology(spark: SparkSession, folder: str) -> DataFrame:
    """Issued quantity and rows per methodology and credit unit, largest first."""
    return explore.quantity_by_methodology(model(spark, folder).counted_issuances)


def quantity_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Issued quantity per issuance country and credit unit, largest first."""
    return explore.quantity_by_country(model(spark, folder).counted_issuances)


def quantity_by_durability(spark: SparkSession, folder: str) -> DataFrame:
    """Registry removal quantity per durability class."""
    return explore.quantity_by_durability(model(spark, folder).counted_issuances)


def quantity_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Issued quantity and issuance rows per registry and credit unit."""
    return explore.quantity_by_source(model(spark, folder).counted_issuances)


def quantity_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Issued quantity per calendar year of issue; rows whose date cannot be read form their own row."""
    return explore.quantity_by_year(model(spark, folder).counted_issuances)


def projects_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Unified project rows per registry, largest first."""
    return explore.projects_by_source(model(spark, folder).projects)


def top_countries(spark: SparkSession, folder: str) -> DataFrame:
    """The 25 countries with the most unified projects."""
    return explore.top_countries(model(spark, folder).projects)


def top_project_types(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 most frequent project types and methodologies among unified projects."""
    return explore.top_project_types(model(spark, folder).projects)


def top_methodologies_by_projects(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 methodologies with the largest project counts."""
    return explore.top_methodologies_by_projects(model(spark, folder).methodologies)


def top_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """The 25 methodology profiles with the most linked projects."""
    return explore.top_profiles(model(spark, folder).profiles)


def source_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each registry's share of unified projects, in percent to one decimal."""
    return explore.source_share(model(spark, folder).projects)


def profile_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Methodology profiles by country count and by linked-project count."""
    return explore.profile_histograms(model(spark, folder).profiles)


def inventory_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate registries counted by priority and by recommended next action."""
    return explore.inventory_summary(model(spark, folder).source_inventory)


def coverage_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Per registry: methodologies, profiles, documents and evidence rows beside its inventory notes."""
    m = model(spark, folder)
    tables = {"methodologies": m.methodologies, "profiles": m.profiles, "documents": m.document_titles, "evidence": m.evidence}
    return explore.coverage_matrix(m.source_inventory, tables)


def source_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per-registry diagnostics before unification: counts, countries, statuses and quantities."""
    return quality.source_summary(stored_model(spark, folder))


def overview(spark: SparkSession, folder: str) -> DataFrame:
    """One row of catalogue-wide sizes, distinct counts and total quantity."""
    m = model(spark, folder)
    return explore.overview({
        "projects": m.projects, "issuances": m.counted_issuances, "methodologies": m.methodologies, "documents": m.document_titles,
        "evidence": m.evidence,
    })


def project_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Headline figures of a project list: size, most common source, country and methodology."""
    return explore.project_signals(spark, model(spark, folder).projects)


def issuance_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Headline figures of issuances: rows, quantity, top source and methodology by quantity."""
    return explore.issuance_signals(spark, model(spark, folder).counted_issuances)


def methodology_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Headline figures of methodologies: rows, largest source, most-linked methodology."""
    return explore.methodology_signals(spark, model(spark, folder).methodologies)


def document_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Headline figures of the document index: rows, most common source and type."""
    return explore.document_signals(spark, model(spark, folder).document_titles)


def profile_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Headline figures of methodology profiles: rows, sources, linked projects, top profile."""
    return explore.profile_signals(spark, model(spark, folder).profiles)


def evidence_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Evidence seed rows per stage with overall stage and source counts."""
    return explore.evidence_signals(model(spark, folder).evidence)


def methodology_editions(spark: SparkSession, folder: str) -> DataFrame:
    """Families and editions of methodologies, the projects that use each, and whether a later edition exists."""
    return catalogue.methodology_editions(model(spark, folder).projects)


def programme_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Members, countries and estimated credits of every programme of activities, through all levels."""
    return catalogue.programme_rollup(model(spark, folder).export_projects)


# --- data quality -----------------------------------------------------------------------

def validate_sources(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """How many rows of the raw tables break each rule. The rows themselves are written to ``quarantine``.

    That must be a new folder; by default it is made beside the tables that ``build_all_unified`` writes.
    """
    from credlake.plans.build import default_output_dir

    m = model(spark, folder)
    tables = {name: getattr(m, name) for name in dict.fromkeys(rule.table for rule in validation.RULES)}
    return validation.validate_sources(
        spark, tables, quarantine or f"{default_output_dir(spark)}/quarantine/{uuid.uuid4().hex}")


def missing_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per column of the unified project table, largest first."""
    return quality.missing_profile(model(spark, folder).projects)


def duplicate_project_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every unified project row whose non-blank id occurs more than once within its registry."""
    return quality.duplicate_rows(model(spark, folder).projects)


def duplicate_project_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Each duplicated project key with its row count."""
    return quality.duplicate_keys(model(spark, folder).projects)


def unmatched_issuances(spark: SparkSession, folder: str) -> DataFrame:
    """Issuance rows whose project is not in the project table of the same registry."""
    m = model(spark, folder)
    return quality.unmatched_issuances(m.counted_issuances, m.projects)


def projects_missing_methodology(spark: SparkSession, folder: str) -> DataFrame:
    """Unified projects that name no methodology."""
    return quality.projects_missing_methodology(model(spark, folder).projects)


def issuances_missing_core_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Issuance rows without an issue date or a quantity."""
    return quality.issuances_missing_core_fields(model(spark, folder).issuances)


def health_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Six data-health checks over projects and issuances, each healthy at zero violations."""
    m = model(spark, folder)
    return quality.health_checks(m.projects, m.counted_issuances)


def ledger_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per ledger project period: notified total against allocations, issue against decision dates."""
    return quality.ledger_reconciliation(model(spark, folder).ledger_records)


def text_repair_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Crawled text values the repair rules change, with how many rows hold each."""
    m = model(spark, folder)
    return quality.text_repair_audit({"capture_projects": m.capture_projects, "capture_issuances": m.capture_issuances})


def methodology_label_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Methodology labels that differ only by case or white space within a registry."""
    return quality.methodology_label_variants(model(spark, folder).projects)


def qa_report(spark: SparkSession, folder: str) -> DataFrame:
    """The full quality report over all unified tables as (table, section, key, value) rows."""
    m = stored_model(spark, folder)
    unmatched = m.derived("unmatched_issuances", quality.unmatched_issuances(m.counted_issuances, m.projects))
    return quality.qa_report({**m.unified(), "issuances": m.counted_issuances}, unmatched)


# Source and unified tables the census expects, and those whose absence fails it.
CENSUS_TABLES = [
    "host_methodologies", "host_projects", "ledger_records", "rules_forms", "export_projects",
    "registry_projects", "registry_issuances", "source_inventory",
    "projects", "issuances", "methodologies", "documents", "methodology_project_links",
    "methodology_profiles", "evidence_requirements_seed",
]
CENSUS_REQUIRED = {"projects", "issuances", "host_methodologies", "host_projects", "ledger_records"}


def census_tables(m: RegistryModel) -> dict[str, DataFrame | None]:
    """Every expected output table of a folder, or None where it cannot be built. Equal issuances may be counted in one row."""
    from credlake.sources.tables import MissingTable

    def safe(getter):
        try:
            return getter()
        except MissingTable:
            return None

    found = {
        "host_methodologies": safe(lambda: m.host_methodologies),
        "host_projects": safe(lambda: m.host_projects),
        "ledger_records": safe(lambda: m.ledger_records),
        "rules_forms": safe(lambda: m.rules_forms),
        "export_projects": safe(lambda: m.export),
        "registry_projects": safe(lambda: m.registry_projects),
        "registry_issuances": safe(lambda: m.registry_issuances),
        "source_inventory": safe(lambda: m.source_inventory),
    }
    for name, getter in (
        ("projects", lambda: m.projects), ("issuances", lambda: m.counted_issuances),
        ("methodologies", lambda: m.methodologies), ("documents", lambda: m.documents),
        ("methodology_project_links", lambda: m.links), ("methodology_profiles", lambda: m.profiles),
        ("evidence_requirements_seed", lambda: m.evidence),
    ):
        found[name] = safe(getter)
    return found


# --- streaming ---------------------------------------------------------------------

def stream_issuance_captures(spark: SparkSession, folder: str, run_folder: str | None = None) -> DataFrame:
    """Consolidate the issuance crawl table as a stream, run until idle; return the upserted table.

    Progress and the result live in ``run_folder`` (default: a new folder under the
    session's shared checkpoint folder). Calling again with the same folder resumes
    from the recorded progress.
    """
    from credlake.sources.tables import stream_table
    from credlake.streaming.captures import CaptureConsolidation
    from credlake.streaming.state import new_run_folder

    job = CaptureConsolidation(spark, run_folder or new_run_folder(spark, "issuance-captures"))
    job.start(stream_table(spark, folder, "capture_issuances"), available_now=True).awaitTermination()
    return job.table()


def stream_snapshot_extraction(spark: SparkSession, folder: str, run_folder: str | None = None) -> DataFrame:
    """Extract registry issuance rows from the snapshot table as a stream, run until idle."""
    from credlake.sources.tables import stream_table
    from credlake.streaming.snapshots import SnapshotExtraction
    from credlake.streaming.state import new_run_folder

    job = SnapshotExtraction(spark, run_folder or new_run_folder(spark, "snapshot-extraction"))
    job.start(stream_table(spark, folder, "page_snapshots"), available_now=True).awaitTermination()
    return job.table()


def stream_issuance_register(spark: SparkSession, folder: str, run_folder: str | None = None) -> DataFrame:
    """Keep a register of single issuances from the saved lists as a stream, run until idle; return the register.

    ``run_folder`` holds the register and the progress, as for the other streams.
    """
    from credlake.sources.tables import stream_table
    from credlake.streaming.register import IssuanceRegister
    from credlake.streaming.state import new_run_folder

    job = IssuanceRegister(spark, run_folder or new_run_folder(spark, "issuance-register"))
    job.start(stream_table(spark, folder, "issuance_pages"), available_now=True).awaitTermination()
    return job.table()


def table_census(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of every expected output table, flagging required tables that are missing."""
    return quality.table_census(spark, census_tables(stored_model(spark, folder)), CENSUS_REQUIRED)


def build_all_unified(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild and write every source and unified table; return unified row counts."""
    from credlake.plans.build import build_all

    return build_all(spark, folder, out_dir)


def rebuild_issuances_from_pages(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild and write the unified issuance table from saved pages alone."""
    from credlake.plans.build import rebuild_from_pages

    return rebuild_from_pages(spark, folder, out_dir)
