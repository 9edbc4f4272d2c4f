"""The registry model: raw inputs of one folder and every table derived from them.

Derived tables are lazy DataFrames built once per model instance, so a job that
needs several of them shares one plan per table.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from credlake.operators.joins import repeated
from credlake.plans import captures, ingest, unify
from credlake.sources.tables import read_table

PAGE_SNAPSHOTS_SCHEMA = (
    "page_id bigint, page_name string, url string, capture_id string, page_number int, http_status int, "
    "captured_at timestamp, html string"
)
CAPTURE_PROJECTS_SCHEMA = (
    "capture_id string, page_number int, row_no int, project_name string, supplier string, methodology string, "
    "country string, project_url string, project_id string, source_url string, captured_at timestamp"
)
CAPTURE_ISSUANCES_SCHEMA = (
    "capture_id string, page_number int, row_no int, issued_date string, issued_qty string, project_name string, "
    "supplier string, methodology string, durability string, project_url string, project_id string, "
    "source_url string, captured_at timestamp"
)
ISSUANCE_PAGES_SCHEMA = (
    "page_id bigint, url string, page_number int, http_status int, captured_at timestamp, html string"
)
LEDGER_SCHEMA = (
    "standard string, mechanism string, project_title string, reference_no string, monitoring_period_raw string, "
    "monitoring_start date, monitoring_end date, decision_date_raw string, decision_date date, "
    "total_notified bigint, country string, notified_amount bigint, issuance_date_raw string, "
    "issuance_date date, issued_amount decimal(38,6), source_url string"
)
RULES_SCHEMA = (
    "standard string, mechanism string, host_country string, category string, section string, "
    "document_title string, file_format string, file_url string, source_url string"
)
EXPORT_SCHEMA = (
    "gsid string, poa_gsid string, project_name string, project_developer_name string, status string, "
    "country string, project_type string, methodology string, estimated_annual_credits string, "
    "programme_of_activities string, description string, sustainable_development_goals string"
)

# Inputs the unified build cannot do without; the others may be absent.
REQUIRED_INPUTS = {"host_methodologies", "host_projects", "ledger_records"}
# CSV inputs whose free-text fields may hold line breaks.
MULTILINE_INPUTS = {"export_projects"}


class RegistryModel:
    """Raw registry inputs in ``folder`` (one Parquet dataset per table) and derived tables.

    With ``store``, each derived table is written to that folder when it is first used, and read from there. Reports that
    take many figures from the same tables then derive every table once.
    """

    def __init__(self, spark: SparkSession, folder: str, store: str | None = None):
        self.spark = spark
        self.folder = folder
        self.store = store

    def derived(self, name: str, df: DataFrame) -> DataFrame:
        """The table itself, or its written copy if the model has a store."""
        if self.store is None:
            return df
        path = f"{self.store}/{name}"
        df.write.parquet(path)
        return self.spark.read.parquet(path)

    def raw(self, name: str, schema: str | None = None) -> DataFrame:
        return read_table(
            self.spark, self.folder, name, schema=schema, required=name in REQUIRED_INPUTS or schema is None,
            multiline=name in MULTILINE_INPUTS,
        )

    # raw inputs
    @cached_property
    def page_snapshots(self) -> DataFrame:
        return self.raw("page_snapshots", PAGE_SNAPSHOTS_SCHEMA)

    @cached_property
    def capture_projects(self) -> DataFrame:
        return self.raw("capture_projects", CAPTURE_PROJECTS_SCHEMA)

    @cached_property
    def capture_issuances(self) -> DataFrame:
        return self.raw("capture_issuances", CAPTURE_ISSUANCES_SCHEMA)

    @cached_property
    def issuance_pages(self) -> DataFrame:
        return self.raw("issuance_pages", ISSUANCE_PAGES_SCHEMA)

    @cached_property
    def export_projects(self) -> DataFrame:
        return self.raw("export_projects", EXPORT_SCHEMA)

    @cached_property
    def ledger_records(self) -> DataFrame:
        return self.raw("ledger_records", LEDGER_SCHEMA)

    @cached_property
    def host_methodologies(self) -> DataFrame:
        return self.raw("host_methodologies")

    @cached_property
    def host_projects(self) -> DataFrame:
        return self.raw("host_projects")

    @cached_property
    def rules_forms(self) -> DataFrame:
        return self.raw("rules_forms", RULES_SCHEMA)

    @cached_property
    def source_inventory(self) -> DataFrame:
        return self.raw("source_inventory")

    # source tables
    @cached_property
    def export(self) -> DataFrame:
        return ingest.ingest_project_export(self.export_projects)

    @cached_property
    def registry_projects(self) -> DataFrame:
        return self.derived("registry_projects", captures.consolidated_projects(self.capture_projects))

    @cached_property
    def registry_issuances(self) -> DataFrame:
        return self.derived("registry_issuances", captures.consolidated_issuances(self.capture_issuances))

    # unified tables
    @cached_property
    def projects(self) -> DataFrame:
        return self.derived("projects", unify.unified_projects(self.host_projects, self.export, self.registry_projects))

    @cached_property
    def issuances(self) -> DataFrame:
        return repeated(self.counted_issuances)

    @cached_property
    def counted_issuances(self) -> DataFrame:
        """The unified issuances with equal rows of an issuance counted instead of repeated, for figures over them."""
        return self.derived("issuances", unify.counted_issuances(
            self.ledger_records, self.host_projects, self.registry_issuances, self.registry_projects
        ))

    @cached_property
    def methodologies(self) -> DataFrame:
        return self.derived("methodologies", unify.unified_methodologies(self.host_methodologies, self.export, self.registry_projects))

    @cached_property
    def documents(self) -> DataFrame:
        return self.derived("documents", unify.unified_documents(self.rules_forms, self.page_snapshots))

    @cached_property
    def document_titles(self) -> DataFrame:
        """The document index without notes on pages, which spares parsing any page."""
        return unify.unified_documents(self.rules_forms, self.page_snapshots, page_notes=False)

    @cached_property
    def links(self) -> DataFrame:
        return self.derived("links", unify.methodology_links(self.projects))

    @cached_property
    def profiles(self) -> DataFrame:
        return self.derived("profiles", unify.methodology_profiles(self.methodologies, self.links, self.document_titles))

    @cached_property
    def evidence(self) -> DataFrame:
        return self.derived("evidence", unify.evidence_seed(self.rules_forms, self.document_titles))

    def unified(self) -> dict[str, DataFrame]:
        """The seven unified tables by name."""
        return {
            "projects": self.projects,
            "issuances": self.issuances,
            "methodologies": self.methodologies,
            "documents": self.documents,
            "methodology_project_links": self.links,
            "methodology_profiles": self.profiles,
            "evidence_requirements_seed": self.evidence,
        }

