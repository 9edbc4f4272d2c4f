"""Column lists of the unified tables, in their published order."""

PROJECT_COLUMNS = [
    "source_id", "source_name", "source_project_id", "project_name", "country", "status",
    "project_type", "methodology_name", "developer_or_supplier", "estimated_annual_credits", "project_url",
]
ISSUANCE_COLUMNS = [
    "source_id", "source_name", "source_project_id", "project_name", "issuance_date", "issued_quantity",
    "credit_unit", "methodology_name", "durability", "country", "source_url",
]
METHODOLOGY_COLUMNS = [
    "source_id", "source_name", "methodology_id", "methodology_code", "methodology_name", "status",
    "version", "approval_date", "sectoral_scope", "project_count", "source_url", "notes",
]
DOCUMENT_COLUMNS = [
    "source_id", "source_name", "document_id", "document_title", "document_category", "document_type",
    "file_format", "document_url", "source_url", "related_entity", "notes",
]
LINK_COLUMNS = [
    "source_id", "source_name", "methodology_name", "methodology_code", "source_project_id",
    "project_name", "country", "project_url",
]
PROFILE_COLUMNS = [
    "source_id", "source_name", "methodology_name", "methodology_code", "version", "related_projects_count",
    "related_documents_count", "countries_count", "example_project_name", "example_project_url", "notes",
]
EVIDENCE_COLUMNS = [
    "source_id", "source_name", "evidence_stage", "evidence_document_type", "document_title",
    "document_url", "relevance_note",
]

# The three registries: source id and display name.
HOST = ("jcm_mn", "JCM Mongolia-Japan")
CATALOGUE = ("gold_standard", "Gold Standard")
REMOVALS = ("puro_earth", "Puro Earth")

# Credit units of the host programme and the removal registry.
HOST_CREDIT_UNIT = "JCM credit"
REMOVAL_CREDIT_UNIT = "CORC"
