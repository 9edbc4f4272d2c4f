"""Rule-based labels for documents: evidence stage, section, category, display type."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from credlake.functions.text import col_, squish

# Evidence stages of the project cycle, in rule order: the first stage whose
# keyword occurs in the lower-cased title wins. 'issuance' only counts when the
# title does not also mention 'withdrawal'.
EVIDENCE_STAGE_RULES = [
    ("sustainable_development", ["sustainable development", "sdip"]),
    ("methodology_approval", ["methodology", "reference emissions"]),
    ("validation", ["validation", "third-party entity"]),
    ("monitoring", ["monitoring"]),
    ("verification", ["verification"]),
    ("issuance", ["issuance"]),
    ("credit_allocation", ["allocation"]),
    ("withdrawal_or_change", ["withdrawal", "change", "revision", "modalities of communication"]),
    ("project_design", ["project design document", "pdd", "registration"]),
]
OTHER_STAGE = "other"

# Titles of the bilateral framework documents and the rules document itself.
BILATERAL_TITLES = ["Bilateral Document", "Modification of Bilateral Document"]
RULES_TITLES = BILATERAL_TITLES + ["Rules and Guidelines"]

# Titles the host programme gives its rules and forms files, keyed by a fragment
# of the file name, in the order they are tested: the first fragment found in the
# file name (case-sensitive) names the document.
HOST_FILE_TITLES = [
    ("bilateral_document", "Bilateral Document"),
    ("modification_bilat_doc", "Modification of Bilateral Document"),
    ("JCM_MN_RG", "Rules and Guidelines"),
    ("F_PIN", "Project Idea Note"),
    ("F_MoC", "Modalities of Communication Statement Form"),
    ("F_Asst_Req", "Assessment of Reference Emissions Request Form"),
    ("F_Crd_Allc", "Percentage of Credit Allocation Form"),
    ("F_Reg_Req", "Project Registration Request Form"),
    ("F_Imp_Rep", "Project Implementation Report Form"),
    ("F_Iss_Req", "Credits Issuance Request Form"),
    ("F_Ren_Req", "Renewal of Crediting Period Request Form"),
    ("F_AMR_Req", "Approved Methodology Revision Request Form"),
    ("F_PRC_Req", "Post-Registration Change Request Form"),
    ("F_RW_Req", "Registration Request Withdrawal Form"),
    ("F_PW_Req", "Project Withdrawal Request Form"),
    ("F_IW_Req", "Issuance Request Withdrawal Form"),
    ("F_PM", "Proposed Methodology Form"),
    ("F_PDD", "Project Design Document Form"),
    ("F_SDIP", "Sustainable Development Implementation Plan Form"),
    ("F_SDIR", "Sustainable Development Implementation Report Form"),
    ("F_TPE", "Application Form for Designation as a Third-Party Entity"),
    ("F_Val_Rep", "Validation Report Form"),
    ("F_Vrf_Rep", "Verification Report Form"),
    ("Rules_and_Guidelines", "Download All Rules and Guidelines"),
    ("Forms_Mongolia", "Download All Forms"),
]

# Format tags stripped from link text when it becomes a document title.
LINK_FORMAT_TAGS = r"(?i)\[(PDF|WORD|EXCEL|ZIP)\]"


def evidence_stage(title: Column | str) -> Column:
    """Classify a document title into an evidence stage by ordered keywords."""
    t = F.coalesce(F.lower(col_(title)), F.lit(""))
    expr = None
    for stage, words in EVIDENCE_STAGE_RULES:
        cond = None
        for w in words:
            hit = t.contains(w)
            cond = hit if cond is None else (cond | hit)
        if stage == "issuance":
            cond = cond & ~t.contains("withdrawal")
        expr = F.when(cond, F.lit(stage)) if expr is None else expr.when(cond, F.lit(stage))
    return expr.otherwise(F.lit(OTHER_STAGE))


def titled_format(title: Column | str, fmt: Column | str) -> Column:
    """'title (FORMAT)', or the title alone when the format is blank."""
    t = F.coalesce(col_(title), F.lit(""))
    f = col_(fmt)
    return F.when(f.isNull() | (f == ""), t).otherwise(F.concat(t, F.lit(" ("), f, F.lit(")")))


def link_title(text: Column | str, file_name: Column | str) -> Column:
    """Link text without format tags, white space collapsed; else the file name."""
    t = squish(F.regexp_replace(squish(text), LINK_FORMAT_TAGS, ""))
    return F.when(F.coalesce(t, F.lit("")) != "", t).otherwise(col_(file_name))


def file_title(file_name: Column | str, titles: list[tuple[str, str]]) -> Column:
    """The title of the first (fragment, title) whose fragment occurs in the file name, else NULL."""
    name = col_(file_name)
    expr = None
    for fragment, title in titles:
        hit = name.contains(fragment)
        expr = F.when(hit, F.lit(title)) if expr is None else expr.when(hit, F.lit(title))
    return expr if expr is not None else F.lit(None).cast("string")


def document_section(title: Column | str, fmt: Column | str) -> Column:
    """Archive for ZIP files, Rules and Guidelines for framework titles, else Forms."""
    return (
        F.when(col_(fmt) == "ZIP", F.lit("Archive"))
        .when(col_(title).isin(RULES_TITLES), F.lit("Rules and Guidelines"))
        .otherwise(F.lit("Forms"))
    )


def document_category(title: Column | str) -> Column:
    """General for bilateral framework documents, else Project Cycle."""
    return F.when(col_(title).isin(BILATERAL_TITLES), F.lit("General")).otherwise(F.lit("Project Cycle"))


def page_title(page_name: Column | str) -> Column:
    """'document_library' becomes 'Document Library'."""
    return F.initcap(F.translate(col_(page_name), "_", " "))
