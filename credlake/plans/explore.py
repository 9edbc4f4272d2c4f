"""Explorer computations over unified tables: searches, facets, roll-ups, signals."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from credlake.functions.dates import parse_issue_date
from credlake.functions.numbers import QUANTITY
from credlake.functions.text import has_value, is_blank
from credlake.operators.aggregates import (
    arg_max_label,
    count_by,
    most_frequent,
    one_row,
    quantity_by,
    row_count,
    top_values,
    total_quantity,
)
from credlake.operators.filters import explore, non_blank
from credlake.operators.joins import copies

# Search columns and facet columns of each explorer view.
PROJECT_SEARCH = ["project_name", "developer_or_supplier", "country", "methodology_name", "source_project_id"]
PROJECT_FACETS = ["source_name", "country", "project_type", "methodology_name", "status"]
ISSUANCE_SEARCH = ["project_name", "methodology_name", "country", "source_project_id"]
ISSUANCE_FACETS = ["source_name", "methodology_name", "durability", "credit_unit"]
DOCUMENT_SEARCH = ["document_title", "document_url"]
DOCUMENT_FACETS = ["source_name", "document_type"]
METHODOLOGY_SEARCH = ["methodology_name", "methodology_code", "methodology_id", "sectoral_scope"]
METHODOLOGY_FACETS = ["source_name"]
EVIDENCE_SEARCH = ["document_title", "relevance_note"]
EVIDENCE_FACETS = ["source_name", "evidence_stage", "evidence_document_type"]
PROFILE_SEARCH = ["methodology_name", "methodology_code", "notes"]
PROFILE_FACETS = ["source_name"]


def project_search(projects: DataFrame, query: str = "", facets: Mapping[str, Iterable[str]] | None = None) -> DataFrame:
    return explore(projects, PROJECT_SEARCH, query, facets, PROJECT_FACETS)


def issuance_search(issuances: DataFrame, query: str = "", facets: Mapping[str, Iterable[str]] | None = None) -> DataFrame:
    return explore(issuances, ISSUANCE_SEARCH, query, facets, ISSUANCE_FACETS)


def document_search(documents: DataFrame, query: str = "", facets: Mapping[str, Iterable[str]] | None = None) -> DataFrame:
    return explore(documents, DOCUMENT_SEARCH, query, facets, DOCUMENT_FACETS)


def methodology_search(methodologies: DataFrame, query: str = "", facets: Mapping[str, Iterable[str]] | None = None) -> DataFrame:
    found = explore(methodologies, METHODOLOGY_SEARCH, query, facets, METHODOLOGY_FACETS)
    return found.select("source_id", "methodology_id", "methodology_code", "methodology_name", "sectoral_scope", "project_count")


def evidence_search(evidence: DataFrame, query: str = "", facets: Mapping[str, Iterable[str]] | None = None) -> DataFrame:
    return explore(evidence, EVIDENCE_SEARCH, query, facets, EVIDENCE_FACETS)


def profile_search(profiles: DataFrame, query: str = "", facets: Mapping[str, Iterable[str]] | None = None) -> DataFrame:
    return explore(profiles, PROFILE_SEARCH, query, facets, PROFILE_FACETS)


EXPORT_ORDER = ["source_id", "source_project_id", "project_name"]
EXPORT_COLUMNS = ["source_id", "source_project_id", "project_name", "country", "methodology_name",
                  "developer_or_supplier", "project_url"]


def export_view(found: DataFrame, one_partition: bool = False) -> DataFrame:
    """Rows of a project search in a stable order, every other column as a tie-breaker.

    ``one_partition`` is for one file: the rows are then sorted by the task that writes them, which spills to disk.
    """
    rest = [c for c in found.columns if c not in EXPORT_ORDER]
    order = [F.asc_nulls_first(c) for c in EXPORT_ORDER + rest]
    ordered = found.repartition(1).sortWithinPartitions(*order) if one_partition else found.orderBy(*order)
    return ordered.select(*EXPORT_COLUMNS)


def facet_values(projects: DataFrame, issuances: DataFrame) -> DataFrame:
    """Distinct non-empty values with row counts for each facet column.

    Each table is scanned once: its facet columns are unpivoted to
    (column_name, value) pairs and counted in one combining aggregate.
    """
    parts = []
    for table, df, cols in (("projects", projects, PROJECT_FACETS), ("issuances", issuances, ISSUANCE_FACETS)):
        long = df.select(*cols, copies(df).alias("copies")).unpivot(["copies"], cols, "column_name", "value")
        parts.append(
            non_blank(long, "value").groupBy("column_name", "value").agg(row_count(long).alias("rows"))
            .select(F.lit(table).alias("table_name"), "column_name", "value", "rows")
        )
    return parts[0].unionByName(parts[1])


def active_sources(projects: DataFrame, issuances: DataFrame) -> DataFrame:
    """Distinct non-blank source names over projects and issuances."""
    names = projects.select("source_name").unionByName(issuances.select("source_name"))
    return non_blank(names, "source_name").distinct()


# --- roll-ups ------------------------------------------------------------------

def quantity_by_methodology(issuances: DataFrame) -> DataFrame:
    out = quantity_by(issuances, ["credit_unit", "methodology_name"], ["methodology_name"], count_rows=True)
    return out.orderBy(F.desc("total_quantity"), "credit_unit", "methodology_name")


def quantity_by_country(issuances: DataFrame) -> DataFrame:
    out = quantity_by(issuances, ["credit_unit", "country"], ["country"])
    return out.orderBy(F.desc("total_quantity"), "credit_unit", "country")


def quantity_by_durability(issuances: DataFrame) -> DataFrame:
    out = quantity_by(issuances, ["credit_unit", "durability"], ["durability"])
    return out.orderBy(F.desc("total_quantity"), "credit_unit", "durability")


def quantity_by_source(issuances: DataFrame) -> DataFrame:
    out = quantity_by(issuances, ["source_name", "credit_unit"], ["source_name"], count_rows=True)
    return out.select("source_name", "credit_unit", "issuance_rows", "total_quantity").orderBy(
        F.desc("total_quantity"), "source_name", "credit_unit"
    )


def quantity_by_year(issuances: DataFrame) -> DataFrame:
    """Quantity per (unit, year); unreadable dates form one NULL-year row per unit."""
    dated = issuances.withColumn("year", F.year(parse_issue_date("issuance_date")).cast("int"))
    out = dated.groupBy("credit_unit", "year").agg(
        total_quantity(copies=copies(issuances)).alias("total_quantity"), row_count(issuances).alias("issuance_rows")
    )
    return out.orderBy("credit_unit", F.asc_nulls_last("year"))


def projects_by_source(projects: DataFrame) -> DataFrame:
    return count_by(projects, "source_name", "project_rows").orderBy(F.desc("project_rows"), "source_name")


def top_countries(projects: DataFrame, k: int = 25) -> DataFrame:
    return top_values(projects, "country", k, "projects")


def top_project_types(projects: DataFrame, k: int = 20) -> DataFrame:
    parts = [
        top_values(projects, c, k, "projects").select(F.lit(c).alias("section"), F.col(c).alias("value"), "projects")
        for c in ("project_type", "methodology_name")
    ]
    return parts[0].unionByName(parts[1])


def top_methodologies_by_projects(methodologies: DataFrame, k: int = 20) -> DataFrame:
    return (
        methodologies.where(F.col("project_count").isNotNull())
        .orderBy(F.desc("project_count"), "source_id", "methodology_id")
        .limit(k)
        .select("source_id", "methodology_id", "methodology_name", "project_count")
    )


def top_profiles(profiles: DataFrame, k: int = 25) -> DataFrame:
    return (
        profiles.orderBy(F.desc("related_projects_count"), "source_id", "methodology_name")
        .limit(k)
        .select("source_id", "methodology_name", "methodology_code", "related_projects_count",
                "countries_count", "related_documents_count")
    )


def source_share(projects: DataFrame) -> DataFrame:
    """Each source's share of counted project rows, one decimal, halves to even."""
    counted = count_by(non_blank(projects, "source_name"), "source_name", "projects")
    total = F.sum("projects").over(Window.partitionBy())
    return counted.select(
        "source_name", "projects", F.bround(F.col("projects") * 100.0 / total, 1).cast("double").alias("share_pct")
    ).orderBy(F.desc("projects"), "source_name")


def profile_histograms(profiles: DataFrame, k: int = 20) -> DataFrame:
    by_countries = count_by(profiles, "countries_count", "profiles").select(
        F.lit("countries_count").alias("section"), F.col("countries_count").cast("bigint").alias("value"), "profiles"
    )
    by_projects = (
        count_by(profiles, "related_projects_count", "profiles")
        .orderBy(F.desc("profiles"), "related_projects_count")
        .limit(k)
        .select(F.lit("related_projects_count").alias("section"),
                F.col("related_projects_count").cast("bigint").alias("value"), "profiles")
    )
    return by_countries.unionByName(by_projects)


def inventory_summary(inventory: DataFrame) -> DataFrame:
    """Candidate sources per priority and per recommended next action; blank is NULL."""
    parts = []
    for section in ("priority", "recommended_next_action"):
        value = F.when(is_blank(section), F.lit(None).cast("string")).otherwise(F.col(section))
        parts.append(
            inventory.groupBy(value.alias("value")).agg(F.count(F.lit(1)).alias("sources"))
            .select(F.lit(section).alias("section"), "value", "sources")
        )
    return parts[0].unionByName(parts[1]).orderBy("section", F.desc("sources"), F.asc_nulls_first("value"))


def coverage_matrix(inventory: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per inventory source: rows of each unified table with that source, 0 when none."""
    out = inventory.select("source_id", "source_name", "access_status", "primary_formats")
    for name, df in tables.items():
        counts = df.groupBy(F.col("source_id").alias("_sid")).agg(F.count(F.lit(1)).alias(name))
        out = out.join(counts, out.source_id == counts._sid, "left").drop("_sid")
        out = out.withColumn(name, F.coalesce(F.col(name), F.lit(0)).cast("bigint"))
    return out


# --- signals -----------------------------------------------------------------------

def overview(t: Mapping[str, DataFrame]) -> DataFrame:
    """One row of table sizes and catalogue-wide distinct counts and total quantity.

    Each table is derived once and reduced to one row; these rows are then merged. Links and
    profiles are not derived at all: every project that names a methodology is one link, and every
    methodology has one profile. Source names are gathered as sets: they are the registry display names
    the unified tables assign, so each set holds at most one entry per registry.
    """
    def present(c: str) -> Column:
        return F.when(F.col(c).isNotNull() & (F.col(c) != ""), F.col(c))

    rows = F.count(F.lit(1))
    parts = [
        t["projects"].agg(
            rows.alias("projects"), F.count_distinct(present("country")).alias("countries"),
            F.count_distinct(present("project_type")).alias("project_types"),
            F.count_if(has_value("methodology_name")).alias("links"), F.collect_set(present("source_name")).alias("names")),
        t["issuances"].agg(
            row_count(t["issuances"]).alias("issuances"),
            total_quantity(copies=copies(t["issuances"])).alias("total_quantity"),
            F.collect_set(present("source_name")).alias("names")),
        t["methodologies"].agg(rows.alias("methodologies"), rows.alias("profiles")),
        t["documents"].agg(rows.alias("documents")),
        t["evidence"].agg(rows.alias("evidence")),
    ]
    merged = reduce(lambda one, other: one.unionByName(other, allowMissingColumns=True), parts)
    sizes = ["projects", "issuances", "methodologies", "documents", "links", "profiles", "evidence"]
    sources = F.size(F.array_distinct(F.flatten(F.collect_list("names")))).cast("bigint")
    return merged.agg(
        *[F.max(c).alias(c) for c in sizes], sources.alias("sources"),
        *[F.max(c).alias(c) for c in ("countries", "project_types", "total_quantity")])


def project_signals(spark: SparkSession, projects: DataFrame) -> DataFrame:
    stats = projects.agg(F.struct(
        F.count(F.lit(1)).alias("rows"), F.count_if(is_blank("methodology_name")).alias("missing"),
    )).scalar()
    return one_row(
        spark,
        project_rows=stats["rows"],
        top_source=most_frequent(projects, "source_name"),
        top_country=most_frequent(projects, "country"),
        top_methodology=most_frequent(projects, "methodology_name"),
        missing_methodology=stats["missing"],
    )


def incomplete_issuance() -> Column:
    """True for an issuance row with a blank date text or no quantity."""
    return is_blank("issuance_date") | F.col("issued_quantity").isNull()


def missing_core_fields(issuances: DataFrame) -> DataFrame:
    """Issuance rows with a blank date text or no quantity."""
    return issuances.where(incomplete_issuance())


def issuance_signals(spark: SparkSession, issuances: DataFrame) -> DataFrame:
    """One row of headline figures. The issuances are read once and reduced to sums per registry and methodology."""
    c = F.col
    groups = issuances.groupBy("source_name", "methodology_name").agg(
        row_count(issuances).alias("rows"), total_quantity(copies=copies(issuances)).alias("quantity"),
        row_count(issuances, incomplete_issuance()).alias("incomplete"))
    labels = F.array(*[F.struct(F.lit(kind).alias("kind"), label.alias("label")) for kind, label in (
        ("all", F.lit("all")), ("source", c("source_name")), ("methodology", c("methodology_name")))])
    sums = groups.select("rows", "quantity", "incomplete", F.inline(labels)).groupBy("kind", "label").agg(
        *[F.sum(n).alias(n) for n in ("rows", "quantity", "incomplete")])

    def total(name: str, kind: str) -> Column:
        return F.coalesce(F.max(F.when(c("kind") == "all", c(name))), F.lit(0)).cast(kind)

    def top(kind: str) -> Column:
        return F.min_by("label", F.when((c("kind") == kind) & ~is_blank("label"), F.struct(-c("quantity"), c("label"))))

    return sums.agg(
        total("rows", "bigint").alias("issuance_rows"), total("quantity", QUANTITY).alias("total_quantity"),
        top("source").alias("top_source_by_quantity"), top("methodology").alias("top_methodology_by_quantity"),
        total("incomplete", "bigint").alias("incomplete_rows"))


def methodology_signals(spark: SparkSession, methodologies: DataFrame) -> DataFrame:
    stats = methodologies.agg(F.struct(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("project_count") > 0).alias("with_projects"),
    )).scalar()
    return one_row(
        spark,
        methodology_rows=stats["rows"],
        top_source=most_frequent(methodologies, "source_name"),
        with_projects=stats["with_projects"],
        most_linked=arg_max_label(methodologies, "methodology_name", F.col("project_count")),
    )


def document_signals(spark: SparkSession, documents: DataFrame) -> DataFrame:
    return one_row(
        spark,
        document_rows=documents.agg(F.count(F.lit(1))).scalar(),
        top_source=most_frequent(documents, "source_name"),
        top_document_type=most_frequent(documents, "document_type"),
    )


def profile_signals(spark: SparkSession, profiles: DataFrame) -> DataFrame:
    stats = profiles.agg(F.struct(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.when(~is_blank("source_name"), F.col("source_name"))).alias("sources"),
        F.coalesce(F.sum("related_projects_count"), F.lit(0)).alias("linked"),
        F.count_if(F.col("related_projects_count") > 0).alias("with_projects"),
    )).scalar()
    return one_row(
        spark,
        profile_rows=stats["rows"],
        sources=stats["sources"],
        linked_projects=stats["linked"].cast("bigint"),
        profiles_with_projects=stats["with_projects"],
        top_profile=arg_max_label(profiles, "methodology_name", F.col("related_projects_count")),
    )


def evidence_signals(evidence: DataFrame) -> DataFrame:
    """Rows per stage with overall rows, stages and sources on every row."""
    per_stage = count_by(evidence, "evidence_stage", "documents")
    totals = evidence.agg(F.struct(
        F.count(F.lit(1)).alias("all_rows"),
        F.count_distinct(F.when(~is_blank("evidence_stage"), F.col("evidence_stage"))).alias("stages"),
        F.count_distinct(F.when(~is_blank("source_name"), F.col("source_name"))).alias("sources"),
    )).scalar()
    return per_stage.select(
        "evidence_stage", "documents", totals["all_rows"].alias("all_rows"), totals["stages"].alias("stages"),
        totals["sources"].alias("sources"),
    ).orderBy(F.desc("documents"), "evidence_stage")
