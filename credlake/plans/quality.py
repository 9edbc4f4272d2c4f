"""Data-quality audits over source and unified tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from credlake.functions.text import clean_country, is_blank, repair_text, squish
from credlake.operators.aggregates import count_by, one_row, row_count, top_values
from credlake.operators.filters import non_blank
from credlake.operators.joins import copies, null_safe_anti
from credlake.plans.explore import incomplete_issuance, missing_core_fields

PROJECT_KEY = ["source_id", "source_project_id"]


def missing_profile(df: DataFrame) -> DataFrame:
    """(column_name, missing_values) for every column: NULL or empty; largest first."""
    counts = df.agg(*[F.count_if(is_blank(F.col(c).cast("string"))).alias(c) for c in df.columns])
    long = counts.unpivot([], df.columns, "column_name", "missing_values")
    return long.select("column_name", F.col("missing_values").cast("bigint")).orderBy(
        F.desc("missing_values"), "column_name"
    )


def duplicate_keys(projects: DataFrame) -> DataFrame:
    """Non-blank (source, project id) keys held by two or more rows, with their row count."""
    keyed = non_blank(projects, "source_project_id")
    return (
        keyed.groupBy(*PROJECT_KEY)
        .agg(F.count(F.lit(1)).alias("duplicate_rows"))
        .where(F.col("duplicate_rows") > 1)
        .orderBy(F.desc("duplicate_rows"), *PROJECT_KEY)
    )


def duplicate_rows(projects: DataFrame) -> DataFrame:
    """Every project row whose non-blank key occurs more than once within its source.

    Keys are counted with a combining aggregate and joined back, so a key held by
    a large share of rows is never sorted whole inside one window partition.
    """
    keys = (
        non_blank(projects, "source_project_id")
        .groupBy(*PROJECT_KEY)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select(*PROJECT_KEY)
    )
    return projects.join(keys, PROJECT_KEY, "left_semi").select(*projects.columns).orderBy(*PROJECT_KEY)


def unmatched_issuances(issuances: DataFrame, projects: DataFrame) -> DataFrame:
    """Issuance rows with no project of the same source and id (missing equals missing).

    Only a project makes an issuance repeat, so counted issuances give the same rows.
    """
    return null_safe_anti(issuances, projects.select(*PROJECT_KEY), PROJECT_KEY).drop("copies")


def projects_missing_methodology(projects: DataFrame) -> DataFrame:
    return projects.where(is_blank("methodology_name")).select(
        "source_id", "source_project_id", "project_name", "country", "methodology_name", "project_url"
    )


def issuances_missing_core_fields(issuances: DataFrame) -> DataFrame:
    return missing_core_fields(issuances).select(
        "source_id", "source_project_id", "project_name", "issuance_date", "issued_quantity", "credit_unit"
    )


HEALTH_CHECKS = [
    "duplicate_project_rows", "unmatched_issuances", "missing_methodology", "missing_issuance_core_fields",
    "blank_project_url", "blank_credit_unit",
]


def health_checks(projects: DataFrame, issuances: DataFrame) -> DataFrame:
    """Six checks as (check, violations, passed); each is healthy at zero violations.

    Both tables are read once and reduced to counts per project, from which every check follows. Missing ids
    of a source count as one project.
    """
    c = F.col
    p = projects.groupBy(*PROJECT_KEY).agg(
        F.count(F.lit(1)).alias("listed"), F.count_if(is_blank("methodology_name")).alias("missing_methodology"),
        F.count_if(is_blank("project_url")).alias("blank_project_url"))
    i = issuances.groupBy(*[c(k).alias(f"_{k}") for k in PROJECT_KEY]).agg(
        row_count(issuances).alias("issued"),
        row_count(issuances, incomplete_issuance()).alias("missing_issuance_core_fields"),
        row_count(issuances, is_blank("credit_unit")).alias("blank_credit_unit"))
    same = c("source_id").eqNullSafe(c("_source_id")) & c("source_project_id").eqNullSafe(c("_source_project_id"))
    repeated = ~is_blank("source_project_id") & (c("listed") > 1)
    both = p.join(i, same, "full").withColumn("duplicate_project_rows", F.when(repeated, c("listed"))).withColumn(
        "unmatched_issuances", F.when(c("listed").isNull(), c("issued")))
    counts = both.agg(*[F.coalesce(F.sum(check), F.lit(0)).alias(check) for check in HEALTH_CHECKS])
    long = counts.unpivot([], HEALTH_CHECKS, "check", "violations")
    return long.select("check", c("violations").cast("bigint"), (c("violations") == 0).alias("passed"))


def table_census(spark: SparkSession, tables: Mapping[str, DataFrame | None], required: set[str]) -> DataFrame:
    """Row count of each expected table; a required table that is absent fails."""
    rows = []
    for name, df in tables.items():
        count = df.agg(row_count(df)).scalar() if df is not None else F.lit(None).cast("bigint")
        rows.append(
            one_row(
                spark,
                table_name=F.lit(name),
                required=F.lit(name in required),
                present=F.lit(df is not None),
                row_count=count,
            )
        )
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out.select("*", (F.col("present") | ~F.col("required")).alias("ok"))


def ledger_reconciliation(ledger: DataFrame) -> DataFrame:
    """Per project period: notified total against allocated amounts and early issues."""
    keys = ["reference_no", "monitoring_period_raw", "decision_date_raw"]
    out = ledger.groupBy(*keys).agg(
        F.max("total_notified").alias("total_notified"),
        F.coalesce(F.sum("notified_amount"), F.lit(0)).cast("bigint").alias("allocated"),
        F.coalesce(F.sum("issued_amount"), F.lit(0)).cast("decimal(38,6)").alias("issued"),
        F.count(F.lit(1)).alias("allocations"),
        F.count_if(F.col("issuance_date") < F.col("decision_date")).alias("early_issues"),
    )
    return out.select(
        *keys, "total_notified", "allocated", "issued", "allocations",
        (F.col("total_notified") - F.col("allocated")).alias("gap"), "early_issues",
    )


REPAIRED_COLUMNS = {
    "capture_projects": ["project_name", "supplier", "methodology", "country"],
    "capture_issuances": ["project_name", "supplier", "methodology"],
}


def text_repair_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Raw crawled values that the repair rules change, with how many rows hold each."""
    parts = []
    for table, cols in REPAIRED_COLUMNS.items():
        df = tables[table]
        for c in cols:
            counted = count_by(df.where(F.col(c).isNotNull()), c, "rows")
            fixed = clean_country(c) if c == "country" else repair_text(c)
            parts.append(
                counted.select(
                    F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                    F.col(c).alias("raw_value"), fixed.alias("repaired_value"), "rows",
                ).where(F.col("repaired_value") != F.col("raw_value"))
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def methodology_label_variants(projects: DataFrame) -> DataFrame:
    """Labels that differ only by case or white space within a source."""
    named = projects.where(squish("methodology_name") != "").select(
        "source_id", F.col("methodology_name").alias("variant"),
        F.lower(squish("methodology_name")).alias("normalized_label"),
    )
    per_variant = named.groupBy("source_id", "normalized_label", "variant").agg(F.count(F.lit(1)).alias("rows"))
    groups = (
        per_variant.groupBy("source_id", "normalized_label")
        .agg(F.count(F.lit(1)).alias("_variants"))
        .where(F.col("_variants") > 1)
        .drop("_variants")
    )
    return per_variant.join(groups, ["source_id", "normalized_label"], "left_semi").select(
        "source_id", "normalized_label", "variant", "rows"
    )


def methodology_link_stats(links: DataFrame) -> DataFrame:
    """Per (source, name) and per (source, non-blank code): link rows and distinct countries.

    Blank or NULL countries count as one value when present.
    """
    country = F.coalesce(F.col("country"), F.lit(""))
    by_name = links.groupBy("source_id", F.col("methodology_name").alias("label")).agg(
        F.count(F.lit(1)).alias("link_rows"), F.count_distinct(country).alias("countries")
    ).select(F.lit("name").alias("match"), "source_id", "label", "link_rows", "countries")
    by_code = (
        links.where(~is_blank("methodology_code") & (squish("methodology_code") != ""))
        .groupBy("source_id", F.col("methodology_code").alias("label"))
        .agg(F.count(F.lit(1)).alias("link_rows"), F.count_distinct(country).alias("countries"))
        .select(F.lit("code").alias("match"), "source_id", "label", "link_rows", "countries")
    )
    return by_name.unionByName(by_code)


# Figures per value that the quality report gives for a table: section, column, and how many of the largest to list.
REPORTED_VALUES = {
    "projects": [("top_countries", "country", 20), ("top_methodologies", "methodology_name", 20)],
    "documents": [("document_types", "document_type", None)],
    "methodology_project_links": [("top_linked_methodologies", "methodology_name", 20)],
    "methodology_profiles": [
        ("countries_count_histogram", "countries_count", None), ("related_projects_count_top", "related_projects_count", 20)],
    "evidence_requirements_seed": [("evidence_stages", "evidence_stage", None)],
}
SAMPLE_ROWS = 50


def table_figures(name: str, df: DataFrame) -> DataFrame:
    """Rows, missing values per column, and rows per value of a unified table, from a single pass.

    Every row adds to one counter per figure. The counters are combined before the shuffle.
    """
    def counter(section: str, key: Column, n: Column | int) -> Column:
        return F.struct(F.lit(section).alias("section"), key.cast("string").alias("key"),
                        (n if isinstance(n, Column) else F.lit(n)).cast("decimal(38,6)").alias("n"))

    values = [("rows_by_source", "source_name", None), *REPORTED_VALUES.get(name, [])]
    counters = [counter("rows", F.lit("all"), 1)]
    counters += [counter("missing_values", F.lit(c), is_blank(F.col(c).cast("string")).cast("int"))
                 for c in df.columns if c != "copies"]
    counters += [counter(section, F.col(column), 1) for section, column, _ in values]
    if name == "projects":
        key = F.when(~is_blank("source_project_id"), F.concat_ws("|", *PROJECT_KEY))
        counters.append(counter("duplicate_keys", key, 1))
    if name == "issuances":
        counters.append(counter("quantity_by_source", F.col("source_name"), F.coalesce("issued_quantity", F.lit(0))))
    found = df.select(copies(df).alias("copies"), F.explode(F.array(*counters)).alias("f")).groupBy("f.section", "f.key").agg(
        F.sum((F.col("f.n") * F.col("copies")).cast("decimal(38,6)")).alias("n"))

    tops = {section: k for section, _, k in values if k}
    rest = found.where(~F.col("section").isin([*tops, "duplicate_keys"])
                       | ((F.col("section") == "duplicate_keys") & F.col("key").isNotNull() & (F.col("n") > 1)))
    for section, k in tops.items():
        named = found.where((F.col("section") == section) & ~is_blank("key"))
        rest = rest.unionByName(named.orderBy(F.desc("n"), "key").limit(k))
    number = F.when(F.col("section") == "quantity_by_source", F.col("n").cast("string")).otherwise(
        F.col("n").cast("bigint").cast("string"))
    return rest.select(F.lit(name).alias("table_name"), "section", "key", number.alias("value"))


def qa_report(unified: Mapping[str, DataFrame], unmatched: DataFrame) -> DataFrame:
    """The full quality report as (table_name, section, key, value) rows.

    Besides the figures of each table, it lists up to 50 projects without a methodology and up to 50 issuances
    whose project is not known, with the key and the name of the project. ``unmatched`` holds all such issuances.
    """
    out = None
    for name, df in unified.items():
        figures = table_figures(name, df)
        out = figures if out is None else out.unionByName(figures)
    total = unmatched.agg(F.count(F.lit(1)).cast("string").alias("value"))
    out = out.unionByName(total.select(
        F.lit("issuances").alias("table_name"), F.lit("unmatched_issuances").alias("section"), F.lit("rows").alias("key"), "value"))
    samples = (("projects", "without_methodology", projects_missing_methodology(unified["projects"])),
               ("issuances", "unmatched_sample", unmatched))
    for table, section, rows in samples:
        first = rows.select(*PROJECT_KEY, "project_name").orderBy(*PROJECT_KEY, "project_name").limit(SAMPLE_ROWS)
        out = out.unionByName(first.select(
            F.lit(table).alias("table_name"), F.lit(section).alias("section"), F.concat_ws("|", *PROJECT_KEY).alias("key"),
            F.col("project_name").alias("value")))
    return out


def source_summary(m) -> DataFrame:
    """Per-source diagnostics before unification, as (source, metric, key, value) rows."""
    c = F.col
    parts = []

    def add(source, metric, df, key, value):
        parts.append(df.select(F.lit(source).alias("source_id"), F.lit(metric).alias("metric"),
                               c(key).cast("string").alias("key"), c(value).cast("string").alias("value")))

    def total(name, df):
        return df.agg(F.count(F.lit(1)).alias("v")).select(F.lit(name).alias("k"), "v")

    add("jcm_mn", "rows", total("methodologies", m.host_methodologies), "k", "v")
    add("jcm_mn", "rows", total("projects", m.host_projects), "k", "v")
    add("jcm_mn", "rows", total("issuance_records", m.ledger_records), "k", "v")
    add("jcm_mn", "rows", total("rules_forms", m.rules_forms), "k", "v")
    gs = m.export
    add("gold_standard", "rows", total("projects", gs), "k", "v")
    add("gold_standard", "distinct", gs.agg(F.count_distinct(F.when(~is_blank("country"), c("country"))).alias("v"))
        .select(F.lit("countries").alias("k"), "v"), "k", "v")
    add("gold_standard", "distinct", gs.agg(F.count_distinct(F.when(~is_blank("status"), c("status"))).alias("v"))
        .select(F.lit("statuses").alias("k"), "v"), "k", "v")
    add("gold_standard", "missing", gs.agg(F.count_if(is_blank("methodology")).alias("v"))
        .select(F.lit("methodology").alias("k"), "v"), "k", "v")
    add("gold_standard", "top_countries", top_values(gs, "country", 20, "n"), "country", "n")
    add("gold_standard", "top_project_types", top_values(gs, "project_type", 20, "n"), "project_type", "n")
    rp, ri = m.registry_projects, m.registry_issuances
    add("puro_earth", "rows", total("projects", rp), "k", "v")
    add("puro_earth", "rows", total("issuances", ri), "k", "v")
    add("puro_earth", "quantity", ri.agg(F.coalesce(F.sum("issued_qty_value"), F.lit(0)).alias("v"))
        .select(F.lit("total").alias("k"), "v"), "k", "v")
    add("puro_earth", "distinct", rp.agg(F.count_distinct(F.when(~is_blank("methodology"), c("methodology"))).alias("v"))
        .select(F.lit("methodologies").alias("k"), "v"), "k", "v")
    add("puro_earth", "distinct", rp.agg(F.count_distinct(F.when(~is_blank("country"), c("country"))).alias("v"))
        .select(F.lit("countries").alias("k"), "v"), "k", "v")
    for col in ("methodology", "durability"):
        q = non_blank(ri, col).groupBy(col).agg(F.coalesce(F.sum("issued_qty_value"), F.lit(0)).alias("q"))
        add("puro_earth", f"quantity_by_{col}", q, col, "q")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out

