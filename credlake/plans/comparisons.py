"""Projects across registries: their issuance record, and the same project listed twice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credlake.functions.dates import parse_issue_date
from credlake.functions.text import country_key, has_value, squish
from credlake.operators.aggregates import total_quantity
from credlake.schemas import HOST, REMOVALS

PROJECT = ["source_id", "source_project_id"]


def project_track_record(projects: DataFrame, ledger: DataFrame, registry_issuances: DataFrame) -> DataFrame:
    """Issuances, quantity, dates and share of its registry for every project that is listed or has issued.

    Both sides are reduced to one row per project before they meet, so a project listed repeatedly does not repeat its
    issuances, and a busy project reaches the join as one row.
    """
    c = F.col
    issued = ledger.select(
        F.lit(HOST[0]).alias("source_id"), c("reference_no").alias("source_project_id"),
        c("issuance_date").cast("date").alias("issued"), c("issued_amount").alias("quantity"),
    ).unionByName(registry_issuances.select(
        F.lit(REMOVALS[0]).alias("source_id"), c("project_id").alias("source_project_id"),
        parse_issue_date("issued_date").alias("issued"), c("issued_qty_value").alias("quantity"),
    ))
    record = issued.where(has_value("source_project_id")).groupBy(*PROJECT).agg(
        F.count(F.lit(1)).alias("issuances"), total_quantity("quantity").alias("total_quantity"),
        F.min("issued").alias("first_issue"), F.max("issued").alias("last_issue"),
        F.count_distinct(F.year("issued")).alias("active_years"))
    listed = projects.where(has_value("source_project_id")).select(*PROJECT).distinct().withColumn("listed", F.lit(True))
    whole = record.groupBy("source_id").agg(F.sum("total_quantity").cast("double").alias("registry_quantity"))
    zero = F.lit(0)
    return listed.join(record, PROJECT, "full").join(whole, "source_id", "left").select(
        *PROJECT, F.coalesce("listed", F.lit(False)).alias("listed"),
        F.coalesce("issuances", zero).cast("bigint").alias("issuances"),
        F.coalesce("total_quantity", zero).cast("decimal(38,6)").alias("total_quantity"), "first_issue", "last_issue",
        F.coalesce("active_years", zero).cast("bigint").alias("active_years"),
        F.when(c("registry_quantity") != 0, F.coalesce("total_quantity", zero).cast("double") * 100 / c("registry_quantity"))
        .alias("share_pct"))


def cross_registry_projects(projects: DataFrame) -> DataFrame:
    """Projects with the same name and country in more than one registry, which may count reductions twice.

    Names and countries compare without regard to case, white space and flags. Rows are counted per project first, so a
    name that many rows share reaches the comparison once per project.
    """
    names = ["name_key", "country_key"]
    keyed = projects.select(
        F.lower(squish("project_name")).alias("name_key"),
        country_key("country").alias("country_key"), *PROJECT,
    ).where((F.col("name_key") != "") & (F.col("country_key") != ""))
    rows = keyed.groupBy(*names, *PROJECT).agg(F.count(F.lit(1)).alias("project_rows"))
    shared = rows.groupBy(*names).agg(F.count_distinct("source_id").alias("registries")).where(F.col("registries") > 1)
    return rows.join(shared, names).select(*names, *PROJECT, "registries", "project_rows")
