"""Structure hidden in the projects' ids and labels: nested programmes and editions of methodologies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credlake.functions.numbers import parse_decimal
from credlake.functions.text import has_value, squish, strip_ws
from credlake.operators.aggregates import total_quantity
from credlake.streaming.state import shared_root

# How a label ends if it names an edition: "... v2.1", "..., version 3." or "..., 2019".
NUMBERED = r"[ ,](?:v|version) *([0-9]+(?:\.[0-9]+)*)\.?$"
DATED = r", *([0-9]{4})$"


def edition_order(edition: Column) -> Column:
    """Orders editions number by number: 10 is above 9, and 2.0 equals 2. Numbers may have any length."""
    parts = F.split(F.regexp_replace(edition, r"(\.0+)+$", ""), r"\.")
    digits = F.transform(parts, lambda part: F.regexp_replace(part, "^0+", ""))
    return F.transform(digits, lambda part: F.struct(F.length(part).alias("length"), part.alias("digits")))


def methodology_editions(projects: DataFrame) -> DataFrame:
    """Methodology labels by family and edition, with the projects that use each and whether a later edition exists.

    Rows are counted per edition before editions are compared, so a family that many projects use is a few rows by then.
    """
    c = F.col
    label = F.lower(squish("methodology_name"))
    edition = F.coalesce(*[F.nullif(F.regexp_extract(label, end, 1), F.lit("")) for end in (NUMBERED, DATED)])
    family = F.regexp_replace(label, f"[ ,]*(?:{NUMBERED}|{DATED})", "")
    split = edition.isNotNull() & (family != "")
    # As a struct, a missing id counts as one value.
    project = F.struct(F.when(has_value("source_project_id"), c("source_project_id")))
    used = projects.where(has_value("methodology_name")).select(
        "source_id", F.when(split, family).otherwise(label).alias("family"), F.when(split, edition).alias("edition"),
        project.alias("project"),
    ).groupBy("source_id", "family", "edition").agg(F.count_distinct("project").alias("projects"))
    latest = used.where(c("edition").isNotNull()).groupBy("source_id", "family").agg(F.max(edition_order(c("edition"))).alias("latest"))
    return used.join(latest, ["source_id", "family"], "left").select(
        "source_id", "family", "edition", "projects", (edition_order(c("edition")) < c("latest")).alias("superseded"))


def containing_programmes(nested: DataFrame) -> DataFrame:
    """Every programme (``outer``) that holds a programme (``inner``), over any number of levels.

    ``nested`` has the direct pairs. Each round joins the pairs with themselves, which doubles the levels they span, and is
    written to the session's checkpoint folder. Programmes that name each other in a circle hold themselves.
    """
    shared_root(nested.sparkSession)
    pairs = nested.distinct().checkpoint()
    n, before = pairs.count(), -1
    while n != before:
        further = pairs.select(F.col("inner"), F.col("outer").alias("middle")).join(
            pairs.select(F.col("inner").alias("middle"), F.col("outer")), "middle").select("inner", "outer")
        pairs = pairs.union(further).distinct().checkpoint()
        n, before = pairs.count(), n
    return pairs


def programme_rollup(export_projects: DataFrame) -> DataFrame:
    """Members, countries and estimated credits of each programme of activities, with all programmes nested in it.

    Lines are reduced to their programme's totals first. Only these, and the pairs of nested programmes, meet afterwards, so a
    programme with very many members is one row by then.
    """
    c = F.col
    lines = export_projects.withColumn("_line", F.sha2(F.to_json(F.struct(*export_projects.columns)), 256)).select(
        "_line", F.nullif(strip_ws("gsid"), F.lit("")).alias("id"), F.nullif(strip_ws("poa_gsid"), F.lit("")).alias("programme"),
        F.when(has_value("country"), c("country")).alias("country"), parse_decimal("estimated_annual_credits").alias("credits"))
    members = lines.where(c("programme").isNotNull()).dropDuplicates(["_line"])
    direct = members.groupBy("programme").agg(F.count(F.lit(1)).alias("direct_members"), total_quantity("credits").alias("credits"))
    countries = members.where(c("country").isNotNull()).select("programme", "country").distinct()

    programmes = direct.select("programme")
    listed = lines.select(c("id").alias("programme")).join(programmes, "programme", "left_semi").distinct()
    nested = members.select(c("id").alias("inner"), c("programme").alias("outer")).join(
        programmes.select(c("programme").alias("inner")), "inner", "left_semi")
    parts = containing_programmes(nested).union(programmes.select("programme", "programme")).distinct().select(
        c("inner").alias("programme"), c("outer").alias("programme_id"))

    totals = parts.join(direct, "programme").groupBy("programme_id").agg(
        F.sum("direct_members").alias("members"), total_quantity("credits").alias("estimated_annual_credits"))
    reached = parts.join(countries, "programme").groupBy("programme_id").agg(F.count_distinct("country").alias("countries"))
    return (
        totals.join(direct.select(c("programme").alias("programme_id"), "direct_members"), "programme_id")
        .join(reached, "programme_id", "left")
        .join(listed.select(c("programme").alias("programme_id"), F.lit(True).alias("listed")), "programme_id", "left")
        .select("programme_id", F.coalesce("listed", F.lit(False)).alias("listed"), "direct_members", "members",
                F.coalesce("countries", F.lit(0)).cast("bigint").alias("countries"), "estimated_annual_credits")
    )
