"""The project-catalogue export: header normalisation, ids, credits and flags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credlake.functions.numbers import parse_decimal
from credlake.functions.text import has_value, snake_name, strip_ws

EXPORT_COLUMNS = [
    "gs_id", "poa_gsid", "project_name", "project_developer_name", "status", "country", "project_type",
    "methodology", "estimated_annual_credits", "programme_of_activities", "description",
    "sustainable_development_goals", "is_programme_of_activities", "has_methodology", "has_description",
]


class MissingIdColumn(ValueError):
    """The export has no 'gsid' column."""


def ingest_project_export(raw: DataFrame) -> DataFrame:
    """Snake-case headers, trim the id, parse credits, add three presence flags.

    One row per input line; unknown columns pass through after the known ones.
    """
    renamed = raw.toDF(*[snake_name(c) for c in raw.columns])
    if "gsid" not in renamed.columns:
        raise MissingIdColumn("the project export has no 'gsid' column")
    cols = set(renamed.columns)

    def text(name):
        return F.col(name) if name in cols else F.lit(None).cast("string")

    def flag(name):
        return has_value(F.col(name)) if name in cols else F.lit(False)

    known = {
        "gs_id": strip_ws(F.col("gsid")),
        "poa_gsid": text("poa_gsid"),
        "project_name": text("project_name"),
        "project_developer_name": text("project_developer_name"),
        "status": text("status"),
        "country": text("country"),
        "project_type": text("project_type"),
        "methodology": text("methodology"),
        "estimated_annual_credits": parse_decimal(text("estimated_annual_credits")),
        "programme_of_activities": text("programme_of_activities"),
        "description": text("description"),
        "sustainable_development_goals": text("sustainable_development_goals"),
        "is_programme_of_activities": flag("poa_gsid"),
        "has_methodology": flag("methodology"),
        "has_description": flag("description"),
    }
    extra = [c for c in renamed.columns if c not in known and c != "gsid"]
    return renamed.select(*[e.alias(n) for n, e in known.items()], *extra)


def export_summary(raw_export: DataFrame, k: int = 10) -> DataFrame:
    """Lines per status (all), and the k most frequent countries and project types.

    NULL or empty values are shown as 'Unknown'; ties by value ascending.
    """
    df = raw_export.toDF(*[snake_name(c) for c in raw_export.columns])
    out = None
    for section, limit in (("status", None), ("country", k), ("project_type", k)):
        src = F.col(section) if section in df.columns else F.lit(None).cast("string")
        value = F.when(src.isNull() | (src == ""), F.lit("Unknown")).otherwise(src)
        counted = df.groupBy(value.alias("value")).agg(F.count(F.lit(1)).alias("projects"))
        if limit is not None:
            counted = counted.orderBy(F.desc("projects"), F.asc("value")).limit(limit)
        part = counted.select(F.lit(section).alias("section"), "value", "projects")
        out = part if out is None else out.unionByName(part)
    sections = F.array(F.lit("status"), F.lit("country"), F.lit("project_type"))
    return out.orderBy(F.array_position(sections, F.col("section")), F.desc("projects"), F.asc("value"))
