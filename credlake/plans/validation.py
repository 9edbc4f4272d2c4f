"""Checks of the raw tables before they are unified, with the rows that fail them put aside."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from credlake.functions.dates import parse_issue_date
from credlake.functions.numbers import parse_decimal
from credlake.functions.text import squish, strip_ws

FLAG = ("yes", "no", "unknown")


@dataclass(frozen=True)
class Rule:
    """One check of a column. ``also`` is the parsed date, the allowed values, or the table and column of known keys."""

    table: str
    column: str
    name: str
    also: tuple[str, ...] = ()


RULES = [
    *[Rule(table, column, "blank_key") for table, column in (
        ("export_projects", "gsid"), ("ledger_records", "reference_no"), ("host_projects", "reference_no"),
        ("capture_projects", "project_id"), ("capture_issuances", "project_id"))],
    Rule("export_projects", "estimated_annual_credits", "bad_number"),
    Rule("capture_issuances", "issued_qty", "bad_number"),
    Rule("capture_issuances", "issued_date", "bad_date"),
    *[Rule(table, f"{date}_raw", "bad_date", (date,)) for table, date in (
        ("ledger_records", "decision_date"), ("ledger_records", "issuance_date"), ("host_projects", "registration_date"),
        ("host_methodologies", "approval_date"), ("host_methodologies", "public_input_start"),
        ("host_methodologies", "public_input_end"))],
    *[Rule("source_inventory", column, "not_allowed", allowed) for column, allowed in (
        ("has_methodology_catalogue", FLAG), ("has_methodology_detail_pages", FLAG), ("has_downloadable_documents", FLAG),
        ("has_project_registry", FLAG), ("has_issuance_data", FLAG),
        ("source_type", ("methodology catalogue", "registry", "rules/forms", "mixed")),
        ("access_status", ("public", "login required", "partial", "unknown")),
        ("parser_difficulty", ("easy", "moderate", "hard")), ("priority", ("high", "medium", "low")),
        ("recommended_next_action", ("inspect", "parse", "defer", "needs API")))],
    Rule("ledger_records", "reference_no", "unknown_key", ("host_projects", "reference_no")),
    Rule("capture_issuances", "project_id", "unknown_key", ("capture_projects", "project_id")),
    Rule("export_projects", "poa_gsid", "unknown_key", ("export_projects", "gsid")),
]


def _blank(c: Column) -> Column:
    return F.coalesce(strip_ws(c).isin("", "N/A"), F.lit(True))


def _broken(rule: Rule) -> Column:
    """Whether a row breaks a rule that needs no other table."""
    value = F.col(rule.column)
    if rule.name == "blank_key":
        return _blank(value)
    if rule.name == "not_allowed":
        wrong = ~value.isin(*rule.also)
    elif rule.name == "bad_number":
        wrong = parse_decimal(squish(value)).isNull()
    else:
        wrong = (F.col(rule.also[0]) if rule.also else parse_issue_date(squish(value))).isNull()
    return ~_blank(value) & wrong


def _unknown_keys(tables: Mapping[str, DataFrame], rule: Rule) -> DataFrame:
    """The distinct keys of a column that the table of known keys lacks."""
    table, column = rule.also
    keys = tables[rule.table].where(~_blank(F.col(rule.column))).select(strip_ws(rule.column).alias("_unknown")).distinct()
    return keys.join(tables[table].select(strip_ws(column).alias("_unknown")), "_unknown", "left_anti")


def violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Each row once per rule it breaks: ``table_name``, ``column_name``, ``rule``, ``value`` and the whole row as JSON.

    All rules within a table are checked in one pass. Keys are compared as distinct values, and only the unknown ones are joined
    back to the rows, so a key of very many rows is compared once.
    """
    found = []
    for name, df in tables.items():
        own = [r for r in RULES if r.table == name]
        broken = [(r, _broken(r)) for r in own if r.name != "unknown_key"]
        rows = df
        for i, rule in enumerate(r for r in own if r.name == "unknown_key"):
            unknown = _unknown_keys(tables, rule).withColumnRenamed("_unknown", f"_unknown_{i}")
            rows = rows.join(unknown, strip_ws(rule.column) == F.col(f"_unknown_{i}"), "left")
            broken.append((rule, F.col(f"_unknown_{i}").isNotNull()))
        checks = F.array(*[
            F.when(wrong, F.struct(F.lit(r.column).alias("column_name"), F.lit(r.name).alias("rule"), F.col(r.column).alias("value")))
            for r, wrong in broken])
        # The row is put together after the joins, so that they do not carry its columns twice.
        row = F.struct(*df.columns).alias("_row")
        found.append(rows.select(row, F.explode(F.array_compact(checks)).alias("_broken")).select(
            F.lit(name).alias("table_name"), "_broken.*", F.to_json("_row", {"ignoreNullFields": "false"}).alias("row")))
    out = found[0]
    for part in found[1:]:
        out = out.unionByName(part)
    return out


def validate_sources(spark: SparkSession, tables: Mapping[str, DataFrame], quarantine: str) -> DataFrame:
    """Write every violating row to the new folder ``quarantine``; return rows and violations per rule, zeros included."""
    violations(tables).write.parquet(quarantine)
    broken = spark.read.parquet(quarantine).groupBy("table_name", "column_name", "rule").agg(F.count(F.lit(1)).alias("violations"))
    sizes = None
    for name, df in tables.items():
        size = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        sizes = size if sizes is None else sizes.unionByName(size)
    rules = spark.createDataFrame([(r.table, r.column, r.name) for r in RULES], "table_name string, column_name string, rule string")
    return rules.join(sizes, "table_name").join(broken, ["table_name", "column_name", "rule"], "left").select(
        "table_name", "column_name", "rule", "rows", F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations"))
