"""Developers, markets, outliers, vintages and versions against results written by hand. All rows are made up."""

import contextlib
import datetime
import io
import re
from collections import Counter
from decimal import Decimal

import pytest

from credlake.plans import history, registers
from credlake.plans.captures import ISSUANCE_CAPTURE_COLUMNS
from credlake.plans.model import CAPTURE_PROJECTS_SCHEMA


def frame(spark, columns, rows, **kinds):
    schema = ", ".join(f"{c} {kinds.get(c, 'string')}" for c in columns)
    return spark.createDataFrame([tuple(row.get(c) for c in columns) for row in rows], schema)


def issuances(spark, *rows):
    return frame(spark, ISSUANCE_CAPTURE_COLUMNS, rows, issued_qty_value="decimal(38,6)", page_number="int")


def test_a_version_lasts_while_a_project_s_values_stay_the_same(spark):
    def row(day, name="P", country="Chile", project="p", page=1):
        return (f"c{day}", page, 1, name, "S", "M", country, None, project, "u", datetime.datetime(2025, 1, day))

    captures = spark.createDataFrame([
        row(5, "New"), row(1), row(2, " P ", "\U0001f1e8\U0001f1f1 Chile"), row(6), row(3, "New", page=99), row(4, None), row(1, project=" "),
        row(9, None, None, "q")], CAPTURE_PROJECTS_SCHEMA)
    found = history.registry_project_history(captures).orderBy("project_id", "version").collect()
    assert [(r.project_id, r.version, r.project_name, r.country, r.first_seen.day, r.last_seen.day, r.sightings, r.is_current)
            for r in found] == [
        ("p", 1, "P", "Chile", 1, 2, 2, False), ("p", 2, "New", "Chile", 3, 3, 1, False), ("p", 3, None, "Chile", 4, 4, 1, False),
        ("p", 4, "New", "Chile", 5, 5, 1, False), ("p", 5, "P", "Chile", 6, 6, 1, True), ("q", 1, None, None, 9, 9, 1, True)]


def test_corrections_replace_the_crawled_quantity(spark):
    time = datetime.datetime
    seen = spark.createDataFrame([
        ("p", "A", time(2025, 1, 1), 1, 1, "2024-01-01", Decimal(100), "S", "M", ""),
        ("p", "A", time(2025, 1, 2), 2, 1, "2024-01-01", Decimal(90), "S", "M", ""),
        ("p", "B", time(2025, 1, 1), 1, 2, "2024-01-01", Decimal(100), "S", "M", ""),
        ("p", "C", time(2025, 1, 1), 1, 3, "2024-02-02", None, "S", "M", "D"),
    ], "project_id string, serial string, captured_at timestamp, page_id long, row_idx int, issued_date string, "
       "issued_qty decimal(38,6), supplier string, methodology string, durability string")
    crawl = issuances(
        spark, {"project_id": "p", "issued_date": "2024-01-01", "issued_qty": "100.0", "issued_qty_value": Decimal(100), "supplier": "S",
                "methodology": "M", "durability": None},
        {"project_id": "p", "issued_date": "2024-03-03", "issued_qty_value": Decimal(5), "supplier": "S", "methodology": "", "durability": "D"},
        {"project_id": "", "issued_date": "2024-01-01", "issued_qty_value": Decimal(100), "supplier": "S", "methodology": "M"})
    found = registers.corrected_issuances(seen, crawl)
    assert {(r.project_id, r.serial, r.issued_date, r.issued_qty, r.methodology, r.origin) for r in found.collect()} == {
        ("p", "A", "2024-01-01", 90, "M", "both"), ("p", "B", "2024-01-01", 100, "M", "both"),
        ("p", "C", "2024-02-02", None, "M", "register"), ("p", None, "2024-03-03", 5, None, "crawl"),
        (None, None, "2024-01-01", 100, "M", "crawl")}


SIGHTING = ("project_id string, serial string, captured_at timestamp, page_id long, row_idx int, issued_date string, "
            "issued_qty decimal(38,6), supplier string, methodology string, durability string")


def test_corrections_compare_values_one_by_one(spark):
    time = datetime.datetime(2025, 1, 1)
    seen = spark.createDataFrame([
        ("p", "A", time, 1, 1, "d", None, "ab", "c", None), ("p", "B", time, 1, 2, "d", Decimal(1), "", None, "x y"),
        ("p", "B", time, 1, 2, "d", Decimal(1), "", None, "x y"), ("p", "C", time, 1, 3, "d", Decimal(2), "1 a", "", "")], SIGHTING)

    def row(quantity, supplier, methodology, durability, project="p"):
        return {"project_id": project, "issued_date": "d", "issued_qty_value": quantity, "supplier": supplier, "methodology": methodology,
                "durability": durability}

    crawl = issuances(
        spark, row(None, "ab", "c", ""), row(None, "a", "bc", ""), row(Decimal("1.0"), None, "", "x y"), row(Decimal(1), None, "x", "y"),
        row(Decimal(2), "1", "a", ""), row(Decimal(2), "1", "a", ""), row(None, None, None, None, None))
    found = Counter((r.serial, r.issued_qty, r.supplier, r.methodology, r.durability, r.origin)
                    for r in registers.corrected_issuances(seen, crawl).collect())
    assert found == Counter([
        ("A", None, "ab", "c", None, "both"), ("B", 1, None, None, "x y", "both"), ("C", 2, "1 a", None, None, "register"),
        (None, None, "a", "bc", None, "crawl"), (None, 1, None, "x", "y", "crawl"), (None, 2, "1", "a", None, "crawl"),
        (None, 2, "1", "a", None, "crawl"), (None, None, None, None, None, "crawl")])


def test_corrections_shuffle_the_texts_of_crawled_rows_once(spark):
    seen = spark.createDataFrame([], SIGHTING).union(spark.range(9).selectExpr(
        "'p'", "'A'", "timestamp'2025-01-01'", "id", "1", "'d'", "id", "'S'", "'M'", "'D'"))
    crawl = issuances(spark, {"project_id": "p", "supplier": "S"})
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        registers.corrected_issuances(seen, crawl).explain("formatted")
    assert len(re.findall(r"\) Exchange\nInput \[\d+\]: \[[^\n]*\b_?supplier#", out.getvalue())) == 1
