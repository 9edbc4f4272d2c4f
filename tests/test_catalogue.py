"""Programmes, editions and source checks against results written by hand. All rows are made up."""

import datetime as dt
import json
import os
from decimal import Decimal

from credlake import jobs
from credlake.plans import catalogue, validation
from credlake.plans.model import EXPORT_SCHEMA


def exports(spark, *rows):
    names = [field.split()[0] for field in EXPORT_SCHEMA.split(", ")]
    return spark.createDataFrame([tuple(row.get(name) for name in names) for row in rows], EXPORT_SCHEMA)


def test_programmes_count_all_their_levels_once(spark):
    def line(gsid, programme, country="Chile", credits="1"):
        return {"gsid": gsid, "poa_gsid": programme, "country": country, "estimated_annual_credits": credits}

    found = catalogue.programme_rollup(exports(
        spark, line("top", ""), line(" mid ", "top", "Peru", "1,000.5"), line("leaf", "mid", " "), line("leaf", "mid", " "),
        line("leaf", "mid ", "Chile", "N/A"), line("deep", "leaf", "chile"), line("a", "b"), line("b", "c"), line("c", "a"),
        line("x", "0123"), line("123", " "), line(None, None), line("self", "self", None)))
    assert {tuple(r)[0]: tuple(r)[1:] for r in found.collect()} == {
        "top": (True, 1, 4, 3, Decimal("1002.5")), "mid": (True, 2, 3, 2, 2), "leaf": (True, 1, 1, 1, 1),
        **{name: (True, 1, 3, 1, 3) for name in "abc"}, "0123": (False, 1, 1, 1, 1), "self": (True, 1, 1, 0, 1)}
    assert catalogue.programme_rollup(exports(spark)).count() == 0


def test_editions_compare_number_by_number(spark):
    labels = ["Stoves v9", "stoves, V 10.", "Stoves  version 10.0", "Solar v2", "Solar v2.1", "Wind, 2019", "Wind,2021", "Wind",
              ", v2", "Curve3", "Peat v" + "9" * 50, "Peat v1" + "0" * 50, " ", None]
    rows = [("s", str(i), label) for i, label in enumerate(labels)]
    rows += [("s", None, "Wind"), ("s", "", "wind"), ("s", "7", "wind"), ("other", "1", "Stoves v9")]
    found = catalogue.methodology_editions(spark.createDataFrame(rows, "source_id string, source_project_id string, methodology_name string"))
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found.collect()} == {
        ("s", "stoves", "9"): (1, True), ("s", "stoves", "10"): (1, False), ("s", "stoves", "10.0"): (1, False),
        ("s", "solar", "2"): (1, True), ("s", "solar", "2.1"): (1, False), ("s", "wind", "2019"): (1, True),
        ("s", "wind", "2021"): (1, False), ("s", "wind", None): (2, None), ("s", ", v2", None): (1, None),
        ("s", "curve3", None): (1, None), ("s", "peat", "9" * 50): (1, True), ("s", "peat", "1" + "0" * 50): (1, False),
        ("other", "stoves", "9"): (1, False)}


def test_rows_that_break_rules_are_counted_and_put_aside(spark, scratch):
    day = dt.date(2024, 1, 1)
    given = {
        "export_projects": [("1", " 2", "1,000"), (" ", "1 ", "1.000.5"), ("N/A", None, "N/A"), ("2", "9", None)],
        "ledger_records": [("MN1 ", "x", None, "", None), ("MN2", "x", day, "TBC", None), (None, None, None, "N/A", None)],
        "host_projects": [(" MN1", "soon", None), ("", "1 Jan 24", day)],
        "host_methodologies": [("TBD", None, "", None, "20240101", day)],
        "capture_projects": [("p1",), ("",)],
        "capture_issuances": [("p1 ", " 1,5 ", "05 Mar 2024"), ("p2", "1.234,5", "soon"), ("p2", "-", "2024-02-30"), ("", "", "")],
        "source_inventory": [("yes", "Yes", "", None, "unknown", "mixed", "closed", "easy", "high ", "needs API")],
    }
    columns = {
        "export_projects": "gsid string, poa_gsid string, estimated_annual_credits string",
        "ledger_records": "reference_no string, decision_date_raw string, decision_date date, issuance_date_raw string, issuance_date date",
        "host_projects": "reference_no string, registration_date_raw string, registration_date date",
        "host_methodologies": "approval_date_raw string, approval_date date, public_input_start_raw string, public_input_start date, "
                              "public_input_end_raw string, public_input_end date",
        "capture_projects": "project_id string", "capture_issuances": "project_id string, issued_qty string, issued_date string",
        "source_inventory": ", ".join(f"{r.column} string" for r in validation.RULES if r.name == "not_allowed"),
    }
    tables = {name: spark.createDataFrame(rows, columns[name]) for name, rows in given.items()}
    folder = os.path.join(scratch, "quarantine")
    found = validation.validate_sources(spark, tables, folder).collect()
    assert len(found) == 27 and all(r.rows == len(given[r.table_name]) for r in found)
    assert {(r.table_name, r.column_name, r.rule): r.violations for r in found if r.violations} == {
        ("export_projects", "gsid", "blank_key"): 2, ("export_projects", "estimated_annual_credits", "bad_number"): 1,
        ("export_projects", "poa_gsid", "unknown_key"): 1, ("ledger_records", "reference_no", "blank_key"): 1,
        ("ledger_records", "reference_no", "unknown_key"): 1, ("ledger_records", "decision_date_raw", "bad_date"): 1,
        ("ledger_records", "issuance_date_raw", "bad_date"): 1, ("host_projects", "reference_no", "blank_key"): 1,
        ("host_projects", "registration_date_raw", "bad_date"): 1, ("host_methodologies", "approval_date_raw", "bad_date"): 1,
        ("capture_projects", "project_id", "blank_key"): 1, ("capture_issuances", "project_id", "blank_key"): 1,
        ("capture_issuances", "issued_qty", "bad_number"): 1, ("capture_issuances", "issued_date", "bad_date"): 2,
        ("capture_issuances", "project_id", "unknown_key"): 2, ("source_inventory", "has_methodology_detail_pages", "not_allowed"): 1,
        ("source_inventory", "access_status", "not_allowed"): 1, ("source_inventory", "priority", "not_allowed"): 1}
    aside = spark.read.parquet(folder).where("rule = 'unknown_key' AND table_name = 'export_projects'").collect()
    assert [(r.value, json.loads(r.row)) for r in aside] == [
        ("9", {"gsid": "2", "poa_gsid": "9", "estimated_annual_credits": None})]


def test_source_checks_run_over_whole_tables(spark, data_dir, scratch):
    found = jobs.validate_sources(spark, os.path.join(data_dir, "odd"), os.path.join(scratch, "quarantine")).collect()
    assert len(found) == 27 and all(0 <= r.violations <= r.rows for r in found)
