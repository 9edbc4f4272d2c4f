"""The quality report and per-source summary on small tables. All rows are made up for the tests."""

import os
from decimal import Decimal

from credlake import jobs
from credlake.plans import quality
from credlake.schemas import ISSUANCE_COLUMNS, PROJECT_COLUMNS


def frame(spark, columns, rows, kinds=None):
    kinds = kinds or {}
    schema = ", ".join(f"{c} {kinds.get(c, 'string')}" for c in columns)
    return spark.createDataFrame([tuple(row.get(c) for c in columns) for row in rows], schema)


def test_the_report_gives_figures_and_samples(spark):
    projects = frame(spark, PROJECT_COLUMNS, [
        {"source_id": "a", "source_name": "A", "source_project_id": "1", "project_name": "P1", "country": "Chile", "methodology_name": "M"},
        {"source_id": "a", "source_name": "A", "source_project_id": "1", "project_name": "P1b", "country": "Chile"},
        {"source_id": "b", "source_name": "B", "project_name": "P2", "country": "", "methodology_name": ""},
    ])
    issuances = frame(spark, ISSUANCE_COLUMNS, [
        {"source_id": "a", "source_name": "A", "source_project_id": "1", "issued_quantity": Decimal("1.5")},
        {"source_id": "a", "source_name": "A", "source_project_id": "9", "project_name": "Lost", "issued_quantity": Decimal(2)},
        {"source_id": "a", "source_name": "A", "source_project_id": "9", "project_name": "Found"},
        {"source_id": "b", "source_name": "B", "source_project_id": None},
    ], {"issued_quantity": "decimal(38,6)"})
    unmatched = quality.unmatched_issuances(issuances, projects)
    rows = [tuple(r) for r in quality.qa_report({"projects": projects, "issuances": issuances}, unmatched).collect()]

    def section(table, name):
        return [(key, value) for t, s, key, value in rows if (t, s) == (table, name)]

    assert section("projects", "rows") == [("all", "3")]
    assert dict(section("projects", "missing_values"))["methodology_name"] == "2"
    assert dict(section("projects", "missing_values"))["source_id"] == "0"
    assert section("projects", "duplicate_keys") == [("a|1", "2")]
    assert section("projects", "top_countries") == [("Chile", "2")]
    assert section("projects", "without_methodology") == [("a|1", "P1b"), ("b", "P2")]
    assert {k: Decimal(v) for k, v in section("issuances", "quantity_by_source")} == {"A": Decimal("3.5"), "B": 0}
    assert section("issuances", "unmatched_issuances") == [("rows", "2")]
    assert section("issuances", "unmatched_sample") == [("a|9", "Found"), ("a|9", "Lost")]


def test_checks_follow_from_counts_per_project(spark):
    projects = frame(spark, PROJECT_COLUMNS, [
        {"source_id": "a", "source_project_id": "1", "project_url": "u"}, {"source_id": "a", "source_project_id": "1"},
        {"source_id": "a", "methodology_name": "M"}, {"source_id": "a"}])
    issuances = frame(spark, ISSUANCE_COLUMNS, [
        {"source_id": "a", "issuance_date": "x", "credit_unit": "U"}, {"source_id": "b", "credit_unit": "U"},
        {"source_id": "a", "source_project_id": "2", "issuance_date": "x"}])
    found = {r.check: (r.violations, r.passed) for r in quality.health_checks(projects, issuances).collect()}
    assert found == {
        "duplicate_project_rows": (2, False), "unmatched_issuances": (2, False), "missing_methodology": (3, False),
        "missing_issuance_core_fields": (3, False), "blank_project_url": (3, False), "blank_credit_unit": (1, False)}
    none = {r.check: r.passed for r in quality.health_checks(projects.limit(0), issuances.limit(0)).collect()}
    assert len(none) == 6 and all(none.values())


def test_the_summary_counts_each_source(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    found = {(r.source_id, r.metric, r.key): r.value for r in jobs.source_summary(spark, folder).collect()}
    for name, source, key in (("host_methodologies", "jcm_mn", "methodologies"), ("ledger_records", "jcm_mn", "issuance_records"),
                              ("export_projects", "gold_standard", "projects")):
        assert found[source, "rows", key] == str(spark.read.parquet(f"{folder}/{name}.parquet").count())
    consolidated = jobs.consolidate_issuance_captures(spark, folder)
    total = consolidated.selectExpr("sum(issued_qty_value)").first()[0]
    assert Decimal(found["puro_earth", "quantity", "total"]) == total
