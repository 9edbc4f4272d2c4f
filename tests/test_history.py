"""Changes over time and comparisons across registries against results written by hand. All rows are made up."""

import datetime
import statistics
from decimal import Decimal

from credlake import jobs
from credlake.plans import comparisons, history
from credlake.plans.model import CAPTURE_ISSUANCES_SCHEMA, LEDGER_SCHEMA, PAGE_SNAPSHOTS_SCHEMA


def table(*rows):
    return "<table><tr></tr>" + "".join("<tr>" + "".join(f"<td>{c}</td>" for c in row) + "</tr>" for row in rows) + "</table>"


def project(reference, status="Registered", title="T"):
    return reference, "Mongolia", title, status, "", "A", "B", "", f"About {reference}"


def pages(spark, *rows):
    """Snapshots from (page_id, page_name, day, status, html)."""
    return spark.createDataFrame(
        [(i, name, f"https://h.example/{i}", None, None, status, datetime.datetime(2025, 1, day, 23), html)
         for i, name, day, status, html in rows], PAGE_SNAPSHOTS_SCHEMA)


def test_changes_follow_from_each_listing_and_the_one_before(spark):
    listings = pages(
        spark,
        (9, "jcm_projects", 1, 200, table(project("A"), project("B"), project(""))),
        (1, "jcm_projects", 2, 200, "<p>maintenance</p>"),
        (2, "jcm_projects", 3, 500, table(project("X"))),
        (3, "jcm_projects", 4, 200, table(project("A", "Old"), project("A", "Withdrawn"), project("C"))),
        (4, "jcm_projects", 5, 200, table(project("A", "Withdrawn"), project("C"))),
        (5, "jcm_projects", 6, 200, table(project("A", "Withdrawn"), project("B"), project("C", title="U"))),
    )
    found = {tuple(r) for r in history.host_project_changes(listings).collect()}
    day = lambda d: datetime.date(2025, 1, d)
    assert found == {
        ("A", 9, day(1), "added", "Registered", None), ("B", 9, day(1), "added", "Registered", None),
        ("A", 3, day(4), "changed", "Withdrawn", "Registered"), ("B", 3, day(4), "removed", None, "Registered"),
        ("C", 3, day(4), "added", "Registered", None), ("B", 5, day(6), "added", "Registered", None),
        ("C", 5, day(6), "changed", "Registered", "Registered"),
    }


def crawled(spark, rows):
    """Crawl rows from (issued_date, quantity, day of capture)."""
    return spark.createDataFrame(
        [(f"c{i}", 500, 1, issued, qty, "P", "S", "M", "D", None, "p", "u", datetime.datetime(2025, 1, day))
         for i, (issued, qty, day) in enumerate(rows)], CAPTURE_ISSUANCES_SCHEMA)


def test_lags_run_from_issue_to_the_first_capture(spark):
    days = [1, 2, 4, 8, 20]
    rows = [("2025-01-10", str(d), d) for d in days] + [("2025-01-10", "1", 30), ("soon", "1", 1), ("05 Jan 2024", "1", 5)]
    ledger = table(["Title"], ["MN001", "p", "d", "1", "Mongolia", "1", "1 Jan 25", "1"], ["Japan", "1", "", "1"])
    found = {(r.source_id, r.issue_year): tuple(r)[2:] for r in history.issuance_lag(
        crawled(spark, rows), pages(spark, (1, "jcm_issuance", 9, 200, ledger), (2, "jcm_issuance", 3, 200, ledger))).collect()}
    lags = [d - 10 for d in days]
    q = statistics.quantiles(lags, n=4, method="inclusive")
    assert found == {
        ("puro_earth", 2025): (5, min(lags), *q, max(lags), 4), ("puro_earth", 2024): (1, 366, 366, 366, 366, 366, 0),
        ("puro_earth", None): (1, None, None, None, None, None, 0),
        ("jcm_mn", 2025): (1, 2, 2, 2, 2, 2, 0), ("jcm_mn", None): (1, None, None, None, None, None, 0)}


def test_track_records_count_issuances_once_however_often_a_project_is_listed(spark):
    projects = spark.createDataFrame(
        [("jcm_mn", "R1"), ("jcm_mn", "R1"), ("jcm_mn", " "), ("puro_earth", "p"), ("gold_standard", "1")],
        "source_id string, source_project_id string")
    day = datetime.date(2024, 5, 1)
    ledger = spark.createDataFrame(
        [(None,) * 3 + (ref,) + (None,) * 6 + ("Japan", None, None, issued, qty, None) for ref, issued, qty in (
            ("R1", day, Decimal(1)), ("R1", None, Decimal(2)), ("R2", day, None), (None, day, Decimal(9)))],
        LEDGER_SCHEMA)
    issued = spark.createDataFrame(
        [("p", "2023-01-02", Decimal(3)), ("p", "03 Jan 2024", Decimal(5)), ("q", "x", Decimal(8)), ("", "2024-01-01", Decimal(9))],
        "project_id string, issued_date string, issued_qty_value decimal(38,6)")
    found = {tuple(r)[:2]: tuple(r)[2:] for r in comparisons.project_track_record(projects, ledger, issued).collect()}
    assert found == {
        ("jcm_mn", "R1"): (True, 2, 3, day, day, 1, 100.0), ("jcm_mn", "R2"): (False, 1, 0, day, day, 1, 0.0),
        ("gold_standard", "1"): (True, 0, 0, None, None, 0, None),
        ("puro_earth", "p"): (True, 2, 8, datetime.date(2023, 1, 2), datetime.date(2024, 1, 3), 2, 50.0),
        ("puro_earth", "q"): (False, 1, 8, None, None, 0, 50.0)}


def test_only_names_in_several_registries_are_candidates(spark):
    rows = [
        ("a", "1", "Wind  Park ", "Chile"), ("b", None, "wind park", "\U0001f1e8\U0001f1f1 CHILE"), ("b", None, "Wind Park", "Chile"),
        ("a", "2", "Twice", "Peru"), ("a", "3", "Twice", "Peru"), ("b", "4", "Wind Park", "Peru"),
        ("a", "5", None, "Peru"), ("b", "6", None, "Peru"), ("a", "7", "No country", ""), ("b", "8", "No country", ""),
    ]
    projects = spark.createDataFrame(rows, "source_id string, source_project_id string, project_name string, country string")
    assert {tuple(r) for r in comparisons.cross_registry_projects(projects).collect()} == {
        ("wind park", "chile", "a", "1", 2, 1), ("wind park", "chile", "b", None, 2, 2)}


def test_issuances_are_rebuilt_from_the_latest_host_pages_with_rows_and_all_registry_pages(spark, scratch):
    issued = "<table><tr>" + "".join(f"<th>{h}</th>" for h in (
        "Issued date", "Issued qty", "Project", "Supplier", "Methodology", "Durability")) + "</tr>{}</table>"
    row = "<tr><td>2024-01-0{0}</td><td>{0}</td><td><a href='/projects/p'>P</a></td><td>S</td><td>M</td><td></td></tr>"
    listed = ("<table><tr><th>Project</th><th>Country</th></tr><tr><td><a href='/projects/p'>P</a></td><td>Finland</td></tr></table>")
    ledger = lambda ref: table(["Solar"], [ref, "p", "d", "1", "Mongolia", "1", "1 Jan 25", "7"])
    pages(
        spark,
        (1, "jcm_issuance", 1, 200, ledger("MN001")), (2, "jcm_issuance", 2, 200, ledger("MN002")),
        (3, "jcm_issuance", 3, 200, "<p>broken</p>"), (4, "jcm_issuance", 4, 503, ledger("MN003")),
        (5, "jcm_projects", 1, 200, table(project("MN002"))),
        (6, "registry_issuances", 1, 200, issued.format(row.format(1) + row.format(2))),
        (7, "capture_issuances", 2, 200, issued.format(row.format(2) + row.format(3))),
        (8, "registry_projects", 1, 200, listed), (9, "registry_projects", 2, 200, listed),
    ).write.parquet(f"{scratch}/page_snapshots.parquet")
    found = jobs.rebuild_issuances_from_pages(spark, scratch, f"{scratch}/out")
    columns = ["source_project_id", "issuance_date", "issued_quantity", "methodology_name", "country", "source_url"]
    assert {tuple(r) for r in found.select(*columns).collect()} == {
        ("MN002", "2025-01-01", 7, "About MN002", "Mongolia", "https://h.example/2"),
        ("p", "2024-01-01", 1, "M", "Finland", "https://h.example/6"), ("p", "2024-01-02", 2, "M", "Finland", "https://h.example/6"),
        ("p", "2024-01-03", 3, "M", "Finland", "https://h.example/7")}
    assert found.count() == 4
