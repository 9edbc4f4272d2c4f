"""Edge cases of the explorer, roll-ups, quality checks and profiles on small built tables."""

import csv
import os
from decimal import Decimal

from credlake import jobs
from credlake.plans import explore, quality, unify
from credlake.schemas import ISSUANCE_COLUMNS, LINK_COLUMNS, METHODOLOGY_COLUMNS, PROJECT_COLUMNS
from credlake.sources.tables import read_csv, write_csv


def _projects(spark, rows):
    """Unified project rows from (source_id, source_project_id, name, extra columns)."""
    full = []
    for src, pid, name, extra in rows:
        row = {c: None for c in PROJECT_COLUMNS}
        row.update(source_id=src, source_name=src.upper(), source_project_id=pid, project_name=name, **extra)
        full.append(tuple(row[c] for c in PROJECT_COLUMNS))
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in PROJECT_COLUMNS))


def _issuances(spark, rows):
    schema = ", ".join(f"{c} {'decimal(38,6)' if c == 'issued_quantity' else 'string'}" for c in ISSUANCE_COLUMNS)
    full = []
    for r in rows:
        row = {c: None for c in ISSUANCE_COLUMNS}
        row.update(r)
        full.append(tuple(row[c] for c in ISSUANCE_COLUMNS))
    return spark.createDataFrame(full, schema)


def test_search_keeps_all_rows_without_selection_and_matches_literally(spark):
    df = _projects(spark, [("s", "1", "Solar 100% green", {"country": "Chile"}),
                           ("s", "2", "Wind", {"country": "Peru"}),
                           ("s", "3", "Hydro_1", {"country": None})])
    assert explore.project_search(df).count() == 3
    assert explore.project_search(df, query="   ", facets={"country": []}).count() == 3
    assert [r.source_project_id for r in explore.project_search(df, query="100%").collect()] == ["1"]
    assert [r.source_project_id for r in explore.project_search(df, query="o_1").collect()] == ["3"]
    assert [r.source_project_id for r in explore.project_search(df, facets={"country": ["Peru"]}).collect()] == ["2"]
    assert explore.project_search(df, facets={"no_such_column": ["x"]}).count() == 3


def test_yearly_quantity_reads_both_date_forms_and_counts_the_rest(spark):
    df = _issuances(spark, [
        {"issuance_date": "2026-01-30", "issued_quantity": Decimal(1), "credit_unit": "U"},
        {"issuance_date": "01 Jun 2026", "issued_quantity": Decimal(2), "credit_unit": "U"},
        {"issuance_date": "soon", "issued_quantity": Decimal(4), "credit_unit": "U"},
        {"issuance_date": None, "issued_quantity": Decimal(8), "credit_unit": "U"},
    ])
    got = {r.year: (r.total_quantity, r.issuance_rows) for r in explore.quantity_by_year(df).collect()}
    assert got == {2026: (Decimal(3), 2), None: (Decimal(12), 2)}
    flagged = [r.issued_quantity for r in explore.missing_core_fields(df).collect()]
    assert flagged == [Decimal(8)]


def test_a_group_without_any_quantity_sums_to_zero(spark):
    df = _issuances(spark, [
        {"source_name": "A", "credit_unit": "U", "issued_quantity": None},
        {"source_name": "B", "credit_unit": "U", "issued_quantity": Decimal(5)},
    ])
    got = {r.source_name: r.total_quantity for r in explore.quantity_by_source(df).collect()}
    assert got == {"A": Decimal(0), "B": Decimal(5)}


def test_duplicates_ignore_blank_ids_and_orphans_match_blank_to_blank(spark):
    projects = _projects(spark, [("s", "x", "a", {}), ("s", "x", "b", {}), ("s", "", "c", {}), ("s", "", "d", {}),
                                 ("t", "y", "e", {})])
    assert sorted(r.project_name for r in quality.duplicate_rows(projects).collect()) == ["a", "b"]
    issuances = _issuances(spark, [
        {"source_id": "s", "source_project_id": "y"},
        {"source_id": "s", "source_project_id": ""},
        {"source_id": "t", "source_project_id": "y"},
    ])
    got = [(r.source_id, r.source_project_id) for r in quality.unmatched_issuances(issuances, projects).collect()]
    assert got == [("s", "y")]


def test_share_rounds_half_to_even(spark):
    rows = [("a", str(i), "p", {}) for i in range(1)] + [("b", str(i), "p", {}) for i in range(15)]
    got = {r.source_name: r.share_pct for r in explore.source_share(_projects(spark, rows)).collect()}
    assert got == {"A": 6.2, "B": 93.8}


def test_profile_statistics_fall_back_to_the_code_only_when_the_name_misses(spark):
    meth_rows = [("h", "H", "M1", "AM001", "Name one", None, None, None, None, None, None, None),
                 ("h", "H", "M2", "AM002", "Name two", None, None, None, None, None, None, None)]
    methodologies = spark.createDataFrame(meth_rows, ", ".join(f"{c} string" for c in METHODOLOGY_COLUMNS))
    link_rows = [("h", "H", "Name one", "AM009", "p1", "P1", "X", "u1")] + [
        ("h", "H", "Other label", "AM001", f"p{i}", f"P{i}", "Y", f"u{i}") for i in range(2, 5)
    ] + [("h", "H", "Label", "AM002", f"q{i}", f"Q{i}", c, f"v{i}") for i, c in enumerate(["X", "Y", ""])]
    links = spark.createDataFrame(link_rows, ", ".join(f"{c} string" for c in LINK_COLUMNS))
    documents = spark.createDataFrame([], "source_id string, document_id string, document_title string")
    got = {r.methodology_code: (r.related_projects_count, r.countries_count)
           for r in unify.methodology_profiles(methodologies, links, documents).collect()}
    assert got == {"AM001": (1, 1), "AM002": (3, 2)}


def test_csv_round_trip_keeps_quotes_line_breaks_spaces_and_leading_zeros(spark, scratch):
    # Made-up export lines with awkward values.
    values = [("007", 'He said "yes"', "line one\nline two", "trailing  "), ("8", "", None, " lead")]
    df = spark.createDataFrame(values, "gsid string, a string, b string, c string")
    path = os.path.join(scratch, "export_csv")
    write_csv(df.orderBy("gsid"), path, single_file=True)
    back = read_csv(spark, path, multiline=True)
    got = sorted(tuple(r) for r in back.collect())
    assert got == [("007", 'He said "yes"', "line one\nline two", "trailing  "), ("8", "", None, " lead")]


def test_a_download_is_one_file_in_order(spark, data_dir, scratch):
    path = os.path.join(scratch, "download")
    view = jobs.write_filtered_projects_csv(spark, os.path.join(data_dir, "odd"), path)
    files = [name for name in os.listdir(path) if name.endswith(".csv")]
    assert len(files) == 1
    with open(os.path.join(path, files[0]), encoding="utf-8", newline="") as file:
        header, *lines = csv.reader(file)
    assert header == view.columns
    assert lines == [[value or "" for value in row] for row in view.collect()]


def test_evidence_and_profile_presets_search_their_own_columns(spark):
    from credlake.schemas import EVIDENCE_COLUMNS, PROFILE_COLUMNS

    ev = spark.createDataFrame([
        ("s", "S", "monitoring", "Plan (PDF)", "Monitoring plan", "u1", "seeded from title"),
        ("s", "S", "other", "Form (DOCX)", "Other form", "u2", "Seeded From Recon Page"),
    ], ", ".join(f"{c} string" for c in EVIDENCE_COLUMNS))
    assert [r.document_url for r in explore.evidence_search(ev, query="RECON").collect()] == ["u2"]
    assert [r.document_url for r in explore.evidence_search(ev, facets={"evidence_stage": ["monitoring"]}).collect()
            ] == ["u1"]
    types = {c: "bigint" if c.endswith("_count") else "string" for c in PROFILE_COLUMNS}
    pr = spark.createDataFrame([
        ("s", "S", "Cookstoves", "AM001", "1", 2, 0, 1, None, None, "no clear methodology-specific document match"),
        ("s", "S", "Biochar", None, None, 0, 0, 0, None, None, None),
    ], ", ".join(f"{c} {types[c]}" for c in PROFILE_COLUMNS))
    assert [r.methodology_name for r in explore.profile_search(pr, query="am00").collect()] == ["Cookstoves"]
    assert [r.methodology_name for r in explore.profile_search(pr, query="document match").collect()] == [
        "Cookstoves"]
    assert explore.profile_search(pr).count() == 2
