"""Page reports and the document index against rows written by hand. All pages are made up for the tests."""

import datetime

from credlake.plans import captures, extract, unify
from credlake.plans.model import PAGE_SNAPSHOTS_SCHEMA, RULES_SCHEMA
from credlake.sources.pages import page_faults

HOST = "https://reg.example"


def pages(spark, *rows):
    """Snapshots from (page_id, page_name, url, html), fetched one minute apart."""
    start = datetime.datetime(2025, 1, 1)
    return spark.createDataFrame(
        [(i, name, url, None, None, 200, start + datetime.timedelta(minutes=i), html) for i, name, url, html in rows],
        PAGE_SNAPSHOTS_SCHEMA)


def test_data_urls_come_from_tags_and_from_runs_of_raw_text(spark):
    html = (
        '<a href=" /projects/1 ">x</a><a href="/about">y</a><link href="style.css"><script src="/app/download.js"></script>'
        r'<script>var a="https:\/\/x", b="https://api.example/v1\", c=/API/list?x=1; d=\/api\/two e="/static/data.json?v=2",'
        r' f="go:http://other.example/issuance/9", g=/plain/path</script>'
    )
    found = extract.discover_endpoints(pages(spark, (1, "registry_home", f"{HOST}/home", html), (2, "registry_home", HOST, " ")))
    assert {tuple(r) for r in found.collect()} == {(1, url) for url in (
        f"{HOST}/projects/1", f"{HOST}/app/download.js", "https://api.example/v1",
        f"{HOST}/API/list?x=1;", rf"{HOST}/api\/two", f"{HOST}/static/data.json?v=2",
        "http://other.example/issuance/9", f"{HOST}/issuance/9",
        # Paths inside absolute URLs and longer paths count for the page's own host too.
        f"{HOST}/api.example/v1", f"{HOST}/download.js",
    )}


def test_rules_take_their_title_from_the_file_name_first(spark):
    html = (
        '<a href="/f/JCM_F_PIN_v1.docx?x=1">[WORD] Something</a><a href="/f/own.pdf">My  own [PDF] title</a>'
        '<a href="/f/plain.ZIP">[ZIP]</a><a href="#F_PIN.pdf">no</a><a href="/f/F_PMS.xlsx">sheet</a><a href="/f/f_pin.pdf"></a>'
    )
    found = extract.rules_catalog(pages(spark, (1, "jcm_rules", f"{HOST}/rules", html)))
    assert {(r.document_title, r.file_format, r.file_url, r.source_url) for r in found.collect()} == {
        (title, kind, f"{HOST}/f/{name}", f"{HOST}/rules") for title, kind, name in (
            ("Project Idea Note", "DOCX", "JCM_F_PIN_v1.docx?x=1"), ("My own title", "PDF", "own.pdf"),
            ("plain.ZIP", "ZIP", "plain.ZIP"), ("Proposed Methodology Form", "XLSX", "F_PMS.xlsx"), ("f_pin.pdf", "PDF", "f_pin.pdf"))}


def test_documents_come_from_rules_registry_pages_and_access_notes(spark):
    snapshots = pages(
        spark,
        (30, "registry_projects", f"{HOST}/projects", "<table></table>"),
        (10, "capture_issuances", f"{HOST}/issuances?page=1", "<p>"),
        (20, "registry_issuances", f"{HOST}/issuances", None),
        (5, "document_library", f"{HOST}/old-library", '<div id="__next"><a href="#x">x</a></div>'),
        (6, "document_library", f"{HOST}/library", '<a href="/x">x</a>'),
        (7, "registry_home", HOST, '<table></table><a href="/x">x</a>'),
        (8, "jcm_rules", HOST, "x"),
    )
    rules = spark.createDataFrame(
        [("S", "M", "Mongolia", "General", "Forms", "A form", "PDF", "https://h/f.pdf", "https://h/rules")], RULES_SCHEMA)
    found = [tuple(r) for r in unify.unified_documents(rules, snapshots).collect()]
    puro = ("puro_earth", "Puro Earth")
    old, home, projects, issuances = f"{HOST}/old-library", HOST, f"{HOST}/projects", f"{HOST}/issuances"
    recon, note = "source reconnaissance page", ("registry access notes", "access note", "CSV note")
    assert sorted(found) == sorted([
        ("jcm_mn", "JCM Mongolia-Japan", "jcm_mn:0:A form", "A form", "General", "Forms", "PDF", "https://h/f.pdf",
         "https://h/rules", "Mongolia", "Parsed from JCM Mongolia-Japan rules/forms listing"),
        (*puro, "puro_earth:recon:document_library", "Document Library", "methodologies, methodology documents", recon, "HTML",
         old, old, "Puro Earth",
         "No HTML tables found; page may be JavaScript-rendered; no useful links found in static HTML"),
        (*puro, "puro_earth:recon:registry_home", "Registry Home", "registry overview", recon, "HTML", home, home, "Puro Earth",
         "HTML tables present"),
        (*puro, "puro_earth:access_note:2:projects", "Dynamic access note: projects", *note, projects, projects, "projects",
         "saved snapshot scan"),
        (*puro, "puro_earth:access_note:1:issuances", "Dynamic access note: issuances", *note, issuances, issuances,
         "issuances", "missing saved snapshot"),
    ])


def test_reports_cover_pages_without_text(spark):
    rows = "".join(f"<tr><td>{i}</td></tr>" for i in range(12))
    listing = f'<table>{rows}</table><a href="/api">x</a><a href="/api">x</a>'
    snapshots = pages(spark, (1, "registry_projects", HOST, listing),
                      (2, "registry_issuances", HOST, None), (3, "capture_issuances", HOST, "<table></table>"))
    assert {tuple(r)[0:1] + tuple(r)[4:] for r in extract.access_notes(snapshots).collect()} == {
        (1, len(listing), 11, 1, True, "saved snapshot scan"), (2, 0, 0, 0, False, "missing saved snapshot"),
        (3, 15, -1, 0, False, "saved snapshot scan")}
    profiles = {r.page_id: (r.html_length, r.tables_found, r.links_found) for r in extract.profile_pages(snapshots).collect()}
    assert profiles == {1: (len(listing), 1, 1), 2: (0, 0, 0), 3: (15, 1, 0)}


def test_outlines_sample_links_and_rows(spark):
    html = "<title>T</title><h1>One</h1><h2></h2><a name=x>x</a>" + '<a href="/a">a</a>' * 3 + "<table>" + (
        "<tr><td>r</td></tr>" * 3) + "</table><table></table>"
    found = extract.page_outline(pages(spark, (1, "registry_home", HOST, html)), link_sample=2, row_sample=2).first()
    assert (found.title, found.headings, found.links_total, found.link_sample) == ("T", ["h1: One"], 3, [f"{HOST}/a"] * 2)
    assert (found.tables_found, found.rows_per_table) == (2, [3, 0])
    assert [(t.table_idx, t.rows) for t in found.table_samples] == [(0, [["r"], ["r"]])]


def test_cells_hold_nested_tables_and_text_after_endless_references(spark):
    html = (f"<table><tr><td>a<table><tr><td>b</td></tr></table>c</td><td>&#{'9' * 6_000};d &#{'0' * 6_000}65;</td></tr></table>"
            "<table><tr><td>e</td></tr></table>")
    snapshots = pages(spark, (1, "registry_home", HOST, html))
    found = {(r.table_idx, r.row_idx): r.cells for r in extract.html_table_rows(snapshots).collect()}
    assert found == {(0, 0): ["a b c", "�d A"], (1, 0): ["b"], (2, 0): ["e"]}
    assert page_faults(snapshots).count() == 0


def test_crawl_pages_with_thousands_of_tables_keep_their_order(spark):
    row = "<table><tr><td>{}</td><td>1</td><td>P</td><td>S</td><td>M</td><td>D</td></tr></table>"
    html = "".join(row.format(f"day {i}") for i in range(2_100)) + row.format("day 0")
    crawl = spark.createDataFrame(
        [(1, "capture_issuances", HOST, "c1", 1, 200, datetime.datetime(2025, 1, 1), html)], PAGE_SNAPSHOTS_SCHEMA)
    found = captures.consolidate(extract.crawl_page_rows(crawl, "issuances"), captures.ISSUANCE_CAPTURES)
    positions = {r.issued_date: r.row_no.table_idx for r in found.select("issued_date", "row_no").collect()}
    assert positions == {f"day {i}": i for i in range(2_100)}


def test_host_listings_give_typed_rows(spark):
    cells = ["MN001", "Mongolia", "Title", "Registered", "7 May 25", "A", "B", '&lt;a href="/m/1"&gt;MN_AM001&lt;/a&gt;', "Heat &amp; power"]
    row = "<tr>" + "".join(f"<td>{c}</td>" for c in cells) + "</tr>"
    project = extract.host_projects(pages(spark, (1, "jcm_projects", f"{HOST}/list", f"<table><tr></tr>{row}</table>"))).first()
    assert (project.reference_no, project.registration_date, project.methodology_no, project.methodology_url) == (
        "MN001", datetime.date(2025, 5, 7), "MN_AM001", f"{HOST}/m/1")
    cells = ["MN_AM001", "Mongolia", "Title", "Approved", "1.0", "7 May 25", "P1", "X", "Energy", "20240131", "2024013"]
    row = "<tr>" + "".join(f"<td>{c}</td>" for c in cells) + "</tr>"
    found = extract.host_methodologies(pages(spark, (1, "jcm_methodologies", HOST, f"<table><tr></tr>{row}</table>"))).first()
    assert (found.methodology_code, found.approval_date, found.public_input_start, found.public_input_end) == (
        "MN_AM001", datetime.date(2025, 5, 7), datetime.date(2024, 1, 31), None)


def test_registry_projects_are_read_by_header(spark):
    html = ("<table><tr><th>Country</th><th>Project</th><th>Supplier</th><th>Methodology</th></tr>"
            '<tr><td><a href="/projects/p1?x=1">\U0001f1eb\U0001f1ee Finland</a></td><td> A  kiln</td><td>S</td><td>M</td></tr></table>')
    found = extract.registry_projects(pages(spark, (1, "registry_projects", f"{HOST}/projects", html))).first()
    assert (found.project_name, found.country, found.project_id, found.project_url) == (
        "A kiln", "Finland", "p1", f"{HOST}/projects/p1?x=1")
