"""Page extraction checked against plain Python on HTML pages the tests build."""

import html
from decimal import Decimal
from urllib.parse import urljoin

from credlake.plans.extract import flatten_ledger, harvest_links, ledger_rejects, registry_issuances
from credlake.sources.pages import page_faults, table_rows

PAGE_SCHEMA = (
    "page_id bigint, page_name string, url string, capture_id string, page_number int, http_status int, "
    "captured_at timestamp, html string"
)


def _pages(spark, rows):
    return spark.createDataFrame(
        [(pid, name, url, None, None, 200, None, body) for pid, name, url, body in rows], PAGE_SCHEMA
    )


def _table(rows, header=None):
    head = "" if header is None else "<tr>" + "".join(f"<th>{html.escape(h)}</th>" for h in header) + "</tr>"
    body = "".join("<tr>" + "".join(f"<td>{html.escape(c)}</td>" for c in r) + "</tr>" for r in rows)
    return f"<html><body><table>{head}{body}</table></body></html>"


# Made-up ledger rows of every kind, ragged as the host programme publishes them.
LEDGER_ROWS = [
    ["Reference number", "Period", "Decision", "Total", "Country", "Notified", "Issued on", "Issued"],
    ["Solar lighting for herders"],
    ["MN001", "1 Jan 20 - 31 Dec 20", "5 Mar 21", "1,200", "Mongolia", "600", "9 Apr 21", "600"],
    ["Japan", "600", "9 Apr 21", "580"],
    ["", "1 Jan 21 - 31 Dec 21", "2 Feb 22", "Mongolia", "300", "", "N/A"],
    ["Korea", "10", "1 May 22", "10"],
    ["", "no separator", "2 Feb 22", "Mongolia", "1", "", "1"],
    ["", "1 Jan 22 - 31 Dec 22", "2 Feb 23", "Mongolia", "5", "7 Jul 99", "5"],
    ["", "1 Jan 23 - 31 Dec 23", "2 Feb 24", "Mongolia", "5", "7 Jul 24"],
    [""],
    ["MN002", "2023", "", "", "Japan", "1,000", "", "1,000.5"],
]


def _expected_ledger(rows):
    """The ledger row rules, one row at a time."""
    title = ref = total = period = decision = None
    out, rejects = [], []
    for i, cells in enumerate(rows):
        n, c0 = len(cells), (cells[0] if cells else None)
        is_ref = c0 is not None and len(c0) == 5 and c0.startswith("MN") and c0[2:].isdigit()
        emit = None
        if n == 0 or c0 in ("Project title", "Reference number"):
            continue
        if n == 1 and not is_ref and c0 not in ("Mongolia", "Japan"):
            title = c0
        elif is_ref:
            ref, period, decision, total = cells[0], cells[1], cells[2], cells[3]
            emit = cells[4:8]
        elif c0 == "" and n >= 7 and " - " in cells[1]:
            period, decision = cells[1], cells[2]
            emit = cells[3:7]
        elif c0 in ("Mongolia", "Japan"):
            emit = cells[0:4]
        else:
            rejects.append((i, cells))
        if emit is not None and emit[0] in ("Mongolia", "Japan"):
            out.append((i, title, ref, period, decision, total, *emit))
    return out, rejects


def _int(v):
    v = v.replace(",", "").strip()
    return int(v) if v.lstrip("+-").isdigit() else None


def test_ledger_flattening_follows_the_row_rules(spark):
    pages = _pages(spark, [(1, "jcm_issuance", "https://host.example/MN/issuance", _table(LEDGER_ROWS))])
    got = {r.row_idx: r for r in flatten_ledger(pages).collect()}
    want, rejects = _expected_ledger(LEDGER_ROWS)
    assert sorted(got) == [w[0] for w in want]
    for i, title, ref, period, decision, total, country, notified, issued_on, issued in want:
        r = got[i]
        assert (r.project_title, r.reference_no, r.monitoring_period_raw, r.decision_date_raw) == (
            title, ref, period, decision)
        assert r.total_notified == _int(total)
        assert (r.country, r.notified_amount, r.issuance_date_raw) == (country, _int(notified), issued_on)
        assert r.issued_amount == (None if _int(issued) is None else Decimal(_int(issued)))
    assert got[4].monitoring_start.isoformat() == "2021-01-01"
    assert got[10].monitoring_start is None and got[10].monitoring_end is None
    assert 6 not in got and 8 not in got
    assert got[7].issuance_date.isoformat() == "1999-07-07"
    assert [(r.row_idx, list(r.cells)) for r in ledger_rejects(pages).collect()] == rejects


def test_registry_issuance_rows_round_trip(spark):
    # Made-up issuance rows: a double-encoded supplier, grouped and junk quantities.
    rows = [
        ("05 Mar 2024", "1,234.5", "Alpha Biochar", "DratÃ¶r AB", "Biochar", "100+ years", "/projects/alpha-1"),
        ("2024-03-05", " 12 ", "Beta  Rock", "Plain Co", "ERW", "", "https://reg.example/projects/b2?x=1"),
        ("soon", "N/A", "Gamma", "G", "Biochar ", "1000+", None),
        ("", "1.234,5", "Delta", "D", "", "", "relative/projects/d4"),
    ]
    header = ["Issued date", "Issued qty", "Project", "Supplier", "Methodology", "Durability", ""]
    body = ""
    for d, q, p, s, m, dur, link in rows:
        cell = html.escape(p) if link is None else f'<a href="{html.escape(link)}">{html.escape(p)}</a>'
        body += f"<tr><td>{html.escape(d)}</td><td>{html.escape(q)}</td><td>{cell}</td><td>{html.escape(s)}</td>"
        body += f"<td>{html.escape(m)}</td><td>{html.escape(dur)}</td><td>extra</td></tr>"
    head = "<tr>" + "".join(f"<th>{h}</th>" for h in header) + "</tr>"
    url = "https://reg.example/issuances?page=2"
    pages = _pages(spark, [
        (7, "registry_issuances", url, f"<table>{head}{body}</table>"),
        (8, "registry_issuances", url, ""),
        (9, "registry_projects", url, f"<table>{head}{body}</table>"),
    ])
    got = sorted(registry_issuances(pages).collect(), key=lambda r: r.row_idx)
    assert [r.page_id for r in got] == [7, 7, 7, 7]
    assert [r.row_idx for r in got] == [1, 2, 3, 4]
    assert [r.issued_date for r in got] == ["05 Mar 2024", "2024-03-05", "soon", ""]
    assert [r.issued_qty for r in got] == [Decimal("1234.5"), Decimal("12"), None, Decimal("1.2345")]
    assert [r.project_name for r in got] == ["Alpha Biochar", "Beta Rock", "Gamma", "Delta"]
    assert [r.supplier for r in got] == ["Dratör AB", "Plain Co", "G", "D"]
    assert [r.methodology for r in got] == ["Biochar", "ERW", "Biochar", ""]
    links = [None if link is None else urljoin(url, link) for *_, link in rows]
    assert [r.project_url for r in got] == links
    assert [r.project_id for r in got] == ["alpha-1", "b2", None, "d4"]


def test_pages_are_read_on_after_unknown_marked_sections(spark):
    # The markup is broken on purpose, and the character reference names no character.
    rest = "<table><tr><td><a href='/a'>x</a></td></tr></table>"
    bodies = [f"<p><![x[ y ]]></p>{rest}", f"<![ ?>{rest}", f"{rest}&#{'9' * 5000};{rest}"]
    pages = _pages(spark, [(i, "p", "https://example.org/", body) for i, body in enumerate(bodies)])
    assert {r.page_id for r in table_rows(pages).collect()} == {r.page_id for r in harvest_links(pages).collect()} == {0, 1, 2}
    assert table_rows(pages).where("page_id = 2").count() == 2
    assert page_faults(pages).count() == 0


def test_harvest_links_keeps_first_position_of_each_target(spark):
    hrefs = ["/a", "#top", "", "javascript:void(0)", "MAILTO:x@y.z", "tel:1", "b?q=1", "/a", "https://o.example/c",
             "b?q=1", " /a "]
    body = "".join(f'<a href="{html.escape(h)}">x</a>' for h in hrefs) + "<a>no href</a>"
    url = "https://site.example/dir/page"
    pages = _pages(spark, [(3, "registry_home", url, f"<html><body>{body}</body></html>")])
    got = {r.link_url: r.first_pos for r in harvest_links(pages).collect()}
    want, kept = {}, 0
    for h in hrefs:
        t = h.strip()
        if not t or t.startswith("#") or t.lower().startswith(("javascript:", "mailto:", "tel:")):
            continue
        want.setdefault(urljoin(url, t), kept)
        kept += 1
    assert got == want


def test_rules_catalog_titles_from_link_text_or_known_file_names(spark):
    from credlake.plans.extract import rules_catalog

    # Made-up rules page: tagged link text, a bare link, an HTML link and in-page anchors.
    links = [
        ("/files/JCM_MN_bilateral_document.pdf", "[PDF] Framework"),
        ("/files/F_PMS_v1.XLSX?download=1", "[EXCEL]  Methodology   sheet"),
        ("https://other.example/x/Annex.docx", ""),
        ("/page.html", "Read more"),
        ("#top", "Top"),
        ("", "Empty"),
    ]
    body = "".join(f'<a href="{h}">{t}</a>' for h, t in links)
    pages = _pages(spark, [(5, "jcm_rules", "https://host.example/mn/rules", f"<html><body>{body}</body></html>")])

    plain = {r.file_url: (r.document_title, r.file_format) for r in rules_catalog(pages, []).collect()}
    assert plain == {
        "https://host.example/files/JCM_MN_bilateral_document.pdf": ("Framework", "PDF"),
        "https://host.example/files/F_PMS_v1.XLSX?download=1": ("Methodology sheet", "XLSX"),
        "https://other.example/x/Annex.docx": ("Annex.docx", "DOCX"),
    }
    named = {r.document_title: (r.section, r.category) for r in rules_catalog(pages).collect()}
    assert named == {
        "Bilateral Document": ("Rules and Guidelines", "General"),
        "Proposed Methodology Form": ("Forms", "Project Cycle"),
        "Annex.docx": ("Forms", "Project Cycle"),
    }
