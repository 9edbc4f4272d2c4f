"""Saved crawl pages, read positionally, consolidate exactly as the crawl rows they show."""

import datetime as dt
import html

from credlake.plans.captures import ISSUANCE_CAPTURE_COLUMNS, ISSUANCE_CAPTURES, consolidate
from credlake.plans.extract import crawl_page_rows
from credlake.sources.pages import table_rows

PAGE_SCHEMA = (
    "page_id bigint, page_name string, url string, capture_id string, page_number int, http_status int, "
    "captured_at timestamp, html string"
)
ROW_SCHEMA = (
    "capture_id string, page_number int, row_no int, issued_date string, issued_qty string, project_name string, "
    "supplier string, methodology string, durability string, project_url string, project_id string, "
    "source_url string, captured_at timestamp"
)
BASE = "https://registry.example.org"

# Made-up crawls: c2 shows page 1 again as page 2 and misses page 4; one row has no link,
# one a trailing space and one a blank quantity.
PAGES = {
    ("c1", 1): [("05 Mar 2024", "1,000", "Alpha", "S1", "Biochar", "100+", "a-1"),
                ("2024-03-05", "", "Beta ", "S2", "ERW", "", None)],
    ("c1", 2): [("06 Mar 2024", "12", "Gamma", "S3", "Biochar ", "1000+", "g-3")],
    ("c2", 1): [("05 Mar 2024", "1,000", "Alpha", "S1", "Biochar", "100+", "a-1"),
                ("07 Mar 2024", "5", "Delta", "S4", "BECCS", "1000+", "d-4")],
    ("c2", 2): [("05 Mar 2024", "1,000", "Alpha", "S1", "Biochar", "100+", "a-1"),
                ("07 Mar 2024", "5", "Delta", "S4", "BECCS", "1000+", "d-4")],
    ("c2", 3): [("08 Mar 2024", "9", "Eps", "S5", "ERW", "", "e-5")],
    ("c2", 5): [("09 Mar 2024", "1", "Zeta", "S6", "ERW", "", "z-6")],
}


def _page(rows):
    head = "<thead><tr>" + "".join(f"<th>{h}</th>" for h in
                                   ["Issued date", "Issued qty", "Project", "Supplier", "Methodology", "Durability"])
    body = ""
    for d, q, name, sup, meth, dur, pid in rows:
        project = html.escape(name) if pid is None else f'<a href="/projects/{pid}">{html.escape(name)}</a>'
        body += (f"<tr><td>{html.escape(d)}</td><td>{html.escape(q)}</td><td>{project}</td>"
                 f"<td>{html.escape(sup)}</td><td>{html.escape(meth)}</td><td>{html.escape(dur)}</td></tr>")
    return f"<html><body><table>{head}</tr></thead><tbody>{body}</tbody></table></body></html>"


def test_crawl_pages_consolidate_like_their_rows(spark):
    pages, rows = [], []
    for i, ((cid, page), items) in enumerate(sorted(PAGES.items())):
        url = f"{BASE}/issuances?capture={cid}&page={page}"
        at = dt.datetime(2025, 1, 1, 0, 0, page) + dt.timedelta(hours=int(cid[1:]))
        pages.append((i, "capture_issuances", url, cid, page, 200, at, _page(items)))
        for n, (d, q, name, sup, meth, dur, pid) in enumerate(items):
            link = None if pid is None else f"{BASE}/projects/{pid}"
            rows.append((cid, page, n + 1, d, q, name, sup, meth, dur, link, pid or "", url, at))
    pages.append((99, "capture_issuances", f"{BASE}/issuances?capture=c1&page=3", "c1", 3, 503, None, ""))
    got = consolidate(crawl_page_rows(spark.createDataFrame(pages, PAGE_SCHEMA), "issuances"), ISSUANCE_CAPTURES)
    want = consolidate(spark.createDataFrame(rows, ROW_SCHEMA), ISSUANCE_CAPTURES)

    def key(r):
        return tuple((v is None, str(v)) for v in r)

    g = sorted((tuple(r) for r in got.select(*ISSUANCE_CAPTURE_COLUMNS).collect()), key=key)
    w = sorted((tuple(r) for r in want.select(*ISSUANCE_CAPTURE_COLUMNS).collect()), key=key)
    assert g == w
    assert {r.project_name for r in got.collect()} == {"Alpha", "Beta", "Gamma", "Delta"}


def test_a_worker_gets_few_pages_at_a_time_and_reads_each_once(spark, capsys):
    # Arrow batches would hold up to 10,000 pages.
    pages = spark.createDataFrame([(1, "u", "<table><tr><td>a</td></tr></table>")], "page_id bigint, url string, html string")
    table_rows(pages).where("table_idx = 0").explain()
    plan = capsys.readouterr().out
    assert plan.count("BatchEvalPython") == 1 and "Arrow" not in plan
