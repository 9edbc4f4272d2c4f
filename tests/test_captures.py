"""Crawl consolidation and the stop report against a row-by-row reading of the crawl rules."""

import datetime as dt
from dataclasses import replace

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from credlake.plans.captures import ISSUANCE_CAPTURES, consolidate, stop_report

LIMIT = 3
SPEC = replace(ISSUANCE_CAPTURES, page_limit=LIMIT)
SIGNATURE = list(SPEC.signature)
COLUMNS = ["capture_id", "page_number", "row_no", "issued_date", "issued_qty", "project_name", "supplier",
           "methodology", "durability", "project_url", "project_id", "source_url", "captured_at"]
SCHEMA = ("capture_id string, page_number int, row_no int, issued_date string, issued_qty string, "
          "project_name string, supplier string, methodology string, durability string, project_url string, "
          "project_id string, source_url string, captured_at timestamp")

# Made-up crawl rows: few distinct values, so pages repeat rows and crawls overlap.
row = st.fixed_dictionaries({
    "capture_id": st.sampled_from(["c1", "c2", "c3"]),
    "page_number": st.integers(min_value=0, max_value=LIMIT + 2),
    "issued_qty": st.sampled_from(["1", " 1 ", "2", "", None]),
    "project_name": st.sampled_from(["A", "A  ", "B"]),
    "captured_at": st.integers(min_value=0, max_value=3),
})


def _frame(spark, rows):
    out = []
    for i, r in enumerate(rows):
        at = dt.datetime(2025, 1, 1) + dt.timedelta(seconds=r["captured_at"])
        out.append((r["capture_id"], r["page_number"], i, "2024-01-01", r["issued_qty"], r["project_name"], "S",
                    "M", "D", f"u{i}", "p", "src", at))
    return spark.createDataFrame(out, SCHEMA), out


def _squish(v):
    return None if v is None else " ".join(v.split())


def _expected(rows):
    by_capture = {}
    for r in rows:
        by_capture.setdefault(r[0], []).append(r)
    kept, report = [], []
    for cid, rs in by_capture.items():
        rs.sort(key=lambda r: (r[1], r[2]))
        seen, first_pages, firsts = set(), set(), []
        for r in rs:
            sig = tuple(_squish(v) for v in (r[3], r[4], r[10], r[5], r[6], r[7], r[8]))
            if sig not in seen:
                seen.add(sig)
                first_pages.add(r[1])
                firsts.append((sig, r))
        pages = {r[1] for r in rs}
        cut = next((p for p in range(1, LIMIT + 1) if p not in first_pages), LIMIT + 1)
        ok = [(sig, r) for sig, r in firsts if 1 <= r[1] < cut]
        kept.extend(ok)
        max_page = max(pages)
        stop = cut if cut <= min(LIMIT, max_page) else None
        reason = ("missing_page" if cut not in pages else "no_new_rows") if stop is not None else (
            "page_limit" if max_page > LIMIT else "end")
        last = stop - 1 if stop is not None else min(max_page, LIMIT)
        report.append((cid, max_page, stop, last, len(ok), reason))
    best = {}
    for sig, r in kept:
        key = (r[12], r[0], r[1], r[2])
        if sig not in best or key < best[sig][0]:
            best[sig] = (key, r)
    return {sig: (r[0], r[1], r[9]) for sig, (_, r) in best.items()}, sorted(report)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(row, min_size=1, max_size=25))
def test_consolidation_and_stop_report_follow_the_crawl_rules(spark, rows):
    df, raw = _frame(spark, rows)
    want, want_report = _expected(raw)
    got = {tuple(r[c] for c in SIGNATURE): (r.capture_id, r.page_number, r.project_url)
           for r in consolidate(df, SPEC).collect()}
    assert got == want
    report = sorted((r.capture_id, r.max_page, r.stop_page, r.last_kept_page, r.kept_rows, r.stop_reason)
                    for r in stop_report(df, SPEC).collect())
    assert report == want_report


def test_whole_rows_are_shuffled_once(spark, capsys):
    # Made-up crawl row. Texts used to travel once per crawl and once more across crawls.
    frame, _ = _frame(spark, [{"capture_id": "c1", "page_number": 1, "issued_qty": "1", "project_name": "A", "captured_at": 0}])
    consolidate(frame, SPEC).explain("formatted")
    plan = capsys.readouterr().out
    shuffles = [part for part in plan.split("\n\n") if ") Exchange" in part.split("\n")[0]]
    assert len([part for part in shuffles if "project_url" in part]) == 1
