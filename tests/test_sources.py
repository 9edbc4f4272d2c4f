"""Readers: CSV inputs typed by the table schema, saved HTML files as page snapshots."""

import os
from decimal import Decimal

import pyarrow as pa
import pytest

from credlake.plans.extract import registry_issuances
from credlake.sources.pages import _TABLE_ROWS_ARROW, PAGES_AT_ONCE, _emit_table_rows, _page_mapper, read_snapshot_files
from credlake.sources.tables import MissingTable, read_table


def test_csv_input_is_read_when_no_parquet_exists(spark, scratch):
    path = os.path.join(scratch, "ledger_records.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write('Reference No,Issued Amount,Issuance Date,Project Title\n')
        f.write('MN001,600,2021-04-09,"Solar, with comma"\n')
        f.write('MN002,N/A,TBD,"He said ""hi"""\n')
    df = read_table(spark, scratch, "ledger_records",
                    "reference_no string, issued_amount decimal(38,6), issuance_date date, project_title string")
    assert df.columns == ["reference_no", "issued_amount", "issuance_date", "project_title"]
    rows = sorted(df.collect())
    assert rows[0].issued_amount == Decimal("600") and rows[0].issuance_date.isoformat() == "2021-04-09"
    assert rows[0].project_title == "Solar, with comma"
    assert rows[1].issued_amount is None and rows[1].issuance_date is None
    assert rows[1].project_title == 'He said "hi"'


def test_missing_inputs_are_empty_when_optional_and_raise_when_required(spark, scratch):
    empty = read_table(spark, scratch, "rules_forms", "file_url string", required=False)
    assert empty.count() == 0 and empty.columns == ["file_url"]
    with pytest.raises(MissingTable):
        read_table(spark, scratch, "host_projects", None, required=True)


def test_saved_html_files_become_snapshot_rows(spark, scratch):
    # A made-up saved page with one byte that is not valid UTF-8.
    body = ("<table><tr><th>Issued date</th><th>Issued qty</th><th>Project</th></tr>"
            '<tr><td>2024-01-02</td><td>1,000</td><td><a href="/projects/p-1">Café Project</a></td></tr>'
            "</table>").encode("utf-8")
    broken = body.replace(b"1,000", b"1,0\xff00")
    folder = os.path.join(scratch, "pages")
    os.makedirs(folder)
    for name, data in [("a.html", body), ("b.html", broken)]:
        with open(os.path.join(folder, name), "wb") as f:
            f.write(data)
    pages = read_snapshot_files(spark, f"{folder}/*.html", "registry_issuances", url="https://reg.example/issuances")
    assert pages.count() == 2 and pages.select("page_id").distinct().count() == 2
    rows = registry_issuances(pages).collect()
    assert sorted(r.issued_qty for r in rows) == [Decimal("1000"), Decimal("1000")]
    assert {r.project_url for r in rows} == {"https://reg.example/projects/p-1"}
    assert {r.project_name for r in rows} == {"Café Project"}


def test_row_positions_follow_stored_order_for_csv_and_parquet(spark, scratch):
    from credlake.sources.tables import with_row_position

    folder = os.path.join(scratch, "rows")
    os.makedirs(folder)
    for name, values in [("a.csv", ["x0", "x1", "x2"]), ("b.csv", ["y0", "y1"])]:
        with open(os.path.join(folder, name), "w") as f:
            f.write("v\n" + "\n".join(values) + "\n")
    # Small splits, so one file is read by several tasks.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4")
    try:
        csv = spark.read.option("header", True).csv(folder)
        got = [r.v for r in with_row_position(csv).orderBy("_pos").collect()]
        assert got == ["x0", "x1", "x2", "y0", "y1"]
        assert sorted(r._pos for r in with_row_position(csv).collect()) == [0, 1, 2, 3, 4]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    pq = os.path.join(scratch, "rows.parquet")
    spark.createDataFrame([(f"z{i}",) for i in range(6)], "v string").coalesce(1).write.parquet(pq)
    got = [r.v for r in with_row_position(spark.read.parquet(pq)).orderBy("_pos").collect()]
    assert got == [f"z{i}" for i in range(6)]


def test_strict_reading_refuses_bytes_that_are_not_utf8(spark, scratch):
    # A made-up rules page with one invalid byte.
    folder = os.path.join(scratch, "rules")
    os.makedirs(folder)
    with open(os.path.join(folder, "rules.html"), "wb") as f:
        f.write(b"<a href='/f/F_PDD.pdf'>Form \xff</a>")
    lenient = read_snapshot_files(spark, f"{folder}/*.html", "jcm_rules")
    assert lenient.first().html == "<a href='/f/F_PDD.pdf'>Form </a>"
    with pytest.raises(Exception):
        read_snapshot_files(spark, f"{folder}/*.html", "jcm_rules", strict=True).collect()


def test_few_pages_are_held_at_a_time():
    html = "<table>" + "<tr><td>a</td></tr>" * 5 + "</table>"
    n = 3 * PAGES_AT_ONCE + 1
    batch = pa.RecordBatch.from_pydict({"page_id": list(range(n)), "url": ["u"] * n, "html": [html] * n})
    made = list(_page_mapper(_TABLE_ROWS_ARROW, _emit_table_rows, [])(iter([batch])))
    assert [b.num_rows for b in made] == [5 * PAGES_AT_ONCE] * 3 + [5]
    assert [i for b in made for i in b["page_id"].to_pylist()] == [i for i in range(n) for _ in range(5)]
