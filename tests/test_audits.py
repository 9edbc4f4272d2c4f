"""Audits against rows written by hand."""

import dataclasses
import datetime as dt
import os
from collections import Counter

from pyspark.sql import functions as F

from credlake import jobs
from credlake.functions.urls import detail_url
from credlake.plans.audits import DROPPED, crawl_row_audit, period_gaps, source_freshness
from credlake.plans.captures import PROJECT_CAPTURES, consolidate, digested, first_digests
from credlake.plans.ingest import export_summary
from credlake.sources.tables import with_row_position

CRAWL = ("capture_id string, page_number int, row_no int, project_name string, supplier string, methodology string, "
         "country string, project_url string, project_id string, source_url string, captured_at timestamp")


def crawled(spark, rows):
    at = dt.datetime(2025, 1, 1)
    return spark.createDataFrame(
        [(c, p, r, name, "S", "M", "C", "u", name, "s", at + dt.timedelta(days=ord(c[0]))) for c, p, r, name in rows], CRAWL)


def test_every_crawled_row_has_one_fate(spark):
    spec = dataclasses.replace(PROJECT_CAPTURES, page_limit=3)
    rows = crawled(spark, [
        ("a", 1, 1, "P"), ("a", 1, 2, "P"), ("a", 2, 1, "Q"), ("a", 3, 1, "P"), ("a", 4, 1, "R"),
        ("b", 1, 1, "P"), ("b", 3, 1, "T"), ("c", 1, 1, "U"), ("c", 2, 1, "V"), ("c", 3, 1, "W"), ("c", 4, 1, "Q"), ("c", 5, 1, "X"),
    ])
    found = {(r.capture_id, r.page_number, r.row_no): (r.fate, r.lost) for r in crawl_row_audit(rows, spec).collect()}
    assert found == {
        ("a", 1, 1): ("kept", False), ("a", 1, 2): ("repeat_in_crawl", False), ("a", 2, 1): ("kept", False),
        ("a", 3, 1): ("no_new_rows", False), ("a", 4, 1): ("no_new_rows", True),
        ("b", 1, 1): ("repeat_of_other_crawl", False), ("b", 3, 1): ("missing_page", True),
        ("c", 1, 1): ("kept", False), ("c", 2, 1): ("kept", False), ("c", 3, 1): ("kept", False),
        ("c", 4, 1): ("page_limit", False), ("c", 5, 1): ("page_limit", True),
    }
    assert consolidate(rows, spec).count() == sum(fate == "kept" for fate, _ in found.values())
    dropped = crawl_row_audit(rows, spec, dropped_only=True)
    assert {(r.capture_id, r.page_number, r.row_no): (r.fate, r.lost) for r in dropped.collect()} == {
        place: fate for place, fate in found.items() if fate[0] in ("missing_page", "no_new_rows", "page_limit")}
    assert dropped.columns == [*rows.columns, "fate", "lost"]


def test_rows_without_a_crawl_page_or_text_and_copies_keep_their_fates(spark):
    spec = dataclasses.replace(PROJECT_CAPTURES, page_limit=3)
    at = dt.datetime(2025, 1, 1)
    places = [("a", 1, 1, "P"), ("a", 1, 1, "P"), ("a", 1, 2, None), ("a", 2, 1, " P "), ("a", 3, 1, "Z"), ("b", None, 1, "Q"), ("b", 1, 1, "Q"),
              ("b", 1, 2, "R"), ("b", 2, None, "P"), ("b", 0, 1, "R"), (None, 1, 1, "P"), (None, 1, 2, "N"), (None, 4, 1, "P"), (None, 4, 2, "N")]
    rows = spark.createDataFrame([(c, p, r, name, None, "M", "C", "u", name, "s", at) for c, p, r, name in places], CRAWL)
    found = crawl_row_audit(rows, spec)
    assert Counter((r.capture_id, r.page_number, r.row_no, r.project_name, r.fate, r.lost) for r in found.collect()) == Counter([
        ("a", 1, 1, "P", "kept", False), ("a", 1, 1, "P", "kept", False), ("a", 1, 2, None, "kept", False),
        ("a", 2, 1, " P ", "no_new_rows", False), ("a", 3, 1, "Z", "no_new_rows", True), ("b", None, 1, "Q", "kept", False),
        ("b", 1, 1, "Q", "no_new_rows", True), ("b", 1, 2, "R", "no_new_rows", True), ("b", 2, None, "P", "no_new_rows", False),
        ("b", 0, 1, "R", "page_limit", True), (None, 1, 1, "P", "kept", False), (None, 1, 2, "N", "kept", False),
        (None, 4, 1, "P", "page_limit", False), (None, 4, 2, "N", "page_limit", True),
    ])
    brief = crawl_row_audit(rows, spec, firsts=first_digests(digested(rows, spec)), brief=True)
    assert Counter(brief.where(F.col("fate").isin(DROPPED)).collect()) == Counter(crawl_row_audit(rows, spec, dropped_only=True).collect())
    slim = ["capture_id", "page_number", "row_no", "fate", "lost"]
    assert Counter(brief.select(slim).collect()) == Counter(found.select(slim).collect())
    assert {r.project_name for r in brief.where(~F.col("fate").isin(DROPPED)).collect()} == {None}


def test_the_row_audit_and_its_review_tables_come_from_one_pass(spark, data_dir, scratch):
    found = jobs.capture_row_audit(spark, os.path.join(data_dir, "sf0.001"), f"{scratch}/review")
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    dropped = Counter(found.where(F.col("fate").isin(DROPPED)).drop("kind").collect())
    assert dropped == sum((Counter(spark.read.parquet(f"{scratch}/review/{kind}").select(
        "capture_id", "page_number", "row_no", "fate", "lost").collect()) for kind in ("projects", "issuances")), Counter())


def test_period_gaps_look_at_all_earlier_periods(spark):
    day = dt.date
    rows = [("A", day(2020, 1, 1), day(2020, 12, 31)), ("A", day(2020, 2, 1), day(2020, 3, 1)), ("A", day(2020, 2, 1), day(2020, 3, 1)),
            ("A", day(2021, 1, 1), day(2021, 1, 31)), ("A", day(2021, 2, 3), day(2021, 3, 1)), ("A", None, day(2021, 3, 1))]
    found = period_gaps(spark.createDataFrame(rows, "reference_no string, monitoring_start date, monitoring_end date")).collect()
    assert sorted((r.monitoring_start, r.covered_until, r.finding, r.days) for r in found) == [
        (day(2020, 2, 1), day(2020, 12, 31), "overlap", 30), (day(2021, 2, 3), day(2021, 1, 31), "gap", 2)]


def test_freshness_counts_failures_after_the_last_success(spark):
    at = [dt.datetime(2025, 1, d) for d in range(1, 6)]
    pages = spark.createDataFrame(
        [("jcm_rules", at[0], 200, "x"), ("jcm_rules", at[1], 404, "x"), ("jcm_rules", at[2], 200, " "), ("registry_home", at[3], 500, None)],
        "page_name string, captured_at timestamp, http_status int, html string")
    crawl = crawled(spark, [("a", 1, 1, "P"), ("a", 1, 2, "Q"), ("a", 2, 1, "R")])
    found = {r.dataset: tuple(r)[1:] for r in source_freshness(pages, pages.limit(0), crawl, crawl.limit(0)).collect()}
    assert found["jcm_rules"] == ("jcm_mn", 3, 2, dt.date(2025, 1, 3), dt.date(2025, 1, 1), 2)
    assert found["registry_home"] == ("puro_earth", 1, 1, dt.date(2025, 1, 4), None, 1)
    assert found["project crawl"][1:3] == (2, 0) and set(found) == {"jcm_rules", "registry_home", "project crawl"}


def test_sections_of_the_export_summary_are_sorted(spark):
    rows = [("b",), ("a",), ("c",), ("c",)]
    found = export_summary(spark.createDataFrame(rows, "status string")).filter("section = 'status'").collect()
    assert [(r.value, r.projects) for r in found] == [("c", 2), ("a", 1), ("b", 1)]


def test_detail_urls_keep_spaces_within_an_id(spark):
    frame = spark.createDataFrame([(" 1  2\t",), (" ",)], "id string")
    assert [r[0] for r in frame.select(detail_url("id", "p/")).collect()] == ["p/1  2", None]


def test_a_table_that_no_file_backs_is_numbered_in_its_order(spark):
    assert with_row_position(spark.createDataFrame([], "a int")).count() == 0
    assert [r._pos for r in with_row_position(spark.createDataFrame([(5,), (4,)], "a int")).collect()] == [0, 1]
