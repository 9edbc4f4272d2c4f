"""Physical plans keep the work in the JVM, prune scans and avoid whole-table windows."""

import contextlib
import io
import os
import re

from credlake import jobs

PYTHON_NODES = re.compile(r"ArrowEvalPython|BatchEvalPython|MapInArrow|MapInPandas|FlatMapGroupsInPandas")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def _read_schemas(plan: str, table: str) -> list[str]:
    """ReadSchema lines of the scans of one input table."""
    found, current = [], None
    for line in plan.splitlines():
        if line.startswith("Location:"):
            current = f"/{table}.parquet" in line
        elif line.startswith("ReadSchema:") and current:
            found.append(line)
    return found


def test_roll_ups_and_consolidation_run_without_python(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    for job in (jobs.quantity_by_methodology, jobs.consolidate_issuance_captures, jobs.health_checks,
                jobs.build_methodology_profiles):
        assert not PYTHON_NODES.search(_plan(job(spark, folder))), job.__name__


def test_scans_read_only_the_columns_a_job_needs(spark, data_dir):
    plan = _plan(jobs.quantity_by_methodology(spark, os.path.join(data_dir, "sf0.001")))
    ledger = _read_schemas(plan, "ledger_records")
    assert ledger and all("monitoring_period_raw" not in s and "project_title" not in s for s in ledger)
    hosts = _read_schemas(plan, "host_projects")
    assert hosts and all("japanese_participant" not in s for s in hosts)


def test_consolidation_has_no_window_over_crawl_rows(spark, data_dir):
    plan = _plan(jobs.consolidate_issuance_captures(spark, os.path.join(data_dir, "sf0.001")))
    assert not re.search(r"^\(\d+\) Window", plan, re.M)


def test_crawl_stops_are_sent_to_the_listing(spark, data_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(jobs.consolidate_issuance_captures(spark, os.path.join(data_dir, "sf0.001")))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
