"""The full rebuild writes every table and a rerun replaces them; CSV exports round-trip."""

import os

from credlake import jobs
from credlake.plans.model import RegistryModel
from credlake.sources.tables import read_csv


def _count(spark, path):
    return spark.read.parquet(path).count()


def test_build_all_writes_every_table_and_rerun_replaces(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "odd")
    out = os.path.join(scratch, "registry")
    counts = {r.table_name: r.row_count for r in jobs.build_all_unified(spark, folder, out).collect()}
    m = RegistryModel(spark, folder)
    assert counts["projects"] == m.projects.count()
    assert counts["issuances"] == m.issuances.count()
    for sub in ["host_methodologies", "host_projects", "host_projects_mn", "ledger_records", "ledger_rejects",
                "rules_forms", "registry_projects", "registry_issuances"]:
        assert os.path.isdir(os.path.join(out, "pages", sub)), sub
    assert _count(spark, f"{out}/pages/ledger_records") == jobs.flatten_issuance_ledger(spark, folder).count()
    mn = spark.read.parquet(f"{out}/pages/host_projects_mn")
    assert mn.where(~mn.reference_no.startswith("MN")).count() == 0
    written = sorted(f for f in os.listdir(f"{out}/unified/projects") if f.startswith("source_id="))
    assert written == sorted(f"source_id={r[0]}" for r in m.projects.select("source_id").distinct().collect())
    checks = spark.read.parquet(f"{out}/reports/health_checks")
    assert checks.count() == 6

    first = {t: _count(spark, f"{out}/unified/{t}") for t in ["projects", "issuances", "methodologies"]}
    jobs.build_all_unified(spark, folder, out).collect()
    assert {t: _count(spark, f"{out}/unified/{t}") for t in first} == first


def test_filtered_project_csv_is_one_ordered_file(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "odd")
    path = os.path.join(scratch, "export")
    view = jobs.write_filtered_projects_csv(spark, folder, path, query="a")
    parts = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert len(parts) == 1
    back = read_csv(spark, path, multiline=True)
    assert back.columns == view.columns
    want = [tuple("" if v is None else str(v) for v in r) for r in view.collect()]
    got = [tuple("" if v is None else v for v in r) for r in back.collect()]
    assert got == want
