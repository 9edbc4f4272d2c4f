"""Streaming jobs agree with their batch jobs after split, reordered and restarted input."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from credlake.plans.captures import ISSUANCE_CAPTURE_COLUMNS, consolidated_issuances
from credlake.plans.extract import registry_issuances
from credlake.sources.tables import stream_table
from credlake.streaming.captures import CaptureConsolidation
from credlake.streaming.snapshots import SnapshotExtraction


def _rows(df, columns):
    rows = [tuple(r) for r in df.select(*columns).collect()]
    return sorted(rows, key=lambda t: tuple((v is None, str(v)) for v in t))


def _land(df, folder, name, part):
    """Write one more file of ``name`` into ``folder``, as a new fetch or crawl batch would."""
    tmp = os.path.join(folder, f"_tmp_{part}")
    df.coalesce(1).write.mode("overwrite").parquet(tmp)
    target = os.path.join(folder, f"{name}.parquet")
    os.makedirs(target, exist_ok=True)
    for f in os.listdir(tmp):
        if f.endswith(".parquet"):
            os.rename(os.path.join(tmp, f), os.path.join(target, f"part-{part:03d}.parquet"))


def _split(df, parts, seed):
    """Rows spread over ``parts`` pieces at random, so a crawl's pages land in several pieces."""
    tagged = df.withColumn("_part", (F.rand(seed) * parts).cast("int"))
    return [tagged.where(F.col("_part") == i).drop("_part") for i in range(parts)]


def test_capture_stream_matches_batch_after_restart(spark, data_dir, scratch):
    # The odd copy has repeated rows, repeated keys and blank values.
    raw = spark.read.parquet(f"{data_dir}/odd/capture_issuances.parquet")
    pieces = _split(raw, 5, seed=7)
    inbox = os.path.join(scratch, "inbox")
    job = CaptureConsolidation(spark, os.path.join(scratch, "job"), capture_buckets=4, signature_buckets=3)

    # The last pieces land first: crawls arrive out of capture order.
    for i, piece in enumerate(reversed(pieces[2:])):
        _land(piece, inbox, "capture_issuances", i)
    job.start(stream_table(spark, inbox, "capture_issuances", max_files_per_trigger=1),
              available_now=True).awaitTermination()
    partial = consolidated_issuances(spark.read.parquet(f"{inbox}/capture_issuances.parquet"))
    assert _rows(job.table(), ISSUANCE_CAPTURE_COLUMNS) == _rows(partial, ISSUANCE_CAPTURE_COLUMNS)

    # A new run over the same folder resumes: only the new files are read.
    for i, piece in enumerate(pieces[:2]):
        _land(piece, inbox, "capture_issuances", 10 + i)
    job = CaptureConsolidation(spark, os.path.join(scratch, "job"), capture_buckets=4, signature_buckets=3)
    job.start(stream_table(spark, inbox, "capture_issuances", max_files_per_trigger=1),
              available_now=True).awaitTermination()
    want = consolidated_issuances(raw)
    got = job.table()
    assert got.count() == want.count()
    assert _rows(got, ISSUANCE_CAPTURE_COLUMNS) == _rows(want, ISSUANCE_CAPTURE_COLUMNS)


def test_capture_stream_retracts_rows_when_a_late_page_moves_the_cut(spark, scratch):
    # Made-up crawl: page 2 arrives first; page 1 arrives later with the same row,
    # so page 2 then adds nothing new and the crawl is cut before it.
    cols = ["capture_id", "page_number", "row_no", "issued_date", "issued_qty", "project_name", "supplier",
            "methodology", "durability", "project_url", "project_id", "source_url", "captured_at"]
    schema = ", ".join(f"{c} {'int' if c in ('page_number', 'row_no') else 'timestamp' if c == 'captured_at' else 'string'}"
                       for c in cols)

    def row(page, row_no, qty):
        return ("c1", page, row_no, "2024-01-01", qty, "P", "S", "M", "D", None, "", "u", dt.datetime(2025, 1, 1))

    inbox = os.path.join(scratch, "inbox")
    job = CaptureConsolidation(spark, os.path.join(scratch, "job"), capture_buckets=2, signature_buckets=2)
    first = spark.createDataFrame([row(1, 1, "5"), row(2, 1, "7")], schema)
    _land(first, inbox, "capture_issuances", 0)
    job.start(stream_table(spark, inbox, "capture_issuances"), available_now=True).awaitTermination()
    assert sorted(r.issued_qty for r in job.table().collect()) == ["5", "7"]

    _land(spark.createDataFrame([row(1, 2, "7")], schema), inbox, "capture_issuances", 1)
    job.start(stream_table(spark, inbox, "capture_issuances"), available_now=True).awaitTermination()
    got = job.table().collect()
    assert sorted((r.issued_qty, r.page_number) for r in got) == [("5", 1), ("7", 1)]


def test_snapshot_stream_processes_each_page_once(spark, data_dir, scratch):
    pages = spark.read.parquet(f"{data_dir}/odd/page_snapshots.parquet")
    pieces = _split(pages, 3, seed=3)
    inbox = os.path.join(scratch, "inbox")
    job = SnapshotExtraction(spark, os.path.join(scratch, "job"))
    _land(pieces[0], inbox, "page_snapshots", 0)
    job.start(stream_table(spark, inbox, "page_snapshots"), available_now=True).awaitTermination()
    for i, piece in enumerate(pieces[1:]):
        _land(piece, inbox, "page_snapshots", i + 1)
    # A restart over the same folder must not extract the first piece again.
    job = SnapshotExtraction(spark, os.path.join(scratch, "job"))
    job.start(stream_table(spark, inbox, "page_snapshots", max_files_per_trigger=1),
              available_now=True).awaitTermination()
    got = job.table()
    want = registry_issuances(pages)
    columns = want.columns
    assert got.count() == got.select("page_id", "row_idx").distinct().count()
    assert _rows(got, columns) == _rows(want, columns)


def test_capture_stream_drops_a_signature_whose_only_copy_is_cut_away(spark, scratch):
    # Made-up crawl: pages 1-3 land first; a late copy of page 2's row on page 1 leaves
    # page 2 with nothing new, so the crawl is cut there and page 3's row disappears.
    schema = ("capture_id string, page_number int, row_no int, issued_date string, issued_qty string, "
              "project_name string, supplier string, methodology string, durability string, project_url string, "
              "project_id string, source_url string, captured_at timestamp")

    def row(page, row_no, name):
        return ("c1", page, row_no, "2024-01-01", "1", name, "S", "M", "D", None, "", "u", dt.datetime(2025, 1, 1))

    inbox = os.path.join(scratch, "inbox")
    job = CaptureConsolidation(spark, os.path.join(scratch, "job"), capture_buckets=4, signature_buckets=64)
    _land(spark.createDataFrame([row(1, 1, "A"), row(2, 1, "B"), row(3, 1, "D")], schema), inbox,
          "capture_issuances", 0)
    job.start(stream_table(spark, inbox, "capture_issuances"), available_now=True).awaitTermination()
    assert sorted(r.project_name for r in job.table().collect()) == ["A", "B", "D"]

    _land(spark.createDataFrame([row(1, 2, "B")], schema), inbox, "capture_issuances", 1)
    job.start(stream_table(spark, inbox, "capture_issuances"), available_now=True).awaitTermination()
    assert sorted((r.project_name, r.page_number) for r in job.table().collect()) == [("A", 1), ("B", 1)]
    kept = spark.read.parquet(job.kept_path).where("capture_id is not null")
    # The rows of A and B, by where they stand: no text is written here.
    assert sorted((r.capture_id, r.page_number, r.row_no) for r in kept.collect()) == [("c1", 1, 1), ("c1", 1, 2)]


def test_capture_stream_recovers_from_a_stop_between_its_two_table_writes(spark, data_dir, scratch, monkeypatch):
    raw = spark.read.parquet(f"{data_dir}/odd/capture_issuances.parquet")
    pieces = _split(raw, 3, seed=11)
    job = CaptureConsolidation(spark, os.path.join(scratch, "job"), capture_buckets=4, signature_buckets=3)
    job.process_batch(pieces[0], 0)
    write = job._overwrite_buckets

    def stop_before_the_result(df, path, *columns):
        if path == job.consolidated_path:
            raise RuntimeError("stopped")
        write(df, path, *columns)

    monkeypatch.setattr(job, "_overwrite_buckets", stop_before_the_result)
    with pytest.raises(RuntimeError, match="stopped"):
        job.process_batch(pieces[1], 1)
    # A new run replays the batch that was not finished.
    job = CaptureConsolidation(spark, os.path.join(scratch, "job"), capture_buckets=4, signature_buckets=3)
    job.process_batch(pieces[1], 1)
    job.process_batch(pieces[2], 2)
    assert _rows(job.table(), ISSUANCE_CAPTURE_COLUMNS) == _rows(consolidated_issuances(raw), ISSUANCE_CAPTURE_COLUMNS)


def test_capture_stream_writes_texts_only_with_landed_and_consolidated_rows(spark, scratch):
    # Made-up crawl row.
    raw = spark.sql("""select 'c1' capture_id, 1 page_number, 1 row_no, '2024-01-01' issued_date, '5' issued_qty, 'P' project_name,
        'S' supplier, 'M' methodology, 'D' durability, 'u1' project_url, 'p1' project_id, 'u' source_url, timestamp'2025-01-01' captured_at""")
    job = CaptureConsolidation(spark, os.path.join(scratch, "job"))
    job.process_batch(raw, 0)
    assert [(r.project_id, r.project_url) for r in job.table().collect()] == [("p1", "u1")]
    assert not set(job.spec.text_columns) & set(spark.read.parquet(job.kept_path).columns)


def test_capture_stream_looks_through_earlier_rows_only_to_find_their_buckets(spark, data_dir, scratch, monkeypatch):
    raw = spark.read.parquet(f"{data_dir}/odd/capture_issuances.parquet")
    pieces = _split(raw, 2, seed=5)
    job = CaptureConsolidation(spark, os.path.join(scratch, "job"), capture_buckets=4, signature_buckets=3)
    find, read = job._buckets_of, []
    monkeypatch.setattr(job, "_buckets_of", lambda df, *columns: read.append(columns) or find(df, *columns))
    job.process_batch(pieces[0], 0)
    assert read == []
    job.process_batch(pieces[1], 1)
    assert read == [("sbucket", "cbucket")]
    assert _rows(job.table(), ISSUANCE_CAPTURE_COLUMNS) == _rows(consolidated_issuances(raw), ISSUANCE_CAPTURE_COLUMNS)


def test_capture_stream_takes_empty_batches_and_rows_without_a_crawl(spark, scratch):
    # Made-up crawl rows.
    rows = spark.sql("""select capture_id, 1 page_number, 1 row_no, '2024-01-01' issued_date, '5' issued_qty, 'P' project_name, 'S' supplier,
        'M' methodology, 'D' durability, 'u1' project_url, 'p1' project_id, 'u' source_url, timestamp'2025-01-01' captured_at
        from values ('c1'), (null) as crawls(capture_id)""")
    job = CaptureConsolidation(spark, os.path.join(scratch, "job"), capture_buckets=2, signature_buckets=2)
    for batch_id, batch in enumerate((rows.limit(0), rows.where("capture_id is null"), rows, rows.where("page_number > 1"), rows)):
        job.process_batch(batch, batch_id)
        assert [r.capture_id for r in job.table().collect()] == ["c1"] * (batch_id > 1)
