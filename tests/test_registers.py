"""The issuance register, its stream and its comparison with the crawl. All lists are made up for the tests."""

import datetime
import os
import random
from decimal import Decimal

from credlake.plans import registers
from credlake.plans.model import ISSUANCE_PAGES_SCHEMA
from credlake.sources.tables import stream_table
from credlake.streaming.register import IssuanceRegister

HEAD = "<tr>" + "".join(f"<th>{h}</th>" for h in (
    "Serial", "Issued date", "Issued qty", "Supplier", "Methodology", "Durability")) + "</tr>"


def saved(page_id, project, rows, number=1, day=1, status=200):
    """An issuance list: rows are (serial, quantity)."""
    body = "".join(f"<tr><td> {s} </td><td>1 May 2024</td><td>{q}</td><td>S  &amp; Co</td><td>M</td><td></td></tr>" for s, q in rows)
    url = f"https://reg.example/projects/{project}/issuances?page={number}"
    html = f"<h1>x</h1><table>{HEAD}{body}" if status == 200 else ""
    return page_id, url, number, status, datetime.datetime(2025, 1, day), html


def frame(spark, rows):
    return spark.createDataFrame(rows, ISSUANCE_PAGES_SCHEMA)


def test_the_register_keeps_the_newest_and_the_oldest_sighting(spark):
    pages = frame(spark, [
        saved(1, "p1", [("A", "1,000"), ("B", "5"), ("", "7")]), saved(2, "p1", [("A", "1,000"), ("A", "900.5")], day=2),
        saved(3, "p1", [("B", "x")], day=3), saved(4, "p2", [("A", "5")]), saved(5, "p2", [("A", "6")], status=500, day=9),
        (6, "https://reg.example/elsewhere", 1, 200, datetime.datetime(2025, 1, 1), f"<table>{HEAD}</table>"),
    ])
    found = {(r.project_id, r.serial): r for r in registers.issuance_register(registers.sightings(pages)).collect()}
    assert {k: (r.issued_qty, r.first_qty, r.sightings, r.corrected) for k, r in found.items()} == {
        ("p1", "A"): (Decimal("900.5"), Decimal(1000), 3, True), ("p1", "B"): (None, Decimal(5), 2, True),
        ("p2", "A"): (Decimal(5), Decimal(5), 1, False)}
    assert (found["p1", "A"].supplier, found["p1", "A"].durability) == ("S & Co", "")


def land(df, inbox, part):
    """Write one more file of saved lists into the inbox."""
    folder = os.path.join(inbox, f"tmp-{part}")
    df.coalesce(1).write.parquet(folder)
    target = os.path.join(inbox, "issuance_pages.parquet")
    os.makedirs(target, exist_ok=True)
    name = next(f for f in os.listdir(folder) if f.endswith(".parquet"))
    os.rename(os.path.join(folder, name), os.path.join(target, f"part-{part}.parquet"))


def test_the_streamed_register_equals_the_batch_one_in_any_order_and_after_restarts(spark, scratch):
    rnd = random.Random(5)
    pages = [saved(i, f"p{rnd.randrange(3)}", [(f"s{rnd.randrange(12)}", str(rnd.randrange(3))) for _ in range(4)],
                   day=rnd.randrange(1, 28)) for i in range(40)]
    rnd.shuffle(pages)
    inbox, home = os.path.join(scratch, "inbox"), os.path.join(scratch, "job")
    assert IssuanceRegister(spark, home).table().count() == 0
    for round_, upto in enumerate((16, 32, 40)):
        for i in range(0 if round_ == 0 else (16, 32)[round_ - 1], upto, 8):
            land(frame(spark, pages[i:i + 8]), inbox, i)
        # A generation of two batches, so that whole copies are written and read too.
        job = IssuanceRegister(spark, home, generation=2)
        job.start(stream_table(spark, inbox, "issuance_pages", max_files_per_trigger=1), available_now=True).awaitTermination()
        expected = registers.issuance_register(registers.sightings(frame(spark, pages[:upto])))
        assert sorted(map(tuple, job.table().collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)


def test_a_replayed_batch_leaves_the_register_as_it_was(spark, scratch):
    job = IssuanceRegister(spark, scratch, generation=2)
    batches = [registers.issuance_register(registers.sightings(frame(spark, [saved(i, "p", [(f"s{i % 2}", str(i))])]))) for i in range(5)]
    for number, batch in enumerate(batches):
        job.process_batch(batch, number)
        once = sorted(map(tuple, job.table().collect()))
        job.process_batch(batch, number)
        assert sorted(map(tuple, job.table().collect())) == once
    assert {r.serial: int(r.issued_qty) for r in job.table().collect()} == {"s0": 4, "s1": 3}


def test_the_crosscheck_tells_no_list_from_an_empty_list(spark):
    pages = frame(spark, [
        saved(1, "both", [("A", "10"), ("B", "5")]), saved(2, "both", [("B", "5"), ("C", "junk")], number=2),
        saved(3, "corrected", [("A", "10")]), saved(4, "corrected", [("A", "8")], day=2),
        saved(5, "emptied", [("A", "10")]), saved(6, "emptied", [], day=2), saved(7, "failed", [], status=404),
    ])
    crawled = spark.createDataFrame(
        [("both", Decimal(15)), ("corrected", Decimal(10)), ("crawl", Decimal(1)), ("crawl", None), ("", Decimal(9))],
        "project_id string, issued_qty_value decimal(38,6)")
    found = {r[0]: tuple(r)[1:] for r in registers.issuance_crosscheck(pages, crawled).collect()}
    assert found == {
        "both": (3, 1, 15, 15, 0, False), "corrected": (1, 1, 8, 10, -2, True), "emptied": (0, 0, 0, 0, 0, False),
        "crawl": (0, 2, 0, 1, -1, None)}
