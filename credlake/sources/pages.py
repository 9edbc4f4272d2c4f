"""Spark jobs over saved page snapshots: tables, anchors, page facts, endpoints.

Each operator projects only (page_id, url, html), reads every page once in a Python
worker, and emits flat rows that later steps handle as ordinary
columns. Pages are never gathered to one task: the work is spread by Spark's scan
partitions, so it scales with the number of files.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import ArrayType, StringType

from credlake.sources.tables import spread
from credlake.sources.html import anchor_text, data_urls, join_url, read_page, useful_links
from credlake.workers import travel_by_value

_TABLE_ROWS_ARROW = pa.schema(
    [
        ("page_id", pa.int64()),
        ("page_url", pa.string()),
        ("table_idx", pa.int32()),
        ("row_idx", pa.int32()),
        ("cells", pa.list_(pa.string())),
        ("tags", pa.list_(pa.string())),
        ("hrefs", pa.list_(pa.string())),
        ("headers", pa.list_(pa.string())),
        ("is_header", pa.bool_()),
    ]
)

ANCHORS_SCHEMA = "page_id bigint, page_url string, pos int, href string, link_url string, text string"
_ANCHORS_ARROW = pa.schema(
    [
        ("page_id", pa.int64()),
        ("page_url", pa.string()),
        ("pos", pa.int32()),
        ("href", pa.string()),
        ("link_url", pa.string()),
        ("text", pa.string()),
    ]
)

PROFILE_SCHEMA = "page_id bigint, tables_found int, links_found int, has_app_root boolean"
_PROFILE_ARROW = pa.schema(
    [("page_id", pa.int64()), ("tables_found", pa.int32()), ("links_found", pa.int32()), ("has_app_root", pa.bool_())]
)

EXPOSED_SCHEMA = "page_id bigint, first_table_rows int, data_urls int"
_EXPOSED_ARROW = pa.schema([("page_id", pa.int64()), ("first_table_rows", pa.int32()), ("data_urls", pa.int32())])

OUTLINE_SCHEMA = (
    "page_id bigint, title string, headings array<string>, links_total int, link_sample array<string>, "
    "tables_found int, rows_per_table array<int>, table_samples array<struct<table_idx: int, rows: array<array<string>>>>"
)
_OUTLINE_ARROW = pa.schema(
    [
        ("page_id", pa.int64()),
        ("title", pa.string()),
        ("headings", pa.list_(pa.string())),
        ("links_total", pa.int32()),
        ("link_sample", pa.list_(pa.string())),
        ("tables_found", pa.int32()),
        ("rows_per_table", pa.list_(pa.int32())),
        ("table_samples", pa.list_(pa.struct([("table_idx", pa.int32()), ("rows", pa.list_(pa.list_(pa.string())))]))),
    ]
)

LINKS_SCHEMA = "page_id bigint, link_url string, first_pos int"
_LINKS_ARROW = pa.schema([("page_id", pa.int64()), ("link_url", pa.string()), ("first_pos", pa.int32())])

ENDPOINTS_SCHEMA = "page_id bigint, endpoint_url string"
_ENDPOINTS_ARROW = pa.schema([("page_id", pa.int64()), ("endpoint_url", pa.string())])

# Pages read before their rows go back to Spark. The rows of a page can take many times the room of its text.
PAGES_AT_ONCE = 16

FAULTS_SCHEMA = "page_id bigint, page_url string, fault string"
_FAULTS_ARROW = pa.schema([("page_id", pa.int64()), ("page_url", pa.string()), ("fault", pa.string())])


@pandas_udf(StringType())
def decode_page_bytes(content: pd.Series) -> pd.Series:
    """Saved page bytes as UTF-8 text, dropping bytes that are not valid UTF-8 (Arrow-batched)."""
    return content.map(lambda b: None if b is None else bytes(b).decode("utf-8", errors="ignore"))


@pandas_udf(StringType())
def decode_page_bytes_strictly(content: pd.Series) -> pd.Series:
    """Saved page bytes as UTF-8 text; a byte that is not valid UTF-8 fails the task (Arrow-batched)."""
    return content.map(lambda b: None if b is None else bytes(b).decode("utf-8"))


def read_snapshot_files(
    spark: SparkSession, pattern: str, page_name: str, url: str | None = None, strict: bool = False
) -> DataFrame:
    """Saved HTML files matching ``pattern`` as page snapshot rows.

    One row per file, in the page snapshot table's columns: ``page_id`` is a
    64-bit hash of the file path, ``url`` is the page's web address when given
    (relative links resolve against it), else the file path, ``http_status`` is
    200 and ``captured_at`` the file's modification time. Files are read and
    decoded in parallel, one task per split of the file listing. Bytes that are
    not valid UTF-8 are dropped; with ``strict`` they fail the job instead, for
    pages whose text must be exact.
    """
    decode = decode_page_bytes_strictly if strict else decode_page_bytes
    files = spark.read.format("binaryFile").load(pattern)
    return files.select(
        F.xxhash64("path").alias("page_id"),
        F.lit(page_name).alias("page_name"),
        (F.lit(url) if url is not None else F.col("path")).alias("url"),
        F.lit(None).cast("string").alias("capture_id"),
        F.lit(None).cast("int").alias("page_number"),
        F.lit(200).alias("http_status"),
        F.col("modificationTime").cast("timestamp").alias("captured_at"),
        decode("content").alias("html"),
    )


def with_html(pages: DataFrame) -> DataFrame:
    """Only fetches that returned some page text."""
    return pages.where(F.col("html").isNotNull() & (F.trim(F.col("html")) != ""))


def _page_mapper(
    arrow_schema: pa.Schema, emit: Callable[[int, str | None, str], Iterable[tuple]], keep: Sequence[str]
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    names = arrow_schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, PAGES_AT_ONCE):
                batch = whole.slice(start, PAGES_AT_ONCE)
                cols = batch.select(["page_id", "url", "html"]).to_pydict()
                out, pages = {n: [] for n in names}, []
                for at, (page_id, url, html) in enumerate(zip(*cols.values())):
                    for row in emit(page_id, url, html or ""):
                        pages.append(at)
                        for n, v in zip(names, row):
                            out[n].append(v)
                made = pa.RecordBatch.from_pydict(out, schema=arrow_schema)
                carried = batch.select(list(keep)).take(pa.array(pages, pa.int64()))
                yield pa.RecordBatch.from_arrays([*made.columns, *carried.columns], names=[*names, *keep])

    return run


def _emit_table_rows(page_id, url, html):
    reader = read_page(html)
    for t_idx, rows in enumerate(reader.tables):
        headers = [c.text for row in rows for c in row if c.tag == "th"]
        for r_idx, row in enumerate(rows):
            yield (
                page_id,
                url,
                t_idx,
                r_idx,
                [c.text for c in row],
                [c.tag for c in row],
                [None if c.href is None else join_url(url, c.href.strip()) for c in row],
                headers,
                not any(c.tag == "td" for c in row),
            )


def _emit_anchors(page_id, url, html):
    reader = read_page(html)
    for pos, anchor in enumerate(reader.anchors):
        href = anchor[0]
        link = None if href is None else join_url(url, href.strip())
        yield (page_id, url, pos, href, link, anchor_text(anchor))


def _emit_profile(page_id, url, html):
    reader = read_page(html)
    yield page_id, len(reader.tables), len(useful_links(reader, url)), reader.has_app_root


def _emit_exposed(page_id, url, html):
    reader = read_page(html)
    yield page_id, len(reader.tables[0]) if reader.tables else None, len(data_urls(reader, html, url))


def _emit_links(page_id, url, html):
    for link, position in useful_links(read_page(html), url).items():
        yield page_id, link, position


def _emit_endpoints(page_id, url, html):
    for found in sorted(data_urls(read_page(html), html, url)):
        yield page_id, found


def _emit_faults(page_id, url, html):
    reader = read_page(html)
    if reader.fault is not None:
        yield (page_id, url, reader.fault)


def _texts(pages: DataFrame, keep: Sequence[str]) -> DataFrame:
    columns = dict.fromkeys(["url", "html", *keep])
    return spread(pages.select(F.col("page_id").cast("bigint").alias("page_id"), *columns))


def _map(
    pages: DataFrame, schema: str, arrow_schema: pa.Schema, emit, keep: Sequence[str] = (), blank: bool = False
) -> DataFrame:
    """What ``emit`` gives for each page, with the page's ``keep`` columns. Pages without text are left out unless ``blank``."""
    read = _texts(pages if blank else with_html(pages), keep)
    carried = "".join(f", {name} {pages.schema[name].dataType.simpleString()}" for name in keep)
    return read.mapInArrow(_page_mapper(arrow_schema, emit, keep), schema + carried)


def table_rows(pages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per <tr> of every table: cell texts, cell tags, first link per cell, headers.

    A plain function gets a hundred pages at a time, where an Arrow batch holds up to 10,000. So a Python worker needs no more
    memory when a task has more pages. The function counts as not deterministic, so that filters never read a page twice.
    """
    def read(page_id, url, html):
        return list(_emit_table_rows(page_id, url, html))

    rows = F.udf(read, ArrayType(from_arrow_schema(_TABLE_ROWS_ARROW)), useArrow=False).asNondeterministic()
    return _texts(with_html(pages), keep).select(rows("page_id", "url", "html").alias("_rows"), *keep).select(F.inline("_rows"), *keep)


def anchors(pages: DataFrame) -> DataFrame:
    """One row per <a> in document order, with its raw href, resolved URL and text."""
    return _map(pages, ANCHORS_SCHEMA, _ANCHORS_ARROW, _emit_anchors)


def links(pages: DataFrame) -> DataFrame:
    """One row per distinct target of a page's navigational links."""
    return _map(pages, LINKS_SCHEMA, _LINKS_ARROW, _emit_links)


def endpoints(pages: DataFrame) -> DataFrame:
    """One row per distinct URL of a page that may serve data."""
    return _map(pages, ENDPOINTS_SCHEMA, _ENDPOINTS_ARROW, _emit_endpoints)


def page_profiles(pages: DataFrame, keep: Sequence[str]) -> DataFrame:
    """One row per page, also for those without text: tables, useful links, and whether it has an app root."""
    return _map(pages, PROFILE_SCHEMA, _PROFILE_ARROW, _emit_profile, keep, blank=True)


def exposed_data(pages: DataFrame, keep: Sequence[str]) -> DataFrame:
    """One row per page, also for those without text: rows of its first table, and URLs that may serve data."""
    return _map(pages, EXPOSED_SCHEMA, _EXPOSED_ARROW, _emit_exposed, keep, blank=True)


def outlines(pages: DataFrame, keep: Sequence[str], link_sample: int, row_sample: int) -> DataFrame:
    """One row per page: title, headings, its first links and the first rows of its tables."""

    def emit(page_id, url, html):
        reader = read_page(html)
        hrefs = [href for href, _ in reader.anchors if href is not None]
        yield (
            page_id, reader.title, [f"{tag}: {text}" for tag, text in reader.headings if text],
            len(hrefs), [join_url(url, href.strip()) for href in hrefs[:link_sample]],
            len(reader.tables), [len(rows) for rows in reader.tables],
            [{"table_idx": i, "rows": [[cell.text for cell in row] for row in rows[:row_sample]]}
             for i, rows in enumerate(reader.tables) if rows],
        )

    return _map(pages, OUTLINE_SCHEMA, _OUTLINE_ARROW, emit, keep)


def page_faults(pages: DataFrame) -> DataFrame:
    """One row per page that could not be read to its end, with the reason. Other results lack the rest of it."""
    return _map(pages, FAULTS_SCHEMA, _FAULTS_ARROW, _emit_faults)


travel_by_value(__name__)
