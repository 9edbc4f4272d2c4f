"""Write pages as WARC archives and make them readable record by record.

Spark writes an archive as one gzip stream, which can only be read from its start. The normaliser inflates that
stream once, writes each record again as a gzip member of its own, and lists the members' offsets in a
file beside the archive. Any record can then be read alone.

Pages with equal payloads are stored once: the one with the largest id is a response, the others revisit it.
Archives lie under the session's checkpoint folder, or another that every machine can reach by its URI.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from credlake.workers import travel_by_value

BREAK = "\r\n"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
RECORD_NAME = "urn:page:"
GZIP = 31  # zlib's window setting for gzip members
PIECE = 4 << 20
INDEX = "file string, offset long, length long"


def deal(rows: DataFrame, *keys: str | Column) -> DataFrame:
    """Spread rows by ``keys`` over all shuffle partitions. They are small and the work on them is not, so Spark must
    not merge partitions by size."""
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def _base32(hex_digests):
    @F.arrow_udf("string")
    def encoded(values: pa.Array) -> pa.Array:
        return pa.array([base64.b32encode(bytes.fromhex(v.as_py())).decode() for v in values], pa.string())

    return encoded(hex_digests)


def page_records(pages: DataFrame, min_bytes: int, date: str) -> DataFrame:
    """The WARC record of each page, without the blank lines that end it."""
    rows = pages.select(
        "page_id", "url", F.coalesce("html", F.lit("")).alias("html")
    ).withColumn("sha1", F.sha1(F.col("html").cast("binary"))).withColumn("size", F.octet_length("html"))
    first = rows.filter(F.col("size") >= min_bytes).groupBy("sha1").agg(
        F.max("page_id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1").drop("n")
    rows = rows.join(first, "sha1", "left")
    again = F.coalesce(F.col("refers_to") != F.col("page_id"), F.col("refers_to").isNotNull())
    body = F.concat(F.lit(HTTP_HEAD), F.when(again, "").otherwise(F.col("html")))

    def name(column: str):
        return F.concat(F.lit(f"<{RECORD_NAME}"), F.coalesce(F.col(column).cast("string"), F.lit("")), F.lit(">"))

    def line(key: str, value):
        return F.concat(F.lit(f"{key}: "), value, F.lit(BREAK))

    kind = F.when(again, F.lit("revisit")).otherwise(F.lit("response"))
    # A break or blank in an address would end its header line.
    address = F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20")
    return rows.select(F.concat(
        F.lit(f"WARC/1.1{BREAK}"), line("WARC-Type", kind), line("WARC-Record-ID", name("page_id")),
        line("WARC-Date", F.lit(date)), F.coalesce(line("WARC-Target-URI", address), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), _base32(F.col("sha1")))),
        F.when(again, F.concat(
            line("WARC-Refers-To", name("refers_to")), line("WARC-Refers-To-Length", F.col("size").cast("string")),
            line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        )).otherwise(F.lit("")),
        line("Content-Type", F.lit("application/http;msgtype=response")),
        line("Content-Length", F.octet_length(body).cast("string")), F.lit(BREAK), body,
    ).alias("value"))


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write the records of ``pages`` (``page_id``, ``url``, ``html``) as archives of one gzip stream each."""
    page_records(pages, min_bytes, date).write.option("lineSep", BREAK * 2).option("compression", "gzip").text(folder)


def _head(record: bytes) -> tuple[dict[str, str], int]:
    end = record.index(b"\r\n\r\n")
    lines = record[:end].decode().split(BREAK)[1:]
    return dict(line.split(": ", 1) for line in lines), end + 4


def inflated(stream):
    """The content of a gzip stream in pieces of at most ``PIECE`` bytes, however well it is packed."""
    inflate = zlib.decompressobj(GZIP)
    while packed := stream.read(1 << 20):
        while packed:
            yield inflate.decompress(packed, PIECE)
            packed = inflate.unconsumed_tail
            if inflate.eof:
                packed, inflate = inflate.unused_data, zlib.decompressobj(GZIP)


def records(stream):
    """The records of an archive's gzip stream, read piece by piece."""
    held, wanted = bytearray(), None
    for piece in inflated(stream):
        held += piece
        while True:
            if wanted is None:
                if held.find(b"\r\n\r\n") < 0:
                    break
                head, start = _head(bytes(held[: held.find(b"\r\n\r\n") + 4]))
                wanted = start + int(head["Content-Length"]) + 4
            if len(held) < wanted:
                break
            yield bytes(held[:wanted])
            del held[:wanted]
            wanted = None
    if held:
        raise ValueError("an archive ends within a record")


def normalise(spark: SparkSession, folder: str, into: str) -> DataFrame:
    """Rewrite the archives in ``folder`` with one gzip member per record; returns their offset index.

    Each archive gets an index file beside it. Both appear under their names only when complete, so a repeated task
    leaves no half-written file. An archive must end with a whole record.
    """
    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("path")
    store, root = fs.FileSystem.from_uri(into)
    store.create_dir(root)

    def rewrite(frames):
        for frame in frames:
            for path in frame.path:
                source, place = fs.FileSystem.from_uri(path)
                target, home = fs.FileSystem.from_uri(into)
                name = place.rsplit("/", 1)[1].split(".")[0] + ".warc.gz"
                draft, offset, index = f"{home}/.{uuid.uuid4().hex}", 0, []
                with source.open_input_stream(place, compression=None) as stream, \
                        target.open_output_stream(draft, compression=None) as out:
                    for record in records(stream):
                        member = zlib.compressobj(wbits=GZIP)
                        data = member.compress(record) + member.flush()
                        out.write(data)
                        index.append((name, offset, len(data)))
                        offset += len(data)
                with target.open_output_stream(f"{draft}.idx") as out:
                    out.write("".join(f"{n},{o},{s}\n" for n, o, s in index).encode())
                target.move(draft, f"{home}/{name}")
                target.move(f"{draft}.idx", f"{home}/{name}.idx")
                yield pd.DataFrame({"file": [name], "n_records": [len(index)]})

    done = deal(archives, "path").mapInPandas(rewrite, "file string, n_records long")
    done.agg(F.sum("n_records")).collect()
    return spark.read.schema(INDEX).option("pathGlobFilter", "*.idx").csv(into)


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the indexed records one by one: ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``
    and ``refers_to``. A response's size and digest are those of the payload read; a revisit has them in its head."""
    def number(name: str | None) -> int | None:
        digits = (name or "")[len(RECORD_NAME) + 1 : -1]
        return int(digits) if digits else None

    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]

    def read(batches):
        store, home = fs.FileSystem.from_uri(folder)
        name, file = None, None
        for batch in batches:
            out = []
            for entry in batch.to_pylist():
                if entry["file"] != name:
                    name, file = entry["file"], store.open_input_file(f"{home}/{entry['file']}")
                file.seek(entry["offset"])
                record = zlib.decompress(file.read(entry["length"]), GZIP)
                head, start = _head(record)
                if head["WARC-Type"] == "response":
                    payload = record[start + len(HTTP_HEAD) : start + int(head["Content-Length"])]
                    size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
                else:
                    size, digest = int(head["WARC-Refers-To-Length"]), head["WARC-Payload-Digest"][5:]
                out.append((number(head["WARC-Record-ID"]), size, digest, head["WARC-Type"], number(head.get("WARC-Refers-To"))))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in out], kind) for i, kind in enumerate(kinds)], names=columns)

    dealt = deal(index, "file", F.floor(F.col("offset") / (1 << 22))).sortWithinPartitions("file", "offset")
    return dealt.mapInArrow(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archive_pages(pages: DataFrame, folder: str, min_bytes: int = 0) -> DataFrame:
    """Write ``pages`` as archives under ``folder``, normalise them, and read every record back.

    A null ``html`` is an empty payload. Among rows with equal payloads of at least ``min_bytes``, those with the largest
    ``page_id`` are responses; smaller payloads are always stored. An empty table gives no records. Other columns are
    not stored.
    """
    write_archives(pages, f"{folder}/streams", min_bytes)
    index = normalise(pages.sparkSession, f"{folder}/streams", f"{folder}/members")
    return read_records(index, f"{folder}/members")


travel_by_value(__name__)
