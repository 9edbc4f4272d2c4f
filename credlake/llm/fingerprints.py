"""Fingerprint documents by content-defined chunking.

A gear hash of the last 32 bytes decides where a chunk ends, so an insertion moves the text but only changes the
chunks it touches. Chunking is normalised: a boundary is rare before the usual size and frequent after it, which keeps
sizes close together. A fingerprint is the set of chunk digests with their lengths, and the likeness of two is
the length of shared chunks over that of the shorter document.
"""

from __future__ import annotations

import hashlib
import math
from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credlake.llm.near_duplicates import byte_values
from credlake.workers import travel_by_value

#: Chunk sizes in bytes, small enough that texts of a few sentences have several.
SMALLEST, USUAL, LARGEST = 16, 48, 1024
#: Hashes below these end a chunk: one in twice the usual size before it, one in half of it after.
STRICT, LOOSE = (1 << 32) // (2 * USUAL), (1 << 32) // (USUAL // 2)
PIECE = 1 << 20
WINDOW = 32
#: Ranges of ids are this large in small tables. Larger tables have larger ranges, so that their bounds stay few.
ROWS_PER_RANGE = 2_000
MOST_RANGES = 10_000


def boundary_places(data: bytes, gear: np.ndarray) -> tuple[list[int], list[int]]:
    """Ends that the strict rule allows and those of the loose one."""
    strict, loose = [], []
    for start in range(0, len(data), PIECE):
        lead = min(start, WINDOW - 1)
        hashes = gear[np.frombuffer(data, np.uint8, min(PIECE, len(data) - start) + lead, start - lead)]
        for shift in (1, 2, 4, 8, 16):  # each step doubles the bytes that a hash covers
            longer = hashes.copy()
            longer[shift:] += hashes[:-shift] << np.uint32(shift)
            hashes = longer
        places = np.flatnonzero(hashes[lead:] < LOOSE)
        loose += (places + start + 1).tolist()
        strict += (places[hashes[lead:][places] < STRICT] + start + 1).tolist()
    return strict, loose


def fingerprint(text: str, gear: np.ndarray) -> dict[bytes, int]:
    """The digests of a text's chunks, with their lengths in bytes."""
    data, chunks, start = text.encode("utf-8", "surrogatepass"), {}, 0
    strict, loose = boundary_places(data, gear)
    while start < len(data):
        end = min(start + LARGEST, len(data))
        at = bisect_left(strict, start + SMALLEST)
        if at < len(strict) and strict[at] < start + USUAL:
            end = strict[at]
        else:
            at = bisect_left(loose, start + USUAL)
            if at < len(loose):
                end = min(end, loose[at])
        chunk = data[start:end]
        chunks[hashlib.blake2b(chunk, digest_size=6).digest()] = len(chunk)
        start = end
    return chunks


def written(chunks: dict[bytes, int]) -> str:
    """A fingerprint as text: 12 hex digits of digest and 4 of length for each chunk, sorted."""
    return b"".join(sorted(d + n.to_bytes(2) for d, n in chunks.items())).hex()


def likeness(one: dict[bytes, int], other: dict[bytes, int]) -> float:
    """Shared length over the smaller length, 0 to 1. Two empty fingerprints are alike."""
    least = min(sum(one.values()), sum(other.values()))
    if not least:
        return float(one == other)
    return sum(one[d] for d in one.keys() & other.keys()) / least


def _ranges(ids: DataFrame) -> tuple[list, dict, int]:
    """Bounds that cut ids into at most ``MOST_RANGES`` ranges of about equal size, for the first id of each range the range before, and the
    first range that has an id."""
    n = min(math.ceil(ids.count() / ROWS_PER_RANGE), MOST_RANGES)
    cuts = [i / n for i in range(1, n)]
    bounds = sorted(set(ids.select(F.percentile_approx("doc_id", cuts, 20 * n)).first()[0] or [])) if cuts else []
    place = _placing(bounds, {})
    firsts = ids.filter("doc_id IS NOT NULL").groupBy(place("doc_id")[0].alias("range")).agg(F.min("doc_id").alias("id"))
    ordered = sorted((r["range"], r["id"]) for r in firsts.collect())
    return bounds, {number: ordered[i - 1][0] for i, (_, number) in enumerate(ordered)}, ordered[0][0] if ordered else 0


def _placing(bounds: list, before: dict, first: int = 0):
    """A function that gives an id's range, and for the first id of a range also the one before it. Rows without an id
    go to the range ``first``."""
    edges = np.array(bounds, np.int64)

    @F.arrow_udf("array<int>")
    def place(ids: pa.Array) -> pa.Array:
        values = ids.to_pylist()
        found = np.searchsorted(edges, [v if v is not None else -(1 << 63) for v in values], side="right")
        found[[v is None for v in values]] = first
        return pa.array(
            [[int(r), before[v]] if v in before else [int(r)] for r, v in zip(found, values, strict=True)],
            pa.list_(pa.int32()))

    return place


def compare_with_edits(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint each document and a version of it whose last quarter comes from the next document.

    The next document is that with the next larger integer id; after the last comes the first. Returns one row per
    input row: ``doc_id``, ``n_chars``, ``edited_sha256``, both fingerprints, and ``near_edited`` and ``near_next``: how
    alike the document's fingerprint is to that of its edited version and of the next document. Null texts count as
    empty. Rows that share an id follow each other by text; rows without an id come first.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    place = _placing(*_ranges(rows.select("doc_id")))
    dealt = (
        rows.select("doc_id", "text", F.posexplode(place("doc_id")).alias("guest", "range"))
        .repartition("range").sortWithinPartitions("range", "guest", "doc_id", "text")
    )
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]

    def compared(batches):
        gear = (byte_values() >> np.uint64(32)).astype(np.uint32)
        first = last = None

        def row(one, following):
            number, body, chunks = one[1:]
            kept = len(body) - len(body) // 4
            edited = body[:kept] + following[2][: len(body) - kept]
            changed = fingerprint(edited, gear)
            return (
                number, len(body), hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(), written(chunks),
                written(changed), likeness(chunks, changed), likeness(chunks, following[3]))

        def record_batch(out):
            return pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in out], kind) for i, kind in enumerate(kinds)], names=names)

        for batch in batches:
            out = []
            for number, body, guest, area in zip(*[batch.column(i) for i in range(4)], strict=True):
                guest, area = guest.as_py(), area.as_py()
                if guest and (last is None or last[0] != area):
                    continue  # the first of several rows with the next range's first id has been seen
                body = body.as_py()
                this = (area, number.as_py(), body, fingerprint(body, gear))
                first = first or this
                if last is not None and last[0] == area:
                    out.append(row(last, this))
                last = None if guest else this
            yield record_batch(out)
        if last is not None:  # no row has an id, so all are in one range, and none follows the last
            yield record_batch([row(last, first)])

    return dealt.mapInArrow(compared, (
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"))


travel_by_value(__name__)
