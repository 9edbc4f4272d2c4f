"""Group near-duplicate documents by MinHash with tensored banding.

Documents are sets of five-word shingles. Two that share three quarters of their union are linked.
Candidates come from hash tables whose keys combine several minimum hashes. With tensoring, each key pairs one
value of a first collection with one of a second: 9 and 6 values give 54 tables from 24 minimum hashes,
where independent keys would need 162. Two documents at the threshold share a key with a
probability above 0.999.

Equal sets are one class from the start, so copies meet once. Within a table, the documents of a key
are first compared with its smallest and its largest one, which unites most groups. Documents that share a key but are
still in different groups are then compared with each other, in blocks. Every comparison is of full shingle sets.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credlake.llm.components import components
from credlake.streaming.state import shared_root
from credlake.workers import travel_by_value

SHINGLE_WORDS = 5
SHARED_PERCENT = 75
#: Values in the first collection (of two minimum hashes each) and in the second (of one each).
FIRST, SECOND = 9, 6
#: Shingles of a key's documents that one task compares with as many others.
BLOCK_SHINGLES = 1 << 18
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
ODD = 0x9E3779B97F4A7C15
PIECE = 1 << 20


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def byte_values() -> np.ndarray:
    return mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(ODD))


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n + 1, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


class WordHasher:
    """Hashes the words of texts, all words of a piece at once."""

    def __init__(self) -> None:
        self.values = byte_values()
        self.up = self.down = np.zeros(0, np.uint64)

    def words(self, text: str) -> np.ndarray:
        """A 64-bit hash of each word, with A to Z in lower case. Words are cut at ASCII white space."""
        data = text.encode("utf-8", "surrogatepass").lower()  # of bytes, this changes A to Z only
        found, start = [], 0
        while start < len(data):
            end = min(start + PIECE, len(data))
            while end < len(data) and not SPACE[data[end]]:
                end += 1
            found.append(self._piece(np.frombuffer(data, np.uint8, end - start, start)))
            start = end
        return np.concatenate(found) if found else np.zeros(0, np.uint64)

    def _piece(self, codes: np.ndarray) -> np.ndarray:
        if len(codes) >= len(self.up):
            size = max(2 * len(codes), 4096)
            self.up, self.down = _powers(ODD, size), _powers(pow(ODD, -1, 1 << 64), size)
        inside = np.concatenate(([False], ~SPACE[codes], [False]))
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(self.values[codes] * self.up[: len(codes)])))
        return mixed((sums[ends] - sums[starts]) * self.down[starts])

    def shingles(self, text: str, size: int = SHINGLE_WORDS) -> np.ndarray:
        """The distinct hashed shingles of a text, sorted. A shorter text is one shingle."""
        words = self.words(text)
        if not len(words):
            return words
        size = min(size, len(words))
        joined = np.zeros(len(words) - size + 1, np.uint64)
        for i in range(size):
            joined = joined * np.uint64(ODD) + words[i : len(words) - size + 1 + i]
        return np.unique(mixed(joined + np.uint64(size)))


def collections(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two collections of table values of a shingle set."""
    n = 2 * FIRST + SECOND
    factors = mixed(np.arange(1, n + 1, dtype=np.uint64)) | np.uint64(1)
    least = np.array([((shingles ^ (f >> np.uint64(7))) * f).min() for f in factors], np.uint64)
    pairs = least[: 2 * FIRST].reshape(FIRST, 2)
    return mixed(pairs[:, 0] * np.uint64(ODD) + pairs[:, 1]).view(np.int64), least[2 * FIRST :].view(np.int64)


def sketch(docs: DataFrame) -> DataFrame:
    """Per row of (``doc_id``, ``text``): ``text_key``, ``n_shingles``, ``set_key`` and both collections.

    ``set_key`` is equal for equal shingle sets, and null for a text without words.
    """
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    names = ["doc_id", "text_key", "n_shingles", "set_key", "first", "second"]

    def sketched(batches):
        hasher = WordHasher()
        for batch in batches:
            counts, keys, first, second = [], [], [], []
            for item in batch.column("text"):
                shingles = hasher.shingles(item.as_py() or "")
                counts.append(len(shingles))
                if len(shingles):
                    keys.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                    a, b = collections(shingles)
                    first.append(a)
                    second.append(b)
                else:
                    for column in (keys, first, second):
                        column.append(None)
            longs = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(counts, pa.int64()),
                 pa.array(keys, pa.binary()), pa.array(first, longs), pa.array(second, longs)], names=names)

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(sketched, (
        f"doc_id {kind}, text_key long, n_shingles long, set_key binary, first array<long>, second array<long>"))


def shared_keys(classes: DataFrame) -> DataFrame:
    """The table keys that several classes share: a row per ``key`` and ``rep``, with the ``low``est and ``high``est rep."""
    tables = F.sequence(F.lit(0), F.lit(FIRST * SECOND - 1))
    key = F.transform(tables, lambda t: F.xxhash64(
        t, F.get("first", F.floor(t / SECOND).cast("int")), F.get("second", t % SECOND)))
    keyed = classes.select("rep", F.explode(key).alias("key"))
    # A join, unlike a window, lets Spark split a key that very many classes share over several tasks.
    ends = keyed.groupBy("key").agg(F.min("rep").alias("low"), F.max("rep").alias("high")).filter("low < high")
    return keyed.join(ends, "key").select("key", "rep", "low", "high")


def candidate_pairs(shared: DataFrame) -> DataFrame:
    """Distinct pairs (``a`` < ``b``) of classes that share a table key, one of them its smallest or largest."""
    return (
        shared.select("rep", F.explode(F.array("low", "high")).alias("other")).filter("rep != other")
        .select(F.least("rep", "other").alias("a"), F.greatest("rep", "other").alias("b")).distinct()
    )


def confirm(pairs: DataFrame, docs: DataFrame, shared_percent: int) -> DataFrame:
    """The pairs whose full shingle sets share enough of their union.

    Texts travel, not shingle sets: a set takes about twice the room of its text.
    """
    joined = (
        pairs.join(docs.select(F.col("doc_id").alias("a"), F.col("text").alias("ta")), "a")
        .join(docs.select(F.col("doc_id").alias("b"), F.col("text").alias("tb")), "b")
    )

    def linked(batches):
        hasher = WordHasher()
        for batch in batches:
            kept = []
            for left, right in zip(batch.column("ta"), batch.column("tb")):
                one, other = hasher.shingles(left.as_py() or ""), hasher.shingles(right.as_py() or "")
                both = len(np.intersect1d(one, other, assume_unique=True))
                kept.append(both > 0 and both * 100 >= (len(one) + len(other) - both) * shared_percent)
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    kind = pairs.schema["a"].dataType.simpleString()
    return joined.select("a", "b", "ta", "tb").mapInArrow(linked, f"a {kind}, b {kind}")


def links_between_groups(frame: pd.DataFrame, shared_percent: int) -> pd.DataFrame:
    """Links that unite the groups of a block's documents, or of two blocks'. One link is enough for two groups."""
    hasher = WordHasher()
    frame = frame.assign(shingles=[hasher.shingles(text or "") for text in frame.text])
    frame = frame.assign(size=frame.shingles.str.len()).query("size > 0").sort_values("size", kind="stable")
    if frame.empty:
        return pd.DataFrame(columns=["a", "b"])
    rep, group, side, size = (frame[c].to_numpy().copy() for c in ("rep", "root", "side", "size"))
    within = frame.block_a.iloc[0] == frame.block_b.iloc[0]
    numbers = np.unique(np.concatenate(list(frame.shingles)), return_inverse=True)[1]
    starts = np.concatenate(([0], np.cumsum(size)))
    # A set cannot share enough of its union with one that is much larger.
    ends = np.searchsorted(size, size * 100 // shared_percent, side="right")
    held, found = np.zeros(len(numbers), np.int32), []
    for i, end in enumerate(ends):
        others = slice(i + 1, end)
        apart = (group[others] != group[i]) & (within | (side[others] != side[i]))
        if apart.any():
            own = numbers[starts[i] : starts[i + 1]]
            held[own] = 1
            both = np.add.reduceat(held[numbers[starts[i + 1] : starts[end]]], starts[others] - starts[i + 1])
            held[own] = 0
            linked = apart & (both * 100 >= (size[others] + size[i] - both) * shared_percent)
            for other in np.flatnonzero(linked) + i + 1:
                if group[other] != group[i]:
                    found.append((rep[i], rep[other]))
                    group[group == group[other]] = group[i]
    return pd.DataFrame(found, columns=["a", "b"])


def remaining_links(shared: DataFrame, groups: DataFrame, sketches: DataFrame, docs: DataFrame, shared_percent: int) -> DataFrame:
    """Links (``a``, ``b``) between documents that share a table key and are not in one group yet.

    Keys are compared in blocks of bounded size, so one that many documents share is spread over many tasks. Of several keys
    with the same documents, one is compared.
    """
    sizes = sketches.groupBy(F.col("doc_id").alias("rep")).agg(F.max("n_shingles").alias("size"))
    placed = shared.join(groups, F.col("rep") == F.col("node"), "left").select(
        "key", "rep", F.coalesce("component", "rep").alias("root"))
    # Two documents of a key have been compared already.
    unsettled = placed.join(sizes, "rep").groupBy("key").agg(
        F.count("*").alias("n"), F.min("root").alias("from"), F.max("root").alias("to"),
        F.bit_xor(F.xxhash64("rep")).alias("members"), F.sum("size").alias("size"),
    ).filter("n > 2 AND from < to").groupBy("n", "from", "to", "members", "size").agg(F.min("key").alias("key"))
    members = placed.join(
        unsettled.select("key", F.ceil(F.col("size") / BLOCK_SHINGLES).cast("int").alias("n_blocks")), "key").checkpoint()
    dealt = (
        members.join(docs.select(F.col("doc_id").alias("rep"), "text"), "rep")
        .withColumn("own", F.pmod(F.xxhash64("rep"), "n_blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
        .select(
            "key", "rep", "root", "text", F.least("own", "other").alias("block_a"),
            F.greatest("own", "other").alias("block_b"), (F.col("own") > F.col("other")).cast("int").alias("side"))
    )
    kind = shared.schema["rep"].dataType.simpleString()
    # The rows are few and the work on them is not, so they are spread over all partitions.
    spread = int(shared.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return dealt.repartition(spread, "key", "block_a", "block_b").groupBy("key", "block_a", "block_b").applyInPandas(
        lambda frame: links_between_groups(frame, shared_percent), f"a {kind}, b {kind}")


def group_near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shared_percent: int = SHARED_PERCENT,
) -> DataFrame:
    """One row per document: ``doc_id``, ``text_key``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id that links reach from the document, itself included, and
    ``kept`` marks the document that bears it. A null or empty text has no shingles and no links.
    Repeated rows are copies of each other. A row without an id can be a copy of another, but
    links to nothing else.
    """
    shared_root(docs.sparkSession)
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    sketches = sketch(texts).checkpoint()
    classes = sketches.filter("set_key IS NOT NULL").groupBy("set_key").agg(
        F.min("doc_id").alias("rep"), F.first("first").alias("first"), F.first("second").alias("second"))
    shared = shared_keys(classes.filter("rep IS NOT NULL")).checkpoint()
    groups = components(confirm(candidate_pairs(shared).checkpoint(), texts, shared_percent), "a", "b")
    more = remaining_links(shared, groups, sketches, texts, shared_percent)
    linked = components(groups.union(more), "node", "component")
    roots = classes.select("set_key", "rep").join(linked, F.col("rep") == F.col("node"), "left").select(
        "set_key", F.coalesce("component", "rep").alias("root"))
    found = F.coalesce("root", "doc_id")
    return sketches.join(roots, "set_key", "left").select(
        "doc_id", "text_key", "n_shingles", found.alias("component_id"), F.col("doc_id").eqNullSafe(found).alias("kept"))


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, columns unchanged."""
    kept = group_near_duplicates(docs, doc_id, text).filter("kept").select(
        F.to_json(F.struct("doc_id", "text_key")).alias("_key")).distinct()
    # As JSON, the key is one value that is never null, also for a row without an id.
    key = F.to_json(F.struct(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_key")))
    # Repeated rows go first: the join then finds the rows in place and texts are shuffled once.
    rows = docs.select(key.alias("_key"), F.struct("*").alias("_row")).dropDuplicates(["_key"])
    return rows.join(kept, "_key", "left_semi").select(*[F.col("_row").getField(c).alias(c) for c in docs.columns])


travel_by_value(__name__)
