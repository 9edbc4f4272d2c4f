"""Mix sources to target weights by capped water-filling.

Every source has a weight, and all sources together are to supply a given number
of words. Shares follow the weights until a source would be repeated more than
``epochs`` times; it is then clamped there and its excess is shared out again
among the others, until no source is above its clamp.

A source's target over its size says how often its documents are taken: the whole
part is taken of every document, and the fractional part of some of them. Which ones is
decided by a seeded draw whose rounding error is carried from one document to the
next, so the words taken come near the target and a rerun takes the same documents.

Everything is DataFrame expressions. Documents are drawn in buckets of bounded size, so a
source that holds most rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credlake.streaming.state import shared_root

WORD = r"[^\x20\x09-\x0D]+"
BUCKET_ROWS = 256


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def repeating_weights(sources: DataFrame, pattern: tuple[float, ...], source: str = "source") -> DataFrame:
    """Give sources, in code point order with null last, the weights of ``pattern`` in turn.

    ``sources`` has one row per source.
    """
    ordered = F.row_number().over(_by_name(source)) - 1
    weights = F.array(*[F.lit(float(w)) for w in pattern])
    return sources.withColumn("weight", F.get(weights, ordered % len(pattern)))


def _by_name(source: str):
    from pyspark.sql import Window

    return Window.orderBy(F.col(source).asc_nulls_last())


def fill_targets(sources: DataFrame, epochs: float, total: float | None = None) -> DataFrame:
    """Add each source's ``target`` words, by water-filling.

    ``sources`` has columns ``weight`` and ``source_size``. ``total`` defaults to the words
    there are. The water level (words per unit of weight) rises from round to round; a
    source is clamped once its share at that level exceeds ``epochs`` times its size. Only the level
    travels to the driver. If all sources are clamped, each gets its clamp.
    """
    cap = F.col("source_size") * F.lit(float(epochs))
    if total is None:
        total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, clamped = 0.0, -1
    while True:
        free = cap >= F.col("weight") * level
        row = sources.agg(
            F.sum(F.when(~free, cap).otherwise(0.0)).alias("held"),
            F.sum(F.when(free, F.col("weight")).otherwise(0.0)).alias("weight"),
            F.count(F.when(~free, 1)).alias("clamped"),
        ).first()
        if row["clamped"] == clamped or not row["weight"]:
            break
        clamped = row["clamped"]
        level = max(level, (total - row["held"]) / row["weight"])
    share = F.col("weight") * level if row["weight"] else cap
    return sources.withColumn("target", F.least(cap, share))


def draw(items: DataFrame, targets: DataFrame, seed: int, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Add ``repetitions`` to each item so that a source's words come near its target.

    ``items`` has ``source``, ``size``, ``copies`` (equal rows) and any columns that name a document;
    ``targets`` has ``source``, ``source_size``, ``n_items`` and ``target``. Within a bucket, items
    go from large to small. Each adds its fractional share to a balance and is taken once more when the
    balance reaches a seeded random part of its size, which is then paid from the balance.
    """
    named = [c for c in items.columns]
    noise = F.xxhash64(*[F.col(f"i.{c}") for c in named], F.lit(seed))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    placed = (
        items.alias("i").join(targets.alias("t"), F.col("i.source").eqNullSafe(F.col("t.source")))
        .select(
            *[F.col(f"i.{c}") for c in named], "source_size", "target", rate.alias("rate"),
            noise.alias("noise"),
            F.pmod(noise, F.ceil(F.col("n_items") / bucket_rows)).alias("bucket"),
        )
    )
    entry = F.struct(
        (-F.col("size") * F.col("copies")).alias("order"), F.xxhash64("noise").alias("tie"),
        *[F.col(c) for c in named if c != "source"],
    )
    buckets = placed.groupBy("source", "bucket").agg(
        F.sort_array(F.collect_list(entry)).alias("entries"),
        *[F.first(c).alias(c) for c in ("source_size", "target", "rate")],
    )

    def step(state: Column, item: Column) -> Column:
        words = -item["order"]
        balance = state["balance"] + words * F.col("part")
        part = F.pmod(item["tie"], F.lit(1_000_003)) / 1_000_003.0
        more = (F.col("part") > 0) & (balance >= words * part) & (words > 0)
        return F.struct(
            (balance - F.when(more, words).otherwise(0)).cast("double").alias("balance"),
            F.concat(state["taken"], F.array(more.cast("int"))).alias("taken"),
        )

    start = F.struct(F.lit(0.0).alias("balance"), F.array().cast("array<int>").alias("taken"))
    return (
        buckets.withColumn("part", F.col("rate") - F.floor("rate"))
        .withColumn("taken", F.aggregate("entries", start, step)["taken"])
        .select("source", "source_size", "target", "rate",
                F.explode(F.arrays_zip("entries", "taken")).alias("e"))
        .select(
            *[F.col("source") if c == "source" else F.col(f"e.entries.{c}").alias(c) for c in named],
            "source_size", "target",
            (F.floor("rate") + F.col("e.taken")).cast("long").alias("repetitions"),
        )
    )


def plan_mix(
    docs: DataFrame, pattern: tuple[float, ...], epochs: float, seed: int,
    doc_id: str = "doc_id", text: str = "text", source: str = "source",
) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per distinct (``doc_id``, ``source``, ``size``) with ``copies`` (equal rows in the
    input), ``source_size``, ``target`` and ``repetitions`` (0 to ``epochs``). Null
    and empty texts have size 0 and count for nothing; a null source is a source of its own. An
    empty table gives no rows.
    """
    shared_root(docs.sparkSession)
    items = (
        docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"),
                    word_count(F.col(text)).alias("size"))
        .groupBy("doc_id", "source", "size").agg(F.count("*").alias("copies"))
        .checkpoint()
    )
    sources = items.groupBy("source").agg(
        F.sum(F.col("size") * F.col("copies")).alias("source_size"), F.count("*").alias("n_items"))
    targets = fill_targets(repeating_weights(sources, pattern).checkpoint(), epochs)
    return draw(items, targets, seed)


def mix(
    docs: DataFrame, pattern: tuple[float, ...], epochs: float, seed: int,
    doc_id: str = "doc_id", text: str = "text", source: str = "source",
) -> DataFrame:
    """The mixed documents: each row of ``docs`` as often as the mix takes it, columns unchanged."""
    plan = plan_mix(docs, pattern, epochs, seed, doc_id, text, source).filter("repetitions > 0").select(
        F.struct("doc_id", "source", "size").alias("_key"), "repetitions")
    key = F.struct(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"))
    rows = docs.select(key.alias("_key"), F.struct("*").alias("_row"))
    return (
        rows.join(plan, "_key")
        .select("_row", F.explode(F.sequence(F.lit(1), F.col("repetitions").cast("int"))).alias("_n"))
        .select(*[F.col("_row").getField(c).alias(c) for c in docs.columns])
    )
