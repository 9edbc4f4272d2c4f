"""Find licence phrases in texts by diagonal voting.

Every rolling pair of words of a text is joined to the places where known licence phrases have the same
pair. A pair at text word ``p`` and phrase word ``q`` votes for the diagonal ``p - q``: where the phrase would
begin. A diagonal with a vote for each of the phrase's pairs is an exact place. Neighbouring diagonals are
merged, so a phrase with a word added or left out still gathers its votes, and a merged span counts if
its votes cover enough of the phrase within a span of about its length, with the pairs that tell the licence
from its relatives.

Everything is DataFrame expressions. Only the phrase table is broadcast; it is fixed and has a few
hundred rows at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Label and phrase. The exact places of these are counted.
BASE_PHRASES = (
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
)
#: Longer openings of public licences, which may be slightly changed in a text.
MORE_PHRASES = (
    ("apache-2.0", "licensed under the apache license version 2 0"),
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license"),
    ("cc-by-nc", "licensed under cc by nc"),
)
#: Pairs of words that tell a licence from others with nearly the same phrase. A span must hold those of its phrase.
TELLING_PAIRS = {
    "cc-by-nc": {"by nc"},
    "mit": {"person obtaining", "this software"},
    "mpl-2.0": {"mozilla public"},
}
#: How far apart diagonals may lie to be merged, and the part of a phrase's pairs that a span must hold.
MAX_SHIFT = 2
MIN_COVER = 0.75


def _phrase_pairs(spark: SparkSession, phrases: tuple[tuple[str, str], ...], n_base: int) -> DataFrame:
    rows = []
    for number, (label, phrase) in enumerate(phrases):
        words = phrase.split(" ")
        if not 2 <= len(words) <= 64:
            raise ValueError(f"a phrase needs 2 to 64 words: {phrase!r}")
        pairs = [f"{one} {other}" for one, other in zip(words, words[1:])]
        telling = sum(1 << q for q, pair in enumerate(pairs) if pair in TELLING_PAIRS.get(label, ()))
        rows += [(number, label, number < n_base, len(pairs), telling, q, pair) for q, pair in enumerate(pairs)]
    pairs = spark.createDataFrame(
        rows, "phrase int, label string, base boolean, n_pairs int, telling long, q int, pair string")
    return pairs.withColumn("pair_hash", F.xxhash64("pair"))


def scan_licenses(
    docs: DataFrame,
    base: tuple[tuple[str, str], ...] = BASE_PHRASES, more: tuple[tuple[str, str], ...] = MORE_PHRASES,
    doc_id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """Licence phrases of each text.

    Returns one row per input row: ``doc_id``, ``n_words``, ``places`` (starts of exact base phrases, as
    (start, label)), ``base_labels``, ``labels`` (also those of merged spans; both sorted and distinct) and
    ``score`` (the largest part of a phrase found, 0 to 1). Starts count words from 0. Null and
    empty texts have no words and no labels. Rows that repeat are scanned once and returned each.
    """
    pairs = _phrase_pairs(docs.sparkSession, (*base, *more), len(base))
    # Lower-casing other letters than A-Z changes no word's extent and no phrase.
    words = docs.select(
        F.col(doc_id).alias("doc_id"), F.xxhash64(F.col(text), F.length(F.col(text))).alias("text_key"),
        F.regexp_extract_all(F.lower(F.coalesce(F.col(text), F.lit(""))), F.lit(f"({WORD})"), F.lit(0)).alias("words"),
    )
    # The entry after the last pair has no second word; it stands for the text itself.
    entry = F.transform("words", lambda w, p: F.struct(
        p.alias("p"), F.concat(w, F.lit(" "), F.get("words", p + 1)).alias("pair")))
    votes = (
        words.select("doc_id", "text_key", F.size("words").alias("n_words"), F.explode_outer(entry).alias("e"))
        .select("doc_id", "text_key", "n_words", "e.p", "e.pair", F.xxhash64("e.pair").alias("pair_hash"))
        .join(F.broadcast(pairs), ["pair_hash", "pair"], "left")
        .filter(F.col("phrase").isNotNull() | F.col("pair").isNull())
    )
    diagonals = votes.groupBy(
        "doc_id", "text_key", "phrase", "label", "base", "n_pairs", "telling", (F.col("p") - F.col("q")).alias("start")
    ).agg(
        F.bit_or(F.expr("shiftleft(1L, q)")).alias("held"), F.min("p").alias("first"), F.max("p").alias("last"),
        F.max("n_words").alias("n_words"), F.count("*").alias("rows"),
    )
    by_phrase = Window.partitionBy("doc_id", "text_key", "phrase").orderBy("start")
    fresh = F.coalesce(F.col("start") - F.lag("start").over(by_phrase) > MAX_SHIFT, F.lit(True))
    spans = (
        diagonals.withColumn("fresh", fresh.cast("int"))
        .withColumn("span", F.sum("fresh").over(by_phrase))
        .groupBy("doc_id", "text_key", "phrase", "label", "base", "n_pairs", "telling", "span")
        .agg(
            F.bit_or("held").alias("held"), F.min("first").alias("first"), F.max("last").alias("last"),
            F.max("n_words").alias("n_words"), F.max("rows").alias("rows"),
            F.collect_list(F.when(
                F.col("base") & (F.bit_count("held") == F.col("n_pairs")), F.struct("start", "label"))).alias("places"),
        )
    )
    tight = F.col("last") - F.col("first") < F.col("n_pairs") * (1 + MAX_SHIFT)
    cover = F.when(tight | (F.size("places") > 0), F.bit_count("held") / F.col("n_pairs"))
    told = F.col("held").bitwiseAND(F.col("telling")) == F.col("telling")
    label = F.when(
        F.when(F.col("base"), F.size("places") > 0).otherwise((F.col("cover") >= MIN_COVER) & told), F.col("label"))
    per_doc = spans.withColumn("cover", cover).groupBy("doc_id", "text_key").agg(
        F.max("n_words").alias("n_words"),
        F.max(F.when(F.col("phrase").isNull(), F.col("rows"))).alias("rows"),
        F.array_sort(F.flatten(F.collect_list("places"))).alias("places"),
        F.array_sort(F.collect_set(label)).alias("labels"),
        F.coalesce(F.max("cover"), F.lit(0.0)).alias("score"),
    )
    return per_doc.select(
        "doc_id", "n_words", "places",
        F.array_sort(F.array_distinct(F.col("places.label"))).alias("base_labels"), "labels", "score",
        F.explode(F.sequence(F.lit(1), F.col("rows").cast("int"))).alias("row"),
    ).drop("row")
