"""Joins: null-safe lookups, null-safe anti-joins, and the title-mention join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str, columns: Sequence[str], prefix: str = "_r_"
) -> DataFrame:
    """Left join adding ``columns`` of ``right``; NULL keys match each other, duplicates fan out.

    The strategy (broadcast or sort-merge) is left to the optimizer and AQE, since
    the dimension side grows with the data.
    """
    r = right.select(F.col(right_key).alias(f"{prefix}key"), *[F.col(c).alias(prefix + c) for c in columns])
    return left.join(r, left[left_key].eqNullSafe(r[f"{prefix}key"]), "left").drop(f"{prefix}key")


# Parts that rows without a key are dealt out to in a counted lookup.
SHARES = 64


def counted_lookup(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str, columns: Sequence[str], deal_by: Sequence[str],
    prefix: str = "_r_",
) -> DataFrame:
    """The same lookup with equal results of a left row in one row, and their number in ``copies``.

    Many rows of both sides may lack a key, by NULL or an empty text. Each of them matches all of the other side, but
    only with as many results as ``columns`` have different values. Such rows are dealt out by
    the values of ``deal_by``, so no task gets them all.
    The right side is hashed, since a key that many left rows share would make sorting them costly.
    """
    def share(key: Column, missing: Column, present: Column) -> Column:
        return F.when(F.coalesce(key.cast("string"), F.lit("")) == "", missing).otherwise(present)

    r = right.groupBy(F.col(right_key).alias(f"{prefix}key"), *[F.col(c).alias(prefix + c) for c in columns]).agg(
        F.count(F.lit(1)).alias("copies"))
    every = F.sequence(F.lit(0), F.lit(SHARES - 1))
    r = r.withColumn(f"{prefix}share", F.explode(share(F.col(f"{prefix}key"), every, F.array(F.lit(0)))))
    dealt = left.withColumn("_share", share(
        F.col(left_key), F.pmod(F.xxhash64(*deal_by), F.lit(SHARES)).cast("int"), F.lit(0)))
    same = dealt[left_key].eqNullSafe(r[f"{prefix}key"]) & (dealt["_share"] == r[f"{prefix}share"])
    return dealt.join(r.hint("shuffle_hash"), same, "left").withColumn("copies", F.coalesce("copies", F.lit(1))).drop(
        f"{prefix}key", f"{prefix}share", "_share")


def copies(df: DataFrame) -> Column:
    """How many equal rows each row stands for: its ``copies``, or one in a table without that column."""
    return F.col("copies") if "copies" in df.columns else F.lit(1)


def repeated(counted: DataFrame) -> DataFrame:
    """Each row as often as its ``copies`` say, without that column."""
    return counted.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).drop("_copy", "copies")


def null_safe_anti(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``left`` with no ``right`` row equal on all keys; NULL equals NULL."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys]).distinct()
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, "left_anti")


# Length of the pieces by which texts and patterns find each other.
PIECE = 4


def _pieces(text: Column, size: Column | int) -> Column:
    """The distinct substrings of one length; none if the text is shorter."""
    last = F.length(text) - size + 1
    starts = F.when(last >= 1, F.sequence(F.lit(1), F.greatest(last, F.lit(1)))).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.transform(starts, lambda i: F.substring(text, i, size)))


def substring_matches(
    texts: DataFrame, patterns: DataFrame, group: str, text_col: str, pattern_col: str, piece: int = PIECE
) -> DataFrame:
    """Pairs (text row, pattern row) of one group where the text contains the pattern.

    A text that contains a pattern contains all its pieces of ``piece`` characters. So each pattern is looked up by
    the one of its pieces that the fewest texts hold, and ``contains`` confirms what is found there. Common openings
    of patterns thus draw no candidates. Patterns shorter than a piece are looked up whole; texts are cut into such
    short pieces only in groups that have such patterns. Texts and patterns must already be
    lower-cased and patterns non-empty. Repeated pattern rows count once. Output keeps every column of both inputs (prefixed ``t_`` and ``p_``).
    """
    t = texts.select(*[F.col(c).alias(f"t_{c}") for c in texts.columns])
    p = patterns.select(*[F.col(c).alias(f"p_{c}") for c in patterns.columns])
    text, pattern = F.col(f"t_{text_col}"), F.col(f"p_{pattern_col}")
    size = F.least(F.length(pattern), F.lit(piece))
    sizes = p.groupBy(F.col(f"p_{group}").alias("_group")).agg(F.collect_set(size).alias("_sizes"))
    cut = t.join(sizes, F.col(f"t_{group}") == F.col("_group")).drop("_group").withColumn(
        "_piece", F.explode(F.flatten(F.transform("_sizes", lambda n: _pieces(text, n))))).drop("_sizes")
    common = cut.groupBy(F.col(f"t_{group}").alias("_group"), F.col("_piece").alias("_held")).agg(F.count(F.lit(1)).alias("_texts"))
    pieces = p.withColumn("_key", F.explode(_pieces(pattern, size)))
    held = pieces.join(common, (F.col(f"p_{group}") == F.col("_group")) & (F.col("_key") == F.col("_held")), "left")
    texts_with = F.coalesce("_texts", F.lit(0))
    keyed = held.groupBy(*p.columns).agg(
        F.min_by("_key", F.struct(texts_with, "_key")).alias("_key"), F.min(texts_with).alias("_n")).where("_n > 0").drop("_n")
    found = cut.join(keyed, (F.col(f"t_{group}") == F.col(f"p_{group}")) & (F.col("_piece") == F.col("_key")))
    return found.where(text.contains(pattern)).drop("_piece", "_key")
