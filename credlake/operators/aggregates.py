"""Grouped roll-ups used by the explorer and reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credlake.functions.numbers import QUANTITY
from credlake.operators.filters import non_blank
from credlake.operators.joins import copies


def total_quantity(c: str = "issued_quantity", copies: Column | None = None) -> Column:
    """Sum with NULLs ignored, each row taken ``copies`` times; a group with no quantity gives 0."""
    value = F.col(c) if copies is None else (F.col(c) * copies).cast(QUANTITY)
    return F.coalesce(F.sum(value), F.lit(0)).cast(QUANTITY)


def row_count(df: DataFrame, which: Column | None = None) -> Column:
    """Rows that the table stands for, where ``which`` holds."""
    n = copies(df) if which is None else F.when(which, copies(df))
    return F.coalesce(F.sum(n), F.lit(0)).cast("bigint")


def quantity_by(df: DataFrame, keys: Sequence[str], drop_blank: Sequence[str], count_rows: bool = False) -> DataFrame:
    """Total quantity per key tuple, dropping rows blank in ``drop_blank``."""
    for c in drop_blank:
        df = non_blank(df, c)
    aggs = [total_quantity(copies=copies(df)).alias("total_quantity")]
    if count_rows:
        aggs.append(row_count(df).alias("issuance_rows"))
    return df.groupBy(*keys).agg(*aggs)


def count_by(df: DataFrame, column: str, name: str = "rows") -> DataFrame:
    """Rows per exact value; NULL is its own group."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias(name))


def top_values(df: DataFrame, column: str, k: int, name: str = "rows") -> DataFrame:
    """The k most frequent non-blank values, ties by value ascending."""
    counted = count_by(non_blank(df, column), column, name)
    return counted.orderBy(F.desc(name), F.asc(column)).limit(k)


def most_frequent(df: DataFrame, column: str) -> Column:
    """Scalar: the most frequent non-blank value, ties by the smallest value, NULL if none.

    Counting is a distributed group-by; only one row per distinct value reaches
    the final ``min_by``, which itself combines partially per partition.
    """
    counted = count_by(non_blank(df, column), column, "_n")
    return counted.agg(F.min_by(F.col(column), F.struct(-F.col("_n"), F.col(column)))).scalar()


def arg_max_label(df: DataFrame, label: str, measure: Column) -> Column:
    """Scalar: the label of the row with the largest non-NULL measure, ties by smallest label."""
    rows = df.select(F.col(label).alias("_l"), measure.alias("_m")).where(F.col("_m").isNotNull())
    return rows.agg(F.min_by(F.col("_l"), F.struct(-F.col("_m"), F.col("_l")))).scalar()


def scalar(df: DataFrame, expr: Column) -> Column:
    """A one-value aggregate of ``df`` as a scalar subquery column."""
    return df.agg(expr).scalar()


def one_row(spark, **columns: Column) -> DataFrame:
    """A single-row frame whose columns are scalar subqueries (no joins needed)."""
    return spark.range(1).select(*[c.alias(n) for n, c in columns.items()])
