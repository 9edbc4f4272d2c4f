"""Global ranks that no single task has to sort out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Parts that a column's range is cut into. Only their row counts are summed up in one task.
PARTS = 10_000


def with_rank(df: DataFrame, column: str, name: str, parts: int = PARTS) -> DataFrame:
    """Add each row's 0-based rank by a whole-number column without nulls.

    The range between the smallest and the largest value is cut into equal parts. Rows are ranked within
    their part, after the rows of all parts below.
    """
    ends = df.agg(F.struct(F.min(column).cast("double").alias("low"), F.max(column).cast("double").alias("high"))).scalar()
    share = (F.col(column).cast("double") - ends["low"]) / (ends["high"] - ends["low"] + 1)
    parted = df.withColumn("_part", F.floor(share * parts))
    counts = parted.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    below = F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select("_part", F.coalesce(below, F.lit(0)).alias("_below"))
    within = F.row_number().over(Window.partitionBy("_part").orderBy(column)) - 1
    return parted.join(starts, "_part").withColumn(name, F.col("_below") + within).drop("_part", "_below")
