"""Reading and writing registry tables.

Inputs are one Parquet dataset per table inside a folder. A missing optional
input becomes an empty typed frame; a missing required one raises.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.errors import AnalysisException


class MissingTable(RuntimeError):
    """A required input table does not exist."""


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def _absent(exc: AnalysisException) -> bool:
    return "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc)


def read_table(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: StructType | str | None = None,
    required: bool = True,
    multiline: bool = False,
) -> DataFrame:
    """Read ``folder/name.parquet``, else a headered ``folder/name.csv``.

    An absent optional table is empty with ``schema``; an absent required one
    raises. A CSV's headers are snake-cased and the columns that ``schema``
    names are cast to its types (text that does not parse becomes NULL).
    ``multiline`` lets quoted CSV fields hold line breaks, at the cost of reading
    each file in one task.
    """
    path = table_path(folder, name)
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if not _absent(exc):
            raise
    csv_path = f"{folder.rstrip('/')}/{name}.csv"
    try:
        return typed_csv(spark, csv_path, schema, multiline)
    except AnalysisException as exc:
        if not _absent(exc):
            raise
    if required or schema is None:
        raise MissingTable(f"required table {name!r} not found at {path} or {csv_path}")
    return spark.createDataFrame([], schema)


def typed_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None, multiline: bool = False
) -> DataFrame:
    """A headered CSV with snake-cased headers, cast to ``schema`` where it names a column."""
    from credlake.functions.text import snake_name

    raw = read_csv(spark, path, multiline)
    raw = raw.toDF(*[snake_name(c) for c in raw.columns])
    if schema is None:
        return raw
    fields = schema if isinstance(schema, StructType) else spark.createDataFrame([], schema).schema
    types = {f.name: f.dataType for f in fields.fields}
    return raw.select(*[
        F.col(c).try_cast(types[c]).alias(c) if c in types and types[c].simpleString() != "string" else F.col(c)
        for c in raw.columns
    ])


def with_row_position(df: DataFrame, name: str = "_pos") -> DataFrame:
    """Add the 0-based row position in stored order (file path, then row within file).

    Only per-file (or per-split) row counts are aggregated and joined back, so the
    table is never funnelled through one task. The join strategy for the offsets
    (one row per file or split) is left to adaptive execution, which broadcasts
    them only when their measured size is under the broadcast threshold.

    Parquet scans expose each row's index in its file. Other formats are numbered
    within each split: a split is read in file order by one task, so a row's rank
    there is its id minus the smallest id of the split, and splits of one file
    follow each other by their start offset. An absent optional table has no files;
    its empty frame, like any other made in memory, is numbered in its own order.
    """
    from pyspark.sql.window import Window

    try:
        metadata = df.select("_metadata").schema[0].dataType.fieldNames()
    except AnalysisException as exc:
        if exc.getCondition() != "UNRESOLVED_COLUMN.WITH_SUGGESTION":
            raise
        order = Window.orderBy(F.monotonically_increasing_id())
        return df.withColumn(name, (F.row_number().over(order) - 1).cast("long"))
    if "row_index" in metadata:
        meta = df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
        counts = meta.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
        offsets = counts.select(
            "_file",
            F.coalesce(
                F.sum("_n").over(Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
            ).alias("_off"),
        )
        return meta.join(offsets, "_file").withColumn(name, F.col("_off") + F.col("_row")).drop(
            "_file", "_row", "_off"
        )
    meta = df.select(
        "*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
    )
    splits = meta.groupBy("_file", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    before = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("_file", "_block", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (
        meta.join(offsets, ["_file", "_block"])
        .withColumn(name, F.col("_off") + F.col("_id") - F.col("_first"))
        .drop("_file", "_block", "_id", "_first", "_off")
    )


def spread(df: DataFrame) -> DataFrame:
    """Share out the rows of a table that is stored in fewer files than the cluster has cores.

    CPU-heavy work on each row (HTML parsing, text cleanup) would otherwise keep to as many tasks as there are files, since
    a small file cannot be split. Tables in more files are left as they are, so nothing is shuffled at scale. Only
    the list of files is looked at; no part of the table is read for it.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if len(df.inputFiles()) < cores else df


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Overwrite a Parquet table; a rerun replaces, never appends."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Overwrite a headered UTF-8 CSV folder, quoting with doubled quotes, spaces kept, NULL empty.

    By default each task writes its own part file. A DataFrame sorted with
    ``orderBy`` is range-partitioned, so its part files, read in name order, give
    the rows in sort order. ``single_file`` is for downloads that must be one
    file. Spark does not promise the order in which it joins several partitions, so
    rows that must stay sorted should come in one, sorted within it.
    """
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read a headered CSV as text: an empty field is NULL, a quoted empty field is ''.

    Quotes are doubled inside quoted fields, and surrounding spaces are kept.
    """
    return (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multiline)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "\u0000")
        .option("emptyValue", "")
        .csv(path)
    )


def exists(path: str) -> bool:
    return os.path.exists(path)


def _local_file(path: str) -> bool:
    """True for a path on the local file system that names a single file."""
    if "://" in path and not path.startswith("file:"):
        return False
    local = path[len("file:"):] if path.startswith("file:") else path
    return os.path.isfile(local)


def stream_table(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """``folder/name.parquet`` as a streaming source; new files in it arrive as new rows.

    The schema is taken from the files already present. A table stored as a single
    file is watched through its folder with a file-name filter, since a file stream
    source needs a directory.
    """
    path = table_path(folder, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _local_file(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)
