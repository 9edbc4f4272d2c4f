"""Turns a table of documents into token ids for training a language model.

Each stage works on what the one before it kept. Stages are written as Parquet under the session's checkpoint
folder, so a failure repeats one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credlake.llm import bpe, jobs, language, mixing, near_duplicates, secrets
from credlake.sources.tables import table_path
from credlake.streaming.state import shared_root


def _unused(docs: DataFrame, name: str) -> str:
    """``name``, made longer until no column has it."""
    while name in docs.columns:
        name += "_"
    return name


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter, and those that read like none of the labelled languages, if there are any."""
    found = language.identify(docs, jobs.train_language_model(docs), into=(name := _unused(docs, "_language")))
    return found.filter(F.col(name)["accepted"]).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in texts by their kind. No document is dropped."""
    found = secrets.find_secrets(docs, into=(name := _unused(docs, "_secrets")))
    clean = found.withColumn("text", secrets.redact(F.col("text"), F.col(name)))
    return clean.withColumn("n_chars", F.when(F.size(name) > 0, F.length("text").cast("long")).otherwise(
        F.col("n_chars"))).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources supply words by weight."""
    return mixing.mix(docs, jobs.SOURCE_WEIGHTS, jobs.MAX_EPOCHS, jobs.MIX_SEED)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document."""
    encoded = bpe.encode_texts(docs.select("doc_id", "source", "text"), jobs.vocabulary_path())
    return encoded.select("doc_id", "source", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("secret redaction", redact_secrets),
    ("source mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the last one's rows."""
    folder = f"{shared_root(spark)}/credlake-corpus/{uuid.uuid4().hex}"
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
