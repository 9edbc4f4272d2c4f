"""Runs the training-data operators over the tables of a folder.

Each job takes (spark, folder), applies one operator to a whole table and returns one row
per document, page or vector.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from credlake.llm import (
    bpe,
    fingerprints,
    language,
    licenses,
    mixing,
    near_duplicates,
    quality,
    secrets,
    vector_duplicates,
    warc,
    whitening,
)
from credlake.sources.tables import table_path
from credlake.streaming.state import shared_root

SOURCE_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
MIX_SEED = 20_240
GOOD_SCORE = 0.3
VOCABULARY = "word_bpe_49k.json"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of each document, and its source's target."""
    plan = mixing.plan_mix(_table(spark, folder, "documents"), SOURCE_WEIGHTS, MAX_EPOCHS, MIX_SEED)
    return plan.select(
        "doc_id", "size", "source_size", F.col("target").cast("double").alias("target"),
        (F.col("size") * F.col("repetitions")).alias("taken"), "source", "repetitions",
        F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"),
    )


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each document: counts, and spans as ``kind:start:end`` lists."""
    found = secrets.find_secrets(_table(spark, folder, "documents").select("doc_id", "text"))
    base = [rule.kind for rule in secrets.BASE_RULES]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *[count(kind) for kind in base],
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases in each document: places of the exact ones, and labels of all."""
    places = F.col("places.start")
    return licenses.scan_licenses(_table(spark, folder, "documents")).select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"), F.size("places").cast("long").alias("n_base"),
        F.array_min(places).cast("long").alias("first_word"), F.array_max(places).cast("long").alias("last_word"),
        F.array_join("base_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score",
    )


def train_language_model(labelled: DataFrame) -> dict:
    """A language model from labelled documents, without the fold that is held out."""
    return language.train(labelled.filter(~language.in_fold(F.col("doc_id"), 3, 1)))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, with models learned from two of three folds of the labelled ones."""
    docs = _table(spark, folder, "documents")
    found = language.identify(docs.select("doc_id", "text"), train_language_model(docs))
    return found.select(
        "doc_id", language.in_fold(F.col("doc_id"), 3, 1).alias("held_out"),
        F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score"),
        F.col("language.accepted").alias("accepted"),
    )


def vocabulary_path() -> str:
    """The word vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def encode_round_trip(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts and digests of each document's ids and of the text they decode to."""
    return bpe.round_trip_digests(_table(spark, folder, "documents"), vocabulary or vocabulary_path())


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    found = near_duplicates.group_near_duplicates(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def link_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """How many near-equal vectors each embedding is linked with, and its group."""
    return vector_duplicates.link_vectors(_table(spark, folder, "embeddings"))


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding along the main axes of all embeddings, one row per axis, with how well the fit holds."""
    vectors = _table(spark, folder, "embeddings")
    models = whitening.fit(vectors)
    fits = [
        (size, at, model.rows, share, model.identity_error)
        for size, model in models.items() for at, share in enumerate(model.explained)
    ]
    fits = spark.createDataFrame(fits, "size int, at int, n long, explained double, identity_error double")
    axes = whitening.whiten(vectors, models).select("vec_id", "size", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return axes.join(F.broadcast(fits), ["size", "at"]).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "whitened", "explained", "identity_error")


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Store each page in a WARC archive and read the archives back, record by record."""
    home = f"{shared_root(spark)}/credlake-archives/{uuid.uuid4().hex}"
    return warc.archive_pages(_table(spark, folder, "pages"), home)


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of each document and of an edited version, and how alike they are."""
    return fingerprints.compare_with_edits(_table(spark, folder, "documents"))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of each document, learned from the labels of four of five folds."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = language.in_fold(F.col("doc_id"), 5, 0)
    labels = _table(spark, folder, "labels").select("doc_id", "quality").filter(~held_out)
    scored = quality.score_quality(docs, quality.train(docs.join(labels, "doc_id")))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))
