"""The jobs over a folder of tables, and the corpus pipeline from documents to token ids.

All documents are made up for the tests, credentials included.
"""

import hashlib
import os
import random
import re
import zlib

import pytest

import corpus_pipeline
from credlake.llm import jobs

ENGLISH = "the cat and dog went there with that other thing while rain fell on every old house by a river".split()
GERMAN = "der hund und die katze gehen nicht nach haus weil es immer noch regnet auf jedes alte dach am fluss".split()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Tables of 300 documents in two languages, with odd rows, copies and secrets."""
    rnd, rows = random.Random(1), []
    for i in range(300):
        words = rnd.choices(GERMAN if i % 3 == 0 else ENGLISH, k=rnd.randrange(30, 90))
        text = "\n".join(" ".join(words[j : j + 12]) + "." for j in range(0, len(words), 12))
        if i % 5 == 0:
            text = "\n".join("BUY### NOW$$$ CHEAP%%% !!!" for _ in range(4)) + "\n" + text[:40]
        rows.append((i, text, "de" if i % 3 == 0 else "en", rnd.choice(["web", "books", None]), len(text), "own"))
    rows += [(300, None, "en", "web", 0, "own"), (301, "", None, None, 0, None), (302, "123 !?", "en", "web", 6, "own")]
    rows += [(303, rows[1][1] + " password=hunter2hunter2", "en", "web", 9, "own"), (304, rows[1][1], "en", "web", 9, "own"), rows[2]]
    home = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long, _secrets string").write.parquet(f"{home}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 != 0), 0) for i in range(200)], "doc_id long, quality int, toxic int").write.parquet(
        f"{home}/labels.parquet")
    return home


def texts_of(spark, folder):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def fold(doc_id, folds):
    return zlib.crc32(str(doc_id).encode()) % folds


def test_languages_are_predicted_for_documents_held_out(spark, folder):
    rows = jobs.identify_languages(spark, folder).collect()
    assert len(rows) == 306 and all(r.held_out == (fold(r.doc_id, 3) == 1) and 0 <= r.score <= 1 for r in rows)
    asked = [r for r in rows if r.held_out and r.doc_id < 300 and r.doc_id % 5]
    assert all(r.lang_pred == ("en" if r.doc_id % 3 else "de") for r in asked) and len(asked) > 50
    assert {r.lang_pred for r in rows if r.doc_id in (300, 301, 302)} == {"und"}


def test_quality_is_predicted_for_documents_held_out(spark, folder):
    rows = jobs.score_quality(spark, folder).collect()
    assert len(rows) == 306 and all(r.held_out == (fold(r.doc_id, 5) == 0) and r.predicted == (r.score >= 0.3) for r in rows)
    right = [r.predicted == (r.doc_id % 5 != 0) for r in rows if r.held_out and r.doc_id < 300]
    assert sum(right) >= 0.9 * len(right) and len(right) > 30


def test_the_mix_reports_words_taken_near_each_target(spark, folder):
    texts, taken, targets = texts_of(spark, folder), {}, {}
    rows = jobs.mix_sources(spark, folder).collect()
    assert len(rows) == 306
    for r in rows:
        assert r["size"] == len(texts[r.doc_id].split()) and r.taken <= 3 * r["size"]
        taken[r.source] = taken.get(r.source, 0) + r.taken
        targets[r.source] = r.target
    assert all(abs(taken[s] - target) <= 100 for s, target in targets.items())
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, jobs.mix_sources(spark, folder).collect()), key=str)


def test_secrets_are_reported_with_a_digest_of_their_places(spark, folder):
    rows = {r.doc_id: r for r in jobs.scan_secrets(spark, folder).collect()}
    start = texts_of(spark, folder)[303].index("password=")
    spans = f"assign:{start}:{start + 23}"
    assert (rows[303].n_assign, rows[303].n_access, rows[303].n_hex, rows[303].spans) == (1, 0, 0, spans)
    assert rows[303].base_sha256 == hashlib.sha256(spans.encode()).hexdigest()
    assert rows[300].base_sha256 == hashlib.sha256(b"").hexdigest()


def test_whitened_embeddings_have_a_row_per_axis(spark, tmp_path):
    rnd = random.Random(2)
    rows = [(i, [rnd.gauss(0, 1) for _ in range(3)], 1) for i in range(50)] + [(50, None, 1)]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = jobs.whiten_embeddings(spark, str(tmp_path)).collect()
    assert sorted((r.vec_id, r.component) for r in found) == [(i, c) for i in range(50) for c in (1, 2, 3)]
    assert {r.n for r in found} == {50} and max(r.identity_error for r in found) < 1e-9
    assert sum({r.component: r.explained for r in found}.values()) == pytest.approx(1)


def test_the_pipeline_turns_clean_documents_into_token_ids(spark, folder):
    tokenizers = pytest.importorskip("tokenizers")
    tokenizer = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY))
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    rows = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in rows} & {300, 301, 302, 303, 304} == set()  # without letters, or near copies of document 1
    assert all(r.n_tokens == len(r.ids) > 0 for r in rows)
    texts = texts_of(spark, folder)
    for r in rows[:50]:
        assert r.ids == tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids
    redacted = corpus_pipeline.redact_secrets(spark, docs, folder)
    assert redacted.columns == docs.columns and redacted.count() == docs.count()
    changed = redacted.filter("doc_id = 303").first()
    assert re.search("<assign>$", changed.text) and changed.n_chars == len(changed.text) and changed["_secrets"] == "own"


def test_pipeline_stages_take_an_empty_table(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
