"""The operators that read texts give what a plain reading of each text gives."""

import hashlib
import os
import random
import re
import tracemalloc

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from credlake.llm import bpe, fingerprints, language, licenses, quality, secrets

DOCS = "doc_id long, text string, lang string, source string, size int, rep string, _key string"
LICENSE_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def documents(spark, texts, langs=None):
    """Rows with extra columns whose names the operators also use."""
    rows = [(i, t, langs[i] if langs else None, "s", 7, "r", "k") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


# Credentials below are made up for the test.
SECRET_TEXTS = [
    None, "", "nothing here", 'é𝄞 password = "hunter2hunter2" and token:short then AKIA' + "Q7" * 8,
    "secret: token=abcdefgh " + "0123456789abcdef" * 2 + "g", "API_KEY='x' api_key: ++//++//", "passwordK=12345678",
    "x " * 30_000 + "passwd=" + "z9" * 10, 'secret:"token":abcdefghij',
]


def expected_secrets(text):
    found = []
    rules = [
        (r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8, "assign"),
        (r"AKIA[A-Z0-9]+", 0, 16, "access"), (r"[0-9a-f]+", 0, 32, "hex"),
    ]
    for rank, (pattern, group, least, kind) in enumerate(rules):
        found += [(m.start(), rank, m.end(), kind) for m in re.finditer(pattern, text or "") if len(m.group(group)) >= least]
    return sorted(found)


def test_secrets_equal_a_scan_of_every_text_with_every_rule(spark):
    docs = documents(spark, SECRET_TEXTS)
    docs = docs.union(docs.filter("doc_id = 3"))
    found = secrets.find_secrets(docs, secrets.BASE_RULES)
    assert found.columns == [*docs.columns, "secrets"]
    rows = found.collect()
    assert len(rows) == len(SECRET_TEXTS) + 1
    for row in rows:
        assert [tuple(s) for s in row.secrets] == expected_secrets(SECRET_TEXTS[row.doc_id]), row.doc_id


def test_redaction_leaves_the_rest_of_a_text(spark):
    found = secrets.find_secrets(documents(spark, ["a password=12345678 b", None, "plain"]))
    texts = {r.doc_id: r.t for r in found.select("doc_id", secrets.redact(F.col("text"), F.col("secrets")).alias("t")).collect()}
    assert texts == {0: "a <assign> b", 1: None, 2: "plain"}


def test_thousands_of_secrets_in_one_text_are_found_and_redacted(spark):
    # Checksums and passwords made up for the test, some of them overlapping.
    parts = [f"é token={hashlib.md5(str(i).encode()).hexdigest()} " if i % 3 else f"{i} {hashlib.md5(str(i).encode()).hexdigest()}\n"
             for i in range(3_000)]
    text = "".join(parts)
    found = secrets.find_secrets(documents(spark, [text]), secrets.BASE_RULES)
    row = found.select("secrets", secrets.redact(F.col("text"), F.col("secrets")).alias("t")).first()
    assert [tuple(s) for s in row.secrets] == expected_secrets(text)
    assert row.t == "".join("é <assign> " if i % 3 else f"{i} <hex>\n" for i in range(3_000))


def test_redaction_removes_the_whole_of_a_private_key(spark):
    # The keys are made up for the test.
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    lines = [hashlib.sha256(str(i).encode()).hexdigest().upper() for i in range(400)] + ["Zm9v+/=="]
    body = "\n".join(lines)
    locked = f"Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,{'0A' * 16}\n\n{body}"
    texts = {
        f"a\n{begin}\n{body}\n{end}\nb": "a\n<private_key>\nb",
        f"a\n{begin}\n{locked}\n{end}\nb": "a\n<private_key>\nb",
        f"a {begin} b {begin}\n{body}\n{end} c": "a <private_key> b <private_key> c",
        f'{{"k": "{begin}\\n' + "\\n".join(lines) + f'\\n{end}\\n"}}': '{"k": "<private_key>\\n"}',
        f"a\n{begin}\n{body}": "a\n<private_key>",
        f"a\n{begin}\n{locked}\nwords go on": "a\n<private_key>\nwords go on",
        f"a {begin} and words go on": "a <private_key> and words go on",
        f"a\n{begin}\nMIIEow": "a\n<private_key>",
    }
    found = secrets.find_secrets(documents(spark, list(texts)))
    clean = {r.doc_id: r.t for r in found.select("doc_id", secrets.redact(F.col("text"), F.col("secrets")).alias("t")).collect()}
    assert [clean[i] for i in range(len(texts))] == list(texts.values())


def test_a_trigram_query_holds_for_whatever_a_pattern_matches():
    def holds(pattern, text):
        return all(any(all(t in text.lower() for t in option) for option in clause)
                   for clause in secrets.trigram_query(pattern))

    assert secrets.trigram_query("[0-9a-f]{32,}") == []
    for pattern, text in [("ab(cd|ef)?gh+i", "abghhhi"), ("(foo|[xyz]{9})bar", "xyzxyzxyzbar"), ("x?abc[0-9]+def", "abc1def")]:
        assert re.search(pattern, text) and holds(pattern, text)
    assert not holds("x?abc[0-9]+def", "abc1")


LICENSE_TEXTS = [
    None, "", "cc", "CC BY cc-by/cc by", "the GNU General\nPublic  License; all rights reserved", "rights reserved all",
    "Licensed under the new Apache License, Version 2.0", "É all rights reserved " * 3, "word " * 20_000 + "cc by",
]


def test_licence_places_equal_a_search_for_each_phrase(spark):
    rows = licenses.scan_licenses(documents(spark, LICENSE_TEXTS)).collect()
    assert len(rows) == len(LICENSE_TEXTS)
    for row in rows:
        words = LICENSE_WORD.findall((LICENSE_TEXTS[row.doc_id] or "").lower())
        places = sorted((i, label) for label, phrase in licenses.BASE_PHRASES for i in range(len(words))
                        if words[i : i + len(phrase.split())] == phrase.split())
        assert row.n_words == len(words) and [tuple(p) for p in row.places] == places, row.doc_id
        assert set(row.base_labels) <= set(row.labels) and 0 <= row.score <= 1
    changed = next(r for r in rows if r.doc_id == 6)
    assert changed.labels == ["apache-2.0"]


def test_related_licences_are_told_apart(spark):
    grant = "Permission is hereby granted, free of charge, to any person "
    texts = {
        "Licensed under CC BY 4.0": ["cc-by"],
        "Licensed under CC BY-SA 4.0": ["cc-by"],
        "Licensed under CC BY-NC 4.0": ["cc-by", "cc-by-nc"],
        "Licensed under a CC BY-NC licence": ["cc-by", "cc-by-nc"],
        grant + "obtaining a copy of this software": ["mit"],
        grant + "or organization obtaining a copy of the software": [],
        grant + "obtaining a copy of the Font Software": [],
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0": ["mpl-2.0"],
        "This Source Code Form is subject to the terms of the Other Public License": [],
    }
    rows = licenses.scan_licenses(documents(spark, list(texts))).collect()
    assert [r.labels for r in sorted(rows)] == list(texts.values())


def test_encoding_equals_the_tokenizers_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    reference = tokenizers.Tokenizer.from_file(path)
    texts = [None, "", "aaaaaaa aaaaaa", "It's the ΑΣ end!?! 1234 Ünïcödé é", "<|endoftext|>x <|startoftext|>",
             "　tab\tand\x85line 𝄞𝄞 日本語", "thetheirthere" * 300, "a'll'd've!!'s..."]
    docs = documents(spark, texts)
    encoded = {r.doc_id: r.ids for r in bpe.encode_texts(docs, path).collect()}
    digests = {r.doc_id: r for r in bpe.round_trip_digests(docs, path).collect()}
    for i, text in enumerate(texts):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        assert encoded[i] == ids, text
        decoded = reference.decode(ids, skip_special_tokens=False)
        assert digests[i].decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()
        assert digests[i].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()


def test_encoding_ever_new_words_takes_bounded_memory():
    encoder = bpe.Encoder(bpe.read_spec(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
    letters = random.Random(1)  # the words are made up for the test
    tracemalloc.start()
    try:
        for _ in range(60):
            encoder.encode(" ".join("".join(letters.choices("abcdefghijklmnopqrstuvwxyz", k=12)) for _ in range(1_000)))
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert most < 120_000_000


def test_languages_are_told_apart_and_strange_texts_rejected(spark):
    english, german = "the cat and the dog went there with that other thing ", "der hund und die katze gehen nicht nach haus "
    texts = [english * (1 + i % 3) if i % 2 else german * (1 + i % 3) for i in range(60)]
    model = language.train(documents(spark, texts, ["en" if i % 2 else "de" for i in range(60)]))
    asked = ["the other dog", "die katze nicht", None, "", "123 !?", "xq zv" * 400]
    rows = {r.doc_id: r.language for r in language.identify(documents(spark, asked), model).collect()}
    assert [rows[i].lang for i in range(5)] == ["en", "de", "und", "und", "und"]
    assert [rows[i].accepted for i in range(6)] == [True, True, False, False, False, False]
    unknown = language.train(documents(spark, []))
    assert language.identify(documents(spark, ["text"]), unknown).first().language.lang == "und"


def test_languages_are_learned_from_long_texts(spark):
    # Both kinds of text start with the same long preface.
    preface = "lorem ipsum dolor sit amet " * 900
    english, german = "the cat and the dog went there with that other thing ", "der hund und die katze gehen nicht nach haus "
    texts = [preface + (english if i % 2 else german) * (2_000 + i) for i in range(10)]
    model = language.train(documents(spark, texts, ["en" if i % 2 else "de" for i in range(10)]))
    assert model["langs"] == ["de", "en"]
    rows = language.identify(documents(spark, ["the other dog went there", "die katze nicht", texts[0]]), model).collect()
    assert [(r.language.lang, r.language.accepted) for r in sorted(rows)] == [("en", True), ("de", True), ("de", True)]


def test_without_labels_every_document_with_letters_is_kept(spark):
    docs = documents(spark, ["some words", "123 !?", None, "mehr"])
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == {0, 3}


def test_quality_is_learned_from_long_documents(spark):
    good, bad = "A calm line of words that anyone can read.", "BUY### NOW$$$ CHEAP%%% !!!"
    rows = [(i, "\n".join([good if i % 2 else bad] * (1_000 + i)), i % 2) for i in range(10)]
    field = quality.train(spark.createDataFrame(rows, "doc_id long, text string, quality int"))
    scores = {r.doc_id: r.score for r in quality.score_quality(documents(spark, [good, bad]), field).collect()}
    assert scores[0] > 0.8 > 0.2 > scores[1]


def test_quality_follows_the_lines_of_a_document(spark):
    good, bad = "A calm line of words that anyone can read.", "BUY### NOW$$$ CHEAP%%% !!!"
    rows = [(i, "\n".join([good if i % 2 else bad] * (1 + i % 4)), i % 2) for i in range(40)]
    field = quality.train(spark.createDataFrame(rows, "doc_id long, text string, quality int"))
    asked = documents(spark, [good, bad, f"{good}\n{good}\n{bad}", None, ""])
    scores = {r.doc_id: r.score for r in quality.score_quality(asked, field).collect()}
    assert scores[0] > 0.8 > 0.2 > scores[1] and all(0 <= s <= 1 for s in scores.values()) and scores[3] == scores[4]
    assert quality.train(spark.createDataFrame([], "doc_id long, text string, quality int")) is None


def test_documents_without_an_id_are_fingerprinted(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "ROWS_PER_RANGE", 2)
    for ids in ([None], [None] * 3, [None, None, 1, 1, 1, 1, 2, 3]):
        texts = [f"{i} some text" for i in range(len(ids))]
        docs = spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string")
        found = sorted(r.edited_sha256 for r in fingerprints.compare_with_edits(docs).collect())
        # After the last id comes the first one, or the first row if there is no id.
        following = [*texts[1:], texts[ids.index(1) if 1 in ids else 0]]
        edited = [text[:-2] + other[:2] for text, other in zip(texts, following)]
        assert found == sorted(hashlib.sha256(t.encode()).hexdigest() for t in edited)


def test_short_texts_stay_like_their_edited_versions(spark):
    texts = ["".join(hashlib.md5(f"{i} {j}".encode()).hexdigest() for j in range(5)) for i in range(60)]
    rows = fingerprints.compare_with_edits(documents(spark, texts)).collect()
    assert sum(r.near_edited > 0 for r in rows) >= 48


def test_fingerprints_survive_edits_and_follow_the_order_of_ids(spark):
    texts = ["".join(f"{hashlib.md5(f'{i} {j}'.encode()).hexdigest()} " for j in range(120)) for i in range(3)]
    docs = documents(spark, [*texts, None, "", texts[0]])
    rows = {r.doc_id: r for r in fingerprints.compare_with_edits(docs).collect()}
    whole = [t or "" for t in [*texts, None, "", texts[0]]]
    for i, text in enumerate(whole):
        following, cut = whole[(i + 1) % len(whole)], len(text) // 4
        edited = text[: len(text) - cut] + following[:cut]
        assert rows[i].n_chars == len(text)
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert rows[0].fingerprint == rows[5].fingerprint and rows[5].near_next == 1.0 or rows[0].near_next < 0.1
    assert all(0.5 < rows[i].near_edited < 1 and rows[i].near_next < 0.1 for i in (0, 1))
    assert fingerprints.compare_with_edits(documents(spark, [])).count() == 0
