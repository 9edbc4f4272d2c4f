"""Grouping, mixing and archiving give what a direct computation over all rows gives."""

import base64
import gzip
import hashlib
import io
import random

import numpy as np
import pytest

from credlake.llm import mixing, near_duplicates, vector_duplicates, warc
from credlake.llm.components import components


def united(nodes, pairs):
    """Smallest node that each node reaches."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(root[a], root[b])
            if root[a] != low or root[b] != low:
                root[a] = root[b] = low
                changed = True
    return root


def test_components_of_chains_stars_and_loops(spark):
    pairs = [(i, i + 1) for i in range(1, 20)] + [(40, i) for i in range(41, 50)] + [(60, 60), (50, 49), (3, 2)]
    frame = spark.createDataFrame([*pairs, (None, 5)], "x long, y long")
    found = {r.node: r.component for r in components(frame, "x", "y").collect()}
    expected = united({n for p in pairs for n in p}, pairs)
    assert found == {n: c for n, c in expected.items() if n != 60}


def near_duplicate_groups(texts):
    """Number of shingles and smallest linked position of each text, from a comparison of all pairs."""
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set()))
    pairs = [(i, j) for i in range(len(sets)) for j in range(i) if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]) > 0]
    return [len(s) for s in sets], united(range(len(texts)), pairs)


def test_edited_copies_are_linked_though_most_of_them_are_too_different(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 2_000)
    rnd = random.Random(8)
    texts = []
    for _ in range(4):
        base = [f"w{rnd.randrange(5_000)}" for _ in range(150)]
        for _ in range(70):
            copy = list(base)
            for _ in range(rnd.randrange(2, 12)):
                copy[rnd.randrange(150)] = f"e{rnd.randrange(5_000)}"
            texts.append(" ".join(copy))
    rnd.shuffle(texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates.group_near_duplicates(docs).collect()}
    expected = near_duplicate_groups(texts)[1]
    assert found == expected and 20 < len(set(expected.values())) < 250


def test_near_duplicates_equal_a_comparison_of_all_pairs(spark):
    rnd = random.Random(5)
    base = [[f"w{rnd.randrange(900)}" for _ in range(rnd.choice([3, 40, 200]))] for _ in range(25)]
    texts = [" ".join(w) for w in base]
    for words in base:
        for changes in (0, 1, 2, 5):
            copy = list(words)
            for _ in range(changes):
                copy[rnd.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy).upper())
    texts += [None, "", " \n", texts[0]]
    sizes, expected = near_duplicate_groups(texts)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, rep string")
    found = {r.doc_id: r for r in near_duplicates.group_near_duplicates(docs).collect()}
    assert {i: r.component_id for i, r in found.items()} == expected
    assert {i: r.n_shingles for i, r in found.items()} == dict(enumerate(sizes))
    kept = near_duplicates.drop_near_duplicates(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected.values()))
    assert near_duplicates.group_near_duplicates(docs.limit(0)).count() == 0


def test_vector_links_equal_a_comparison_of_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((30, 16))
    vectors = [list(map(float, c + rng.standard_normal(16) * s)) for c in centres for s in (0, 0, 0.05, 0.12, 0.2)]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [1.0, 2.0]]
    rows += [(500 + i, v, 0) for i, v in enumerate(odd)] + [(600, vectors[0], None)]
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.98) & ((np.arange(150)[:, None] - np.arange(150)) % 2 == 0)
    np.fill_diagonal(linked, False)
    expected = united(range(150), list(zip(*np.nonzero(linked), strict=True)))
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r for r in vector_duplicates.link_vectors(frame).collect()}
    assert len(found) == len(rows)
    for i in range(150):
        assert (found[i].n_links, found[i].component_id) == (linked[i].sum(), expected[i])
    assert all(found[i].n_links == 0 and found[i].kept for i in found if i >= 500)
    assert vector_duplicates.link_vectors(frame.limit(0)).count() == 0


def test_a_pair_that_meets_in_many_leaves_counts_once(spark, monkeypatch):
    monkeypatch.setattr(vector_duplicates, "LEAF_ROWS", 20)
    monkeypatch.setattr(vector_duplicates, "BLOCK_ROWS", 8)
    rng = np.random.default_rng(4)
    near = rng.standard_normal(8) + rng.standard_normal((60, 8)) * 0.01
    rows = [(i, list(map(float, v)), 1) for i, v in enumerate(near)]
    found = vector_duplicates.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {(r.n_links, r.component_id) for r in found} == {(59, 0)}


def test_targets_are_clamped_and_met(spark):
    rows = [(i, "w " * (1 + i % 9), ["a", "b", "c", None][min(i % 10, 3)], 1) for i in range(2_000)]
    rows += [(5_000, None, "a", 1), (5_001, "", "empty", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    plan = mixing.plan_mix(docs, (5, 2, 1), 3, 1)
    found = plan.toPandas()
    assert len(found) == len(rows)
    per = found.assign(taken=found["size"] * found.repetitions).groupby("source", dropna=False).agg(
        size=("source_size", "first"), target=("target", "first"), taken=("taken", "sum"))
    assert per.target.sum() == pytest.approx(per["size"].sum()) and (per.target <= 3 * per["size"]).all()
    assert (abs(per.taken - per.target) <= 20).all() and found.repetitions.max() <= 3
    again = mixing.plan_mix(docs.repartition(7), (5, 2, 1), 3, 1).toPandas()
    assert sorted(found.itertuples(index=False), key=str) == sorted(again.itertuples(index=False), key=str)
    mixed = mixing.mix(docs, (5, 2, 1), 3, 1)
    assert mixed.columns == docs.columns and mixed.count() == found.repetitions.sum()
    assert mixing.plan_mix(docs.limit(0), (5, 2, 1), 3, 1).count() == 0


def test_archived_records_are_read_by_all_tasks(spark, tmp_path):
    pages = spark.range(40).selectExpr("id AS page_id", "'https://example.org/' AS url", "string(id) AS html")
    records = warc.archive_pages(pages, f"file://{tmp_path}")
    assert records.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_archives_return_every_page(spark, tmp_path):
    html = ["<p>é</p>", None, "", "<p>é</p>", "x\r\n\r\ny" * 3, "z" * 300_000, "<p>é</p>"]
    pages = spark.createDataFrame(
        [(i, f"http://a/{i}\nb" if i else None, h, "x") for i, h in enumerate(html)], "page_id long, url string, html string, size string")
    found = {r.page_id: r for r in warc.archive_pages(pages, f"file://{tmp_path}/a").collect()}
    payloads = [(h or "").encode() for h in html]
    for i, payload in enumerate(payloads):
        last = max(j for j, p in enumerate(payloads) if p == payload)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert tuple(found[i]) == (i, len(payload), digest, *(("response", None) if last == i else ("revisit", last)))
    small = warc.archive_pages(pages, f"file://{tmp_path}/b", min_bytes=9).filter("page_id IN (1, 2)")
    assert {r.record_type for r in small.collect()} == {"response"}
    assert warc.archive_pages(pages.limit(0), f"file://{tmp_path}/c").count() == 0


def test_dropping_keeps_one_of_repeated_rows_and_rows_without_an_id(spark):
    rows = [(1, "a b c d e f", "x"), (1, "a b c d e f", "x"), (2, "A b c d e f", "y"), (None, "one two", "z"), (3, None, "n")]
    kept = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, _key string")).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [rows[0], rows[3], rows[4]]))


def test_archives_are_inflated_in_bounded_pieces():
    body = b"x" * 30_000_000
    head = f"WARC/1.1\r\nContent-Length: {len(body)}\r\n\r\n".encode()
    record = head + body + b"\r\n\r\n"
    packed = gzip.compress(record * 2) + gzip.compress(head.replace(b"30000000", b"1") + b"y\r\n\r\n")
    assert max(map(len, warc.inflated(io.BytesIO(packed)))) <= warc.PIECE
    assert [len(r) for r in warc.records(io.BytesIO(packed))] == [len(record)] * 2 + [len(head) - 7 + 5]


def shifted_vectors(count, size, seed):
    """Unit vectors with an average cosine of 0.8, every fourth of them close to the one before."""
    rng = np.random.default_rng(seed)
    rows = 2 * rng.standard_normal(size) / np.sqrt(size) + rng.standard_normal((count, size)) / np.sqrt(size)
    rows[3::4] = rows[2::4] + 0.1 * rng.standard_normal((len(rows[3::4]), size)) / np.sqrt(size)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def test_trees_stay_balanced_below_the_sampled_levels():
    rows, depth = shifted_vectors(20_000, 32, 1), 8
    splits = vector_duplicates.Splits(rows[:256], 0, depth)
    assert max(splits.thresholds) < 1 << 4
    sizes = [len(members) for _, members in vector_duplicates.leaves(rows, 0, depth, splits)]
    plain = sum(sizes) / 2**depth
    assert len(sizes) == 2**depth and max(sizes) < 8 * plain


def test_links_over_several_levels_of_splits_equal_an_exact_comparison(spark, monkeypatch):
    monkeypatch.setattr(vector_duplicates, "LEAF_ROWS", 50)
    monkeypatch.setattr(vector_duplicates, "SAMPLE_ROWS", 256)
    rows = shifted_vectors(3_000, 32, 2)
    frame = spark.createDataFrame(
        [(i, v.tolist(), i % 4 // 2, "x") for i, v in enumerate(rows)], "vec_id long, embedding array<double>, label int, rep string")
    found = {r.vec_id: (r.n_links, r.component_id) for r in vector_duplicates.link_vectors(frame).collect()}
    labels = np.arange(len(rows)) % 4 // 2
    linked = (rows @ rows.T >= vector_duplicates.MIN_COSINE) & (labels[:, None] == labels[None, :])
    np.fill_diagonal(linked, False)
    roots = united(range(len(rows)), list(zip(*np.nonzero(linked))))
    missed = sum(found[i] != (int(linked[i].sum()), roots[i]) for i in range(len(rows)))
    assert linked.sum() > 1_000 and missed <= len(rows) // 500
