"""Joins: the exact substring join against all pairs, null-safe lookups and anti-joins."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from credlake.operators.joins import counted_lookup, lookup, null_safe_anti, repeated, substring_matches
from credlake.plans.unify import mention_pairs

# Short words over a tiny alphabet, so that texts contain patterns often.
words = st.text(alphabet="ab c", min_size=0, max_size=12)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=st.lists(st.tuples(st.sampled_from(["s1", "s2"]), words), min_size=1, max_size=8),
       patterns=st.lists(st.tuples(st.sampled_from(["s1", "s2"]), words.filter(bool)), min_size=1, max_size=6))
def test_substring_join_finds_exactly_the_containing_pairs(spark, texts, patterns):
    t = spark.createDataFrame([(i, g, x) for i, (g, x) in enumerate(texts)], "tid int, grp string, txt string")
    p = spark.createDataFrame([(j, g, x) for j, (g, x) in enumerate(patterns)], "pid int, grp string, pat string")
    got = {(r.t_tid, r.p_pid) for r in substring_matches(t, p, "grp", "txt", "pat", piece=3).collect()}
    want = {(i, j) for i, (g, x) in enumerate(texts) for j, (h, y) in enumerate(patterns) if g == h and y in x}
    assert got == want


def test_methodology_mentions_match_codes_and_long_names_within_a_source(spark):
    # Made-up methodologies and document titles; "Tiny name" has 9 characters, one too few.
    meth = spark.createDataFrame([
        ("src_a", "AM001", "Cookstove replacement"),
        ("src_a", "", "Tiny name"),
        ("src_a", None, "A much longer methodology name"),
        ("src_b", "AM001", "Other source"),
    ], "source_id string, methodology_code string, methodology_name string")
    docs = spark.createDataFrame([
        ("src_a", "d1", "Guideline for am001 (PDF)"),
        ("src_a", "d2", "Form on COOKSTOVE REPLACEMENT monitoring"),
        ("src_a", "d3", "Tiny name in a title"),
        ("src_a", "d4", "see a much longer methodology name; and AM001"),
        ("src_b", "d5", "nothing here"),
        ("src_a", "d6", None),
    ], "source_id string, document_id string, document_title string")
    got = {(r.source_id, r.methodology_name, r.document_id, r.matched_on)
           for r in mention_pairs(meth, docs).collect()}
    assert got == {
        ("src_a", "Cookstove replacement", "d1", "code"),
        ("src_a", "Cookstove replacement", "d2", "name"),
        ("src_a", "Cookstove replacement", "d4", "code"),
        ("src_a", "A much longer methodology name", "d4", "name"),
    }


def test_lookup_matches_missing_keys_and_fans_out_duplicates(spark):
    left = spark.createDataFrame([(1, "k1"), (2, None), (3, "k9")], "id int, k string")
    right = spark.createDataFrame([("k1", "x"), ("k1", "y"), (None, "z")], "k string, v string")
    got = sorted((r.id, r["_r_v"]) for r in lookup(left, right, "k", "k", ["v"]).collect())
    assert got == [(1, "x"), (1, "y"), (2, "z"), (3, None)]


def test_null_safe_anti_join_treats_missing_as_equal(spark):
    left = spark.createDataFrame([("s", None), ("s", "a"), ("s", "b"), ("t", None)], "src string, k string")
    right = spark.createDataFrame([("s", None), ("s", "a")], "src string, k string")
    got = sorted((r.src, r.k) for r in null_safe_anti(left, right, ["src", "k"]).collect())
    assert got == [("s", "b"), ("t", None)]


def test_rows_without_a_key_are_counted_instead_of_repeated(spark):
    issued = spark.createDataFrame([("", 1), ("", 2), (None, 3), ("p", 4), ("q", 5)], "id string, n int")
    projects = spark.createDataFrame(
        [("", "A")] * 300 + [("", "B")] * 2 + [(None, "C"), ("p", None), ("p", None)], "id string, country string")
    counted = counted_lookup(issued, projects, "id", "id", ["country"], ["n"])
    assert sorted((r.n, r._r_country or "", r.copies) for r in counted.collect()) == [
        (1, "A", 300), (1, "B", 2), (2, "A", 300), (2, "B", 2), (3, "C", 1), (4, "", 2), (5, "", 1)]
    whole = lookup(issued, projects, "id", "id", ["country"])
    assert sorted(map(str, repeated(counted).collect())) == sorted(map(str, whole.collect()))
