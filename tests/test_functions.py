import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from credlake.functions.classify import evidence_stage, link_title, titled_format
from credlake.functions.numbers import parse_decimal, parse_integer
from credlake.functions.text import clean_country, has_value, repair_text, snake_case, squish
from credlake.functions.urls import embedded_href, file_format, html_unescape, project_id_from_url, strip_markup


def one(spark, values, fn, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_squish_collapses_unicode_white_space(spark):
    assert one(spark, ["  a   b\t\nc ", None, "\x1cx\x1f"], squish) == ["a b c", None, "x"]


def test_repair_text_undoes_double_encoding(spark):
    # made-up supplier names with mojibake, as a Latin-1 mis-decode produces them
    got = one(spark, ["ConcepciÃ³n", "Château", "â–", "DratÃ¶r  AB", "a�b", "x�\u0080\u0093y"], repair_text)
    assert got == ["Concepción", "Château", "â–", "Dratör AB", "a-b", "x-y"]


def test_repair_text_stops_after_two_rounds(spark):
    twice = "é".encode("utf-8").decode("latin-1").encode("utf-8").decode("latin-1")
    thrice = twice.encode("utf-8").decode("latin-1")
    assert one(spark, [twice], repair_text) == ["é"]
    assert one(spark, [thrice], repair_text) == ["Ã©"]


def test_clean_country_drops_flags_and_keeps_letters(spark):
    assert one(spark, ["🇫🇷 France", "🇦🇽 Åland", " Nepal", "123", None], clean_country) == [
        "France", "Åland", "Nepal", "", None,
    ]


def test_snake_case(spark):
    assert one(spark, ["Issued qty", " POA GSID ", "__a--b__"], snake_case) == ["issued_qty", "poa_gsid", "a_b"]


def test_has_value(spark):
    assert one(spark, ["x", " ", "", None, " "], has_value) == [True, False, False, False, False]


def test_numbers(spark):
    assert one(spark, ["1,234", "0", "N/A", "1.5", "", " 7 ", "-", None], parse_integer) == [
        1234, 0, None, None, None, 7, None, None,
    ]
    assert one(spark, ["1,234.5", "1.234,5", "N/A", "-", " 12 ", "abc", "0"], parse_decimal) == [
        Decimal("1234.500000"), Decimal("1.234500"), None, None, Decimal("12.000000"), None, Decimal("0E-6"),
    ]


def test_file_format(spark):
    assert one(spark, ["a.PDF?x=1", "a.pdf#p2", "b.docx", "c.doc", "d.XLSX", "e.xls?download=1", "f.zip", "g"],
               file_format) == ["PDF", "HTML", "DOCX", "DOC", "XLSX", "XLS", "ZIP", "HTML"]


def test_project_id_from_url(spark):
    assert one(spark, ["https://r.example/projects/abc-1?x=2", "/projects/", None, "/other/1"], project_id_from_url) == [
        "abc-1", None, None, None,
    ]


def test_strip_markup_and_embedded_href(spark):
    raw = '&lt;a href=&quot;/MN/m/MN_AM018&quot;&gt;MN_AM018&lt;/a&gt;'
    df = spark.createDataFrame([(raw, "https://jcm.example.net/MN/projects/index")], "v string, u string")
    r = df.select(
        strip_markup("v").alias("t"),
        embedded_href(F.col("v"), F.col("u")).alias("h"),
        embedded_href(html_unescape(F.col("v")), F.col("u")).alias("decoded"),
    ).first()
    assert r.t == "MN_AM018"
    assert r.h is None  # escaped quotes hide the href until entities are decoded
    assert r.decoded == "https://jcm.example.net/MN/m/MN_AM018"
    decoded = '<a href="/MN/m/MN_AM018">x</a>'
    df = spark.createDataFrame([(decoded, "https://jcm.example.net/MN/projects/index")], "v string, u string")
    assert df.select(embedded_href(F.col("v"), F.col("u"))).first()[0] == "https://jcm.example.net/MN/m/MN_AM018"


def test_evidence_stage_rule_order(spark):
    titles = ["Issuance Withdrawal Form", "Methodology Revision", "Monitoring Plan", None, "Issuance Request",
              "SDIP Form", "PDD Form", "Percentage of Credit Allocation", "Verification Report"]
    assert one(spark, titles, evidence_stage) == [
        "withdrawal_or_change", "methodology_approval", "monitoring", "other", "issuance",
        "sustainable_development", "project_design", "credit_allocation", "verification",
    ]


def test_link_title_and_display_type(spark):
    df = spark.createDataFrame([("Form ver01 [PDF]", "F.pdf"), ("  [zip] ", "A.zip"), (None, "B.doc")], "t string, f string")
    assert [r[0] for r in df.select(link_title(F.col("t"), F.col("f"))).collect()] == ["Form ver01", "A.zip", "B.doc"]
    df = spark.createDataFrame([("T", "PDF"), ("T", ""), ("T", None)], "t string, f string")
    assert [r[0] for r in df.select(titled_format("t", "f")).collect()] == ["T (PDF)", "T", "T"]
