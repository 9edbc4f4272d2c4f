"""URL helpers on columns: keys inside URLs, file formats, embedded links."""

from __future__ import annotations

import html as _html

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from credlake.functions.text import blank_to_null, col_, has_value, squish
from credlake.workers import travel_by_value

# Detail-page prefix of the project-catalogue registry.
CATALOGUE_DETAIL_PREFIX = "https://registry.goldstandard.org/projects/details/"


def project_id_from_url(url: Column | str) -> Column:
    """Path segment after '/projects/'; NULL when absent."""
    return blank_to_null(F.regexp_extract(col_(url), r"/projects/([^/?#]+)", 1))


def site_root(url: Column | str) -> Column:
    """Scheme and host of a URL, e.g. 'https://example.org'."""
    return F.regexp_extract(col_(url), r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)", 1)


def embedded_href(text: Column | str, page_url: Column | str) -> Column:
    """First double-quoted href value in text, prefixed with the site root unless absolute."""
    href = blank_to_null(F.regexp_extract(col_(text), r'href="([^"]*)"', 1))
    return F.when(href.startswith("http"), href).otherwise(F.concat(site_root(page_url), href))


def file_format(url: Column | str) -> Column:
    """Format from the URL suffix after dropping the query; HTML when unknown."""
    path = F.lower(F.substring_index(col_(url), "?", 1))
    return (
        F.when(path.endswith(".pdf"), F.lit("PDF"))
        .when(path.endswith(".docx"), F.lit("DOCX"))
        .when(path.endswith(".doc"), F.lit("DOC"))
        .when(path.endswith(".xlsx"), F.lit("XLSX"))
        .when(path.endswith(".xls"), F.lit("XLS"))
        .when(path.endswith(".zip"), F.lit("ZIP"))
        .otherwise(F.lit("HTML"))
    )


def last_path_segment(url: Column | str) -> Column:
    """File name of a URL: the last path segment, query removed."""
    return F.substring_index(F.substring_index(col_(url), "?", 1), "/", -1)


def detail_url(project_id: Column | str, prefix: str = CATALOGUE_DETAIL_PREFIX) -> Column:
    """Registry detail-page URL for a trimmed id; NULL for a blank id."""
    trimmed = F.regexp_replace(col_(project_id), r"(?U)^\s+|\s+$", "")
    return F.when(has_value(project_id), F.concat(F.lit(prefix), trimmed))


@pandas_udf(StringType())
def html_unescape(s: pd.Series) -> pd.Series:
    """Decode HTML character references (Arrow-batched)."""
    return s.map(lambda v: None if v is None else _html.unescape(v))


def strip_markup(c: Column | str) -> Column:
    """Decode entities, replace every tag with a space, collapse white space."""
    return squish(F.regexp_replace(html_unescape(col_(c)), r"<[^>]*>", " "))


travel_by_value(__name__)
