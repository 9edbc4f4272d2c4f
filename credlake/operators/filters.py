"""Explorer filters: facet membership and literal text search."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def facet_filter(df: DataFrame, column: str, values: Iterable[str] | None) -> DataFrame:
    """Exact, case-sensitive membership; an empty selection or unknown column keeps all rows."""
    values = [v for v in (values or [])]
    if not values or column not in df.columns:
        return df
    return df.where(F.col(column).isin(values))


def text_search(df: DataFrame, columns: Iterable[str], query: str | None) -> DataFrame:
    """Rows where any one listed column contains the trimmed, lower-cased query literally."""
    q = (query or "").strip().lower()
    cols = [c for c in columns if c in df.columns]
    if not q or not cols:
        return df
    cond = None
    for c in cols:
        hit = F.coalesce(F.lower(F.col(c).cast("string")).contains(F.lit(q)), F.lit(False))
        cond = hit if cond is None else (cond | hit)
    return df.where(cond)


def explore(
    df: DataFrame,
    search_columns: Iterable[str],
    query: str | None = None,
    facets: Mapping[str, Iterable[str]] | None = None,
    facet_columns: Iterable[str] | None = None,
) -> DataFrame:
    """Text search AND every facet selection; facets outside ``facet_columns`` are ignored."""
    out = text_search(df, search_columns, query)
    allowed = set(facet_columns) if facet_columns is not None else None
    for column, values in (facets or {}).items():
        if allowed is not None and column not in allowed:
            continue
        out = facet_filter(out, column, values)
    return out


def non_blank(df: DataFrame, column: str) -> DataFrame:
    """Rows whose value is neither NULL nor the empty string."""
    return df.where(F.col(column).isNotNull() & (F.col(column) != ""))
