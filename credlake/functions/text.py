"""Text cleanup on columns: white space, blanks, mojibake repair, snake case."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space plus the file, group, record and unit separators 0x1c-0x1f,
# which str.split() also treats as white space.
_WS = r"(?U)[\s\x{1c}-\x{1f}]+"

# Characters that betray UTF-8 bytes decoded as Latin-1.
_MOJIBAKE_MARKERS = "[ÃÂâ\u0080\u0093\u0094]"
# Two broken dash sequences that are replaced by a plain hyphen before repair.
_BROKEN_DASH = "�\u0080[\u0093\u0094]"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def squish(c: Column | str) -> Column:
    """Collapse runs of Unicode white space to one space and trim."""
    return F.trim(F.regexp_replace(col_(c), _WS, " "))


def blank_to_null(c: Column | str) -> Column:
    """The empty string becomes NULL; text of only spaces is kept."""
    c = col_(c)
    return F.when(c != F.lit(""), c)


def is_blank(c: Column | str) -> Column:
    """NULL or the empty string."""
    c = col_(c)
    return c.isNull() | (c == F.lit(""))


def has_value(c: Column | str) -> Column:
    """True when the value is not blank after trimming white space."""
    return F.coalesce(squish(c) != F.lit(""), F.lit(False))


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(col_(c), f"^{_WS}|{_WS}$", "")


def normalize_text(c: Column | str) -> Column:
    """Trimmed, lower-cased text for matching; NULL stays NULL."""
    return F.lower(strip_ws(c))


def _latin1_as_utf8(c: Column) -> Column:
    """Re-read the Latin-1 bytes of the text as UTF-8; NULL when that fails."""
    return F.when(
        c.rlike(r"^[\x{0}-\x{ff}]*$"),
        F.try_validate_utf8(F.encode(c, "ISO-8859-1").cast("string")),
    )


def repair_text(c: Column | str) -> Column:
    """Squish, then undo double-encoded UTF-8 (at most twice), then U+FFFD becomes '-'."""
    t = F.regexp_replace(squish(c), _BROKEN_DASH, "-")
    suspicious = t.rlike(_MOJIBAKE_MARKERS)
    once = F.when(suspicious, F.coalesce(_latin1_as_utf8(t), t)).otherwise(t)
    twice = F.when(suspicious, F.coalesce(_latin1_as_utf8(once), once)).otherwise(once)
    return F.regexp_replace(twice, "�", "-")


def clean_country(c: Column | str) -> Column:
    """Repaired text without leading non-letters such as a flag emoji."""
    return squish(F.regexp_replace(repair_text(c), r"^\P{L}+", ""))


def company_key(name: Column | str) -> Column:
    """A company's name without regard to case, white space and double encoding; null if there is none."""
    key = F.lower(repair_text(name))
    return F.when(~key.isin("", "n/a"), key)


def country_key(country: Column | str) -> Column:
    """A country's name without flags, case and repeated white space."""
    return F.lower(squish(F.regexp_replace(col_(country), r"^\P{L}+", "")))


def snake_case(c: Column | str) -> Column:
    """Lower-case; runs outside a-z0-9 become '_'; outer '_' stripped."""
    return F.regexp_replace(F.regexp_replace(F.lower(col_(c)), "[^a-z0-9]+", "_"), "^_+|_+$", "")


def snake_name(name: str) -> str:
    """The same rule as snake_case, for column names."""
    import re

    return re.sub(r"^_+|_+$", "", re.sub(r"[^a-z0-9]+", "_", name.lower()))


def contains_literal(c: Column | str, needle: str) -> Column:
    """Case-insensitive literal substring test; the needle is already lower-cased."""
    return F.lower(col_(c).cast("string")).contains(F.lit(needle))
