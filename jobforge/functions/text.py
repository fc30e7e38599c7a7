"""Text normalisation expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it: Unicode White_Space plus the
# four ASCII separator controls U+001C..U+001F.
WS_CLASS = r"[\s\x{1C}-\x{1F}]"
_TRIM = r"(?U)^" + WS_CLASS + r"+|" + WS_CLASS + r"+$"

# Line boundaries as Python's str.splitlines() sees them.
LINE_BREAK = r"\r\n|[\n\x{0B}\x{0C}\r\x{1C}\x{1D}\x{1E}\x{85}\x{2028}\x{2029}]"


def utrim(col: Column) -> Column:
    """Remove leading and trailing Unicode white space (U+3000 and tabs included)."""
    return F.regexp_replace(col, _TRIM, "")


def collapse_ws(col: Column) -> Column:
    """Collapse every run of Unicode white space into one ASCII space."""
    return F.regexp_replace(col, r"(?U)\s+", " ")


def split_lines(col: Column) -> Column:
    """Split text into lines at any Unicode line break (null -> null)."""
    return F.split(col, LINE_BREAK)


def clean_lines(col: Column) -> Column:
    """Trim each line, drop empty lines and a leading heading '职位介绍', join with line feeds."""
    lines = F.filter(F.transform(split_lines(F.coalesce(col, F.lit(""))), utrim), lambda x: x != "")
    dropped = F.when(F.get(lines, 0) == "职位介绍", F.slice(lines, 2, 1 << 30)).otherwise(lines)
    return F.array_join(F.coalesce(dropped, F.array()), "\n")


def json_string_literal(col: Column) -> Column:
    """The JSON string literal of a text value, quotes included."""
    js = F.to_json(F.array(col))
    return js.substr(F.lit(2), F.length(js) - 2)


def contains_any(col: Column, needles: list[str]) -> Column:
    """True when any of the plain substrings occurs (false for null text)."""
    cond = F.lit(False)
    for needle in needles:
        cond = cond | F.coalesce(col.contains(needle), F.lit(False))
    return cond


# The same white space class for SQL engines whose regular expressions know
# only ASCII ``\s`` (used by the equivalent SQL kept beside the queries).
SQL_WS_CLASS = r"[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def sql_trim(expr: str) -> str:
    """SQL text trimming Unicode white space from ``expr`` (regexp_replace with the 'g' flag)."""
    return f"regexp_replace({expr}, '^{SQL_WS_CLASS}+|{SQL_WS_CLASS}+$', '', 'g')"
