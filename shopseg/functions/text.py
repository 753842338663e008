"""Column expressions for product names and embedding tokens.

All of them are built-in Spark SQL expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it: ASCII blanks and controls plus every
# Unicode separator, such as the full-width space U+3000.
_EDGE_SPACE = r"^[\s\p{Z}\x1c-\x1f\x85]+|[\s\p{Z}\x1c-\x1f\x85]+$"
# From the first opening bracket (ASCII, full-width or a bar) that has a later closing
# one, through the last closing bracket.
_BRACKETED = r"(?s)[(|（].*[)|）]"


def strip_edges(col: Column) -> Column:
    """Removes leading and trailing white space, full-width spaces included."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def strip_bracketed(col: Column) -> Column:
    """Deletes a bracketed remark such as ``(罐)`` or ``（儿童）`` from a family name."""
    return F.regexp_replace(col, _BRACKETED, "")


def brand_family_token(col: Column) -> Column:
    """Embedding token of a brand-family key: trimmed, with quotes and commas deleted."""
    return F.translate(strip_edges(col), "'\",", "")


def family_token(col: Column) -> Column:
    """Embedding token of a Chinese family name.

    Trimmed; single quotes, ASCII and full-width commas deleted; a doubled double quote
    is deleted while a lone double quote stays.
    """
    return F.translate(F.regexp_replace(strip_edges(col), '""', ""), "',，", "")


def non_empty(col: Column) -> Column:
    return col.isNotNull() & (col != "")
