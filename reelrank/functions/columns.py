"""Small column helpers for the dirty text fields of the raw tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it: Unicode separators, ASCII
# controls \t..\r, the information separators \x1c..\x1f and NEL \x85.
WHITESPACE_CLASS = r"[\s\p{Z}\x{1c}-\x{1f}\x{85}]"
_EDGE_WS = rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"

def empty_strings() -> Column:
    return F.array().cast("array<string>")


def trim_ws(c: Column) -> Column:
    """Remove leading and trailing Unicode white space; null stays null."""
    return F.regexp_replace(c, _EDGE_WS, "")


def split_genres(text: Column) -> Column:
    """Split pipe-joined genre text on every '|' with no trimming; null or '' gives []."""
    return F.when(text.isNull() | (text == ""), empty_strings()).otherwise(F.split(text, r"\|", -1))


def release_year(title: Column, default: int = 1999) -> Column:
    """Year from the four characters before the title's last one, else ``default``."""
    four = F.substring(title, -5, 4)
    return (
        F.when((F.length(title) >= 5) & four.rlike("^[0-9]{4}$"), four.try_cast("int"))
        .otherwise(F.lit(default))
        .cast("int")
    )


def round9(c: Column) -> Column:
    """Scores are compared after rounding to 9 places so summation order cannot flip ties."""
    return F.round(c, 9)
