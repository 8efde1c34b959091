"""Text expressions: Unicode-aware trimming, labels, symbol lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space of any kind: spaces, tabs, no-break and other Unicode spaces.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(x: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (Spark's ``trim`` only strips spaces)."""
    return F.regexp_replace(_col(x), _EDGE_SPACE, "")


def blank_to_null(x: Column | str) -> Column:
    """Trimmed text, NULL when empty."""
    t = trim_ws(x)
    return F.when(t != "", t)


def empty_to_null(x: Column | str) -> Column:
    """NULL for empty text; the text is not trimmed."""
    x = _col(x)
    return F.when(x != "", x)


def analyst_label(key: Column | str) -> Column:
    """'strong_buy' -> 'Strong Buy'; empty or NULL keys give NULL; 'none' gives 'None'."""
    key = empty_to_null(key)
    return F.initcap(F.regexp_replace(key, "_", " "))


def symbol_list(text: str | None) -> list[str]:
    """Split a comma-separated list, trim items, drop blanks, keep first occurrences."""
    out: list[str] = []
    for item in (text or "").split(","):
        item = item.strip()
        if item and item not in out:
            out.append(item)
    return out
