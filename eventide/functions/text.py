"""Leaderboard text: newline-ended page lists and console lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def newline_list(pages: Column | str) -> Column:
    """Join an array of page names, each followed by a newline."""
    arr = _col(pages)
    return F.concat(F.array_join(arr, "\n"), F.lit("\n"))


def split_entries(text: Column | str) -> Column:
    """Split newline-ended text into its entries.

    The piece after the final newline is not an entry; empty entries between
    newlines are kept. Null stays null.
    """
    t = _col(text)
    parts = F.split(t, "\n", -1)
    return F.slice(parts, 1, F.size(parts) - 1)


def console_line(industry: Column | str, window_start_ms: Column | str, pages: Column | str) -> Column:
    """``industry@windowStartMs=pages``, the line the read-back console prints."""
    return F.concat(_col(industry), F.lit("@"), _col(window_start_ms).cast("string"), F.lit("="), _col(pages))


def is_article(flags: Column | str) -> Column:
    """Case-sensitive substring test for ARTICLE; null flags never match."""
    f = _col(flags)
    return f.isNotNull() & f.contains("ARTICLE")
