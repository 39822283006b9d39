"""Word tokens of free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word characters: ASCII letters, digits and underscore; anything else separates.
NON_WORD = r"[^A-Za-z0-9_]+"


def words(text: Column, pattern: str = NON_WORD) -> Column:
    """Lower-cased words of ``text`` (empty tokens dropped; NULL text gives none)."""
    tokens = F.split(F.coalesce(text, F.lit("")), pattern)
    return F.transform(F.filter(tokens, lambda t: t != F.lit("")), lambda t: F.lower(t))
