"""Keyword tagging of free text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words whose presence marks a tweet as positive; matched as case-sensitive
# substrings, so "uncool" and "not great" count and "Cool" does not.
POSITIVE_WORDS = ("cool", "great")


def contains_word(text: Column, word: str) -> Column:
    """True when ``text`` holds ``word`` as a case-sensitive substring."""
    return F.coalesce(F.contains(text, F.lit(word)), F.lit(False))


def contains_any(text: Column, words: Sequence[str] = POSITIVE_WORDS) -> Column:
    """True when ``text`` holds any of ``words``; stops at the first hit."""
    cond = F.lit(False)
    for w in words:
        cond = cond | contains_word(text, w)
    return cond
