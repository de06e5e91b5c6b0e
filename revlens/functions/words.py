"""Word extraction for word-frequency reports.

A word is a maximal run of ASCII letters, digits and underscore, lower-cased, so
``café`` gives ``caf`` and ``don't`` gives ``don`` and ``t``. Word reports also
count one empty-string word for a text that is empty, or that starts with any
other character and contains a word; this is what replacing every non-word run
by a space and splitting on single spaces produces, and the reports keep it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from revlens.config import POSITIVE_ABOVE

WORD_PATTERN = "[A-Za-z0-9_]+"


def review_words(text: Column | str, keep_empty: bool = True) -> Column:
    """Array of the words of ``text`` in order, not yet lower-cased.

    Words are ASCII-only, so lower-casing after extraction (per exploded word)
    is exact; lower-casing the whole text first would let non-ASCII letters such
    as the Kelvin sign turn into ASCII ones.
    """
    text = F.col(text) if isinstance(text, str) else text
    words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    if not keep_empty:
        return words
    leading_gap = (text == "") | (text.rlike("^[^A-Za-z0-9_]") & text.rlike(WORD_PATTERN))
    return F.when(leading_gap, F.concat(F.array(F.lit("")), words)).otherwise(words)


def sentiment_of(stars: Column | str, above: float = POSITIVE_ABOVE) -> Column:
    """'positive' for stars above the cut-off, 'negative' otherwise, null for null stars."""
    stars = F.col(stars) if isinstance(stars, str) else stars
    return F.when(stars > above, F.lit("positive")).when(stars <= above, F.lit("negative"))
