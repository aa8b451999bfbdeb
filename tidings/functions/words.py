"""Words of a post: lower-cased runs of Unicode word characters.

A word is a maximal run of Unicode letters, marks, decimal digits, letter
digits, connector punctuation (so ``_``) and the zero-width joiners U+200C and
U+200D, taken from ``lower(text)``. ``lower`` is Spark's locale-free full
Unicode lower-casing (``İ`` becomes ``i`` plus U+0307, a final ``Σ`` becomes
``ς``). Nothing is normalised or stemmed, so ``café`` written with a combining
accent stays a different word from the precomposed one. ``#``, ``@``, hyphens,
apostrophes, emoji and URL punctuation separate words; empty words never occur.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regular expression for one word (letters, marks, Nd, Nl, Pc, ZWNJ, ZWJ).
WORD_PATTERN = r"[\p{L}\p{M}\p{Nd}\p{Nl}\p{Pc}\x{200C}\x{200D}]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lower_text(text) -> Column:
    return F.lower(_col(text))


def words(text, lower: bool = True) -> Column:
    """Array of the words of ``text`` in order; null text gives null.

    With ``lower=False`` the text's own case is kept (used to split dictionary
    keys, where a capital must keep a key from ever matching).
    """
    t = _col(text)
    if lower:
        t = F.lower(t)
    return F.regexp_extract_all(t, F.lit(WORD_PATTERN), 0)
