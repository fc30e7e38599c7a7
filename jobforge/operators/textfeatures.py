"""Word features of posting text, computed with built-in expressions.

Latin words keep ``+``, ``#`` and ``.`` inside them (``c++``, ``c#``,
``node.js``); Chinese text, which has no spaces, is cut into overlapping
two-character pieces, the usual stand-in for a word segmenter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LATIN_WORD = r"[a-z][a-z0-9+#.]*[a-z0-9+#]|[a-z]"
HAN_BIGRAM = r"(?=(\p{IsHan}{2}))"


def text_tokens(text: Column) -> Column:
    """Distinct lower-case tokens of a text: Latin words and Chinese character pairs ([] for null)."""
    low = F.lower(F.coalesce(text, F.lit("")))
    words = F.regexp_extract_all(low, F.lit(LATIN_WORD), 0)
    pairs = F.regexp_extract_all(low, F.lit(HAN_BIGRAM), 1)
    return F.array_distinct(F.concat(words, pairs))
