"""Tokens, emoji and word-emoji pairing as column expressions.

Splitting follows the JDK's ``String.split(" ")``: only U+0020 separates tokens, leading and inner
empty tokens are kept, trailing empty tokens are dropped, an all-space text has no tokens and the
empty text has one empty token. Spark's ``split`` keeps trailing empties, so the text is right-trimmed
of spaces first and the all-space case is guarded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An emoji is one code point in the Supplementary Multilingual Plane block U+1F000..U+1FFFF.
# Symbols such as U+2764 (heavy heart) fall outside it; flags and skin tones split into code points.
EMOJI_PATTERN = r"[\x{1F000}-\x{1FFFF}]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text: Column | str) -> Column:
    """Array of tokens of ``text`` split at single spaces, JDK rules; null for null text."""
    t = _col(text)
    trimmed = F.rtrim(t)
    return F.when((trimmed == F.lit("")) & (t != F.lit("")), F.array().cast("array<string>")).otherwise(
        F.split(trimmed, " ")
    )


def emoji_occurrences(text: Column | str, pattern: str = EMOJI_PATTERN) -> Column:
    """Every emoji code point of ``text`` in order of appearance, repeats included."""
    return F.regexp_extract_all(_col(text), F.lit(pattern), 0)


def distinct_emoji(text: Column | str, pattern: str = EMOJI_PATTERN) -> Column:
    """Distinct emoji of ``text`` in order of first appearance."""
    return F.array_distinct(emoji_occurrences(text, pattern))


def has_emoji(text: Column | str, pattern: str = EMOJI_PATTERN) -> Column:
    """True when ``text`` holds at least one emoji; false for null text."""
    return F.coalesce(_col(text).rlike(pattern), F.lit(False))


def paired_emoji(emoji_list: Column | str) -> Column:
    """The emoji a post's words are paired with: the one whose first appearance is latest.

    ``emoji_list`` is the distinct emoji in first-seen order; the result is its last element, or null
    when the list is empty.
    """
    return F.try_element_at(_col(emoji_list), F.lit(-1))
