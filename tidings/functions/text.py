"""Text expressions: choosing the post text and splitting it into words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.split() treats as whitespace: U+0009-000D,
# U+001C-0020, U+0085, U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F,
# U+205F and U+3000.  Java's \s covers only a few of them.
WHITESPACE_RUN = (
    r"[\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+"
)

# Characters cut from the end of a hashtag.
HASHTAG_TRAILING = r"""[.,:;!?)"']+$"""


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_text(extended: Column | str = "extended_tweet.full_text", text: Column | str = "text") -> Column:
    """The extended text when present (an empty string still wins), else the text."""
    return F.coalesce(_col(extended), _col(text))


def pieces(text: Column | str) -> Column:
    """Array of the non-empty runs of non-whitespace in ``text`` (original case)."""
    parts = F.split(_col(text), WHITESPACE_RUN)
    return F.filter(parts, lambda p: p != F.lit(""))


def words(text: Column | str) -> Column:
    """Array of lower-cased words; punctuation stays attached.  Null text gives
    an empty array, so a post without text yields no words and no error."""
    return F.coalesce(F.transform(pieces(text), lambda p: F.lower(p)), F.array().cast("array<string>"))


def hashtags(text: Column | str) -> Column:
    """Lower-cased hashtags of a text: pieces starting with '#', trailing
    punctuation cut, a bare '#' dropped.  Repeats are kept."""
    tags = F.transform(
        F.filter(pieces(text), lambda p: p.startswith("#")),
        lambda p: F.regexp_replace(F.lower(p), HASHTAG_TRAILING, ""),
    )
    return F.coalesce(F.filter(tags, lambda t: F.length(t) > 1), F.array().cast("array<string>"))


def mention_handles(text: Column | str) -> Column:
    """Lower-cased handles of pieces that start with '@' and a handle character."""
    found = F.filter(pieces(text), lambda p: p.rlike(r"^@[A-Za-z0-9_]"))
    handles = F.transform(found, lambda p: F.lower(F.regexp_extract(p, r"^@([A-Za-z0-9_]+)", 1)))
    return F.coalesce(handles, F.array().cast("array<string>"))


def strip_retweet_prefix(text: Column | str) -> Column:
    """Remove a leading 'RT @name:' from a text."""
    return F.regexp_replace(_col(text), r"^RT @[A-Za-z0-9_]+:", "")
