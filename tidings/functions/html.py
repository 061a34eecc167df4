"""Text of classed ``div`` elements in saved HTML pages, with regular
expressions evaluated on the JVM (the pages are not XML, so ``xpath`` fails).

Limits: a ``div`` nested inside the matched ``div`` ends the match early,
attribute values must be quoted, and only the ``&nbsp;`` entity is decoded.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Blocks whose content is never page text.
_HIDDEN_BLOCKS = r"(?is)<!--.*?-->|<script\b.*?</script\s*>|<style\b.*?</style\s*>"
_TAG = r"<[^>]*>"
_SPACES = r"[\s\x{a0}]+"


def _element_pattern(tag: str, css_class: str) -> str:
    t = re.escape(tag)
    c = re.escape(css_class)
    # tag and attribute names in any case; the class (in single or double quotes) holds the exact token
    return (
        rf"(?s)<(?i:{t})\b[^>]*?\s(?i:class)\s*=\s*(?:\"(?:[^\"]*\s)?{c}(?:\s[^\"]*)?\"|'(?:[^']*\s)?{c}(?:\s[^']*)?')"
        rf"[^>]*>(.*?)</(?i:{t})\s*>"
    )


def element_texts(html: Column | str, tag: str = "div", css_class: str = "date") -> Column:
    """Array of the texts of ``<tag class="... css_class ...">`` elements,
    outside comments, scripts and styles: inner markup removed, ``&nbsp;`` read
    as a space, whitespace collapsed and trimmed."""
    h = F.col(html) if isinstance(html, str) else html
    visible = F.regexp_replace(h, _HIDDEN_BLOCKS, " ")
    inner = F.regexp_extract_all(visible, F.lit(_element_pattern(tag, css_class)), 1)

    def clean(x: Column) -> Column:
        no_tags = F.regexp_replace(x, _TAG, "")
        spaced = F.regexp_replace(no_tags, r"(?i)&nbsp;", " ")
        return F.trim(F.regexp_replace(spaced, _SPACES, " "))

    return F.transform(inner, clean)
