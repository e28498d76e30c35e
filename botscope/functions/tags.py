"""Hashtag and cashtag extraction.

A tag is '#' or '$' followed by letters, digits or underscores, and must not be
glued to a preceding letter, digit or underscore ('a#btc' is not a tag).  Text is
lower-cased first, so '#BTC' and '$btc' are the same tag 'btc'.  Fullwidth '＃'
is not a tag marker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tag pattern: a start of text or a non-word character, a '#' or '$' marker, then
# the tag body (Unicode letters, digits and underscore) as group 1.
TAG_PATTERN = r"(?:^|[^\p{L}\p{N}_])[#$]([\p{L}\p{N}_]+)"


def tag_series(text: Column | str) -> Column:
    """All lower-cased tags of a post text in text order, repeats kept; NULL for NULL text."""
    return F.regexp_extract_all(F.lower(F.col(text) if isinstance(text, str) else text), F.lit(TAG_PATTERN), 1)


def post_tags(text: Column | str) -> Column:
    """Distinct lower-cased tags of a post text, as an array (empty for NULL text)."""
    return F.coalesce(F.array_distinct(tag_series(text)), F.array().cast("array<string>"))
