"""Column expressions shared by batch and streaming jobs."""
from botscope.functions.tags import TAG_PATTERN, post_tags
from botscope.functions.text import digit_count, presence_flag, text_length
from botscope.functions.times import (
    age_hours,
    follower_ratio,
    growth_rate,
    parse_api_time,
    parse_iso_time,
    parse_zoneless_time,
)

__all__ = [
    "TAG_PATTERN",
    "age_hours",
    "digit_count",
    "follower_ratio",
    "growth_rate",
    "parse_api_time",
    "parse_iso_time",
    "parse_zoneless_time",
    "post_tags",
    "presence_flag",
    "text_length",
]
