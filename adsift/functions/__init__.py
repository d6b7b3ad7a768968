"""Column expressions shared by the jobs; all run inside the JVM."""
from adsift.functions.text import (
    dice,
    param_keys,
    query_terms,
    space_pieces,
    text_lines,
    trailing_trimmed_pieces,
)
from adsift.functions.times import parse_click_time, utc_date

__all__ = [
    "dice",
    "param_keys",
    "parse_click_time",
    "query_terms",
    "space_pieces",
    "text_lines",
    "trailing_trimmed_pieces",
    "utc_date",
]
