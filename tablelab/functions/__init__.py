"""Column expressions shared by the jobs: parsing, tokenising, random draws."""

from tablelab.functions.parsing import (
    ASCII_SPACE_CLASS,
    is_decimal_number,
    is_integer,
    strip_ascii,
)
from tablelab.functions.text import (
    WHITE_SPACE_CLASS,
    base_name,
    space_tokens,
    whitespace_tokens,
)
from tablelab.functions.draws import uniform_draw

__all__ = [
    "ASCII_SPACE_CLASS",
    "WHITE_SPACE_CLASS",
    "base_name",
    "is_decimal_number",
    "is_integer",
    "space_tokens",
    "strip_ascii",
    "uniform_draw",
    "whitespace_tokens",
]
