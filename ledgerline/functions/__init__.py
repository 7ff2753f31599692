"""Column-level functions: text rendering, blanks, null tokens and lenient numbers."""

from ledgerline.functions.render import as_text, decimal_text, integer_text, long_text, timestamp_text
from ledgerline.functions.text import (
    NULL_TOKENS,
    is_blank,
    null_if_token,
    strip_whitespace,
    to_number,
)

__all__ = [
    "NULL_TOKENS",
    "as_text",
    "decimal_text",
    "integer_text",
    "is_blank",
    "long_text",
    "null_if_token",
    "strip_whitespace",
    "timestamp_text",
    "to_number",
]
