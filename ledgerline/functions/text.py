"""Column expressions for blanks, whitespace, missing-value tokens and lenient numbers.

All are built-in Spark expressions (regular expressions and casts), so they stay
inside whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace as Python's str.isspace() defines it: U+0009-U+000D, U+001C-U+0020,
# U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WHITESPACE_CLASS = r"[\t-\r\x1c-\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"

BLANK_PATTERN = r"\A" + WHITESPACE_CLASS + r"*\z"
EDGE_WHITESPACE_PATTERN = r"\A" + WHITESPACE_CLASS + r"+|" + WHITESPACE_CLASS + r"+\z"

# A lenient number: optional sign, digits with an optional fraction (or a fraction alone),
# optional exponent; or inf / infinity in any case. Spaces and tabs may surround it.
NUMBER_PATTERN = r"\A[ \t]*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf|infinity))[ \t]*\z"

# Text that CSV readers in the pandas tradition treat as missing (its default NA tokens).
NULL_TOKENS: tuple[str, ...] = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str) -> Column:
    """True for null, empty or whitespace-only text; never null itself."""
    c = _col(c)
    return F.coalesce(c.isNull() | c.rlike(BLANK_PATTERN), F.lit(True))


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace, keeping inner text and case."""
    return F.regexp_replace(_col(c), EDGE_WHITESPACE_PATTERN, "")


def null_if_token(c: Column | str, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """Null where the text is one of ``tokens`` (compared exactly), else the text."""
    c = _col(c)
    return F.when(~c.isin(*tokens), c)


def to_number(c: Column | str) -> Column:
    """Lenient text-to-double parse: unparseable text gives null instead of failing."""
    c = _col(c)
    trimmed = F.regexp_replace(c, r"\A[ \t]+|[ \t]+\z", "")
    return F.when(c.rlike(NUMBER_PATTERN), trimmed.try_cast("double"))
