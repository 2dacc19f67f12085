"""Text expressions: Unicode-aware tokens, field cleaning, keys and numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters (ideographic and no-break spaces included),
# written as a regex character-class body that Java and RE2 both accept.
WHITE_SPACE_CLASS = (
    "\\t\\n\\x0B\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}"
)
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
TOKEN_PATTERN = f"[^{WHITE_SPACE_CLASS}]+"


def tokens(col: Column | str) -> Column:
    """Maximal runs of non-white-space characters; null for null input."""
    return F.regexp_extract_all(_c(col), F.lit(TOKEN_PATTERN), 0)


def nth_token(col: Column | str, n: int) -> Column:
    """The n-th (0-based) token, or null when there are fewer tokens."""
    return F.get(tokens(col), n)


def first_token(col: Column | str) -> Column:
    """The first token, null for null, empty or blank text."""
    return nth_token(col, 0)


def clean_text(col: Column | str) -> Column:
    """Comma becomes a space, double quote is removed, empty becomes null."""
    cleaned = F.translate(_c(col), ',"', " ")
    return F.when(cleaned == "", F.lit(None).cast("string")).otherwise(cleaned)


def strip_hyphens(col: Column | str) -> Column:
    """The venue key: the venue id with every hyphen-minus removed."""
    return F.translate(_c(col), "-", "")


def strip_white_space(col: Column | str) -> Column:
    """Text without white space at its ends, Unicode's included."""
    return F.regexp_replace(_c(col), f"^[{WHITE_SPACE_CLASS}]+|[{WHITE_SPACE_CLASS}]+$", "")


def parse_decimal(col: Column | str) -> Column:
    """Text read as a finite decimal number, white space around it aside; anything else is null (never an error).

    The pattern keeps out what only Java reads as a number, such as ``10d`` or ``0x1p3``.
    """
    text = _c(col)
    bare = strip_white_space(text)
    # Nearly all numbers are plain digits, for which no pattern has to be tried.
    plain = F.translate(text, "0123456789.", "") == ""
    value = F.when(plain, text.try_cast("double")).otherwise(F.when(bare.rlike(DECIMAL_PATTERN), bare).try_cast("double"))
    return F.when(F.isnan(value) | (F.abs(value) == float("inf")), F.lit(None)).otherwise(value)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
