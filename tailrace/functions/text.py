"""String helpers for trimming, null marker handling and tokenization."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import btrim, col, concat, lit, lower, regexp_replace, when

from tailrace.functions.columns import quoted
from tailrace.model import NULL_MARKER

_TRIM_CHARACTERS = "".join(map(chr, range(ord(" "), -1, -1)))

# Tokens consist of Unicode letters and digits.
TOKEN_CHARACTERS = r"\p{L}\p{Nd}"


def trimmed(text: Column) -> Column:
    """Strip leading and trailing spaces and control characters (up to U+0020)."""
    return btrim(text, lit(_TRIM_CHARACTERS))


def trim_columns(df: DataFrame) -> DataFrame:
    """Trim all string columns."""
    return df.withColumns(
        {
            name: trimmed(col(quoted(name)))
            for name, dtype in df.dtypes
            if dtype == "string"
        }
    )


def unless_null_marker(text: Column) -> Column:
    """Return null if the trimmed text equals the null marker, otherwise return the text unchanged."""
    is_null_marker = text.contains(NULL_MARKER) & (trimmed(text) == NULL_MARKER)
    return when(~is_null_marker, text)


def normalize_tokens(text: Column) -> Column:
    """Normalize text to lowercase tokens, each with exactly one space on either side."""
    padded = concat(lit(" "), text, lit(" "))
    return lower(regexp_replace(padded, f"[^{TOKEN_CHARACTERS}]+", " "))


def regex_literal(text: str) -> str:
    """Escape text for use as a literal in a Java regular expression."""
    return "".join(f"\\{char}" if char in string.punctuation else char for char in text)
