"""Shared text helpers that keep word splitting, line splitting and lowercasing consistent across operators."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count, sha2, split, translate

# Words are delimited by ASCII whitespace only, matching ``bytes.split``.
WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: str | Column) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def word_count(text: str | Column) -> Column:
    """Count the words in ``text``, returning 0 for null."""
    return regexp_count(null_to_empty(text), lit(WORD_PATTERN)).cast("long")


def split_lines(text: str | Column) -> Column:
    """Split ``text`` on line feeds. Null or empty text yields a single empty line."""
    return split(null_to_empty(text), "\n")


def sha256_hex(text: str | Column) -> Column:
    """Return the SHA-256 digest of the UTF-8 encoded text as lowercase hex."""
    return sha2(text, 256)
