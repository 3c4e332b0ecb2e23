"""Column expressions for text. A word is a run of characters other than ASCII whitespace."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# In Java regexes, \s matches space and the characters from tab to carriage return.
WORD_PATTERN = r"\S+"
_WHITESPACE_PATTERN = r"\s+"
# Matches any whitespace run except a single space, which needs no replacement.
_IRREGULAR_WHITESPACE_PATTERN = r"\s(?:\s+|(?<! ))"


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    The optimiser inlines a plain column expression at every use, so inside a lambda it would be
    recomputed for each element.
    """
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def expand_struct(struct: Column) -> Column:
    """Expand ``struct`` into columns so that downstream filters on them do not recompute it."""
    return F.inline(F.array(struct))


def null_to_empty(text: Column) -> Column:
    return F.coalesce(text.cast("string"), F.lit(""))


def sanitize_utf8(text: Column) -> Column:
    """Apply ``null_to_empty`` and replace invalid UTF-8, for code that must decode the text."""
    return F.make_valid_utf8(null_to_empty(text))


def split_words(text: Column) -> Column:
    """Split the text into words, returning an empty array for null."""
    return F.array_remove(F.split(null_to_empty(text), _WHITESPACE_PATTERN), "")


def word_count(text: Column) -> Column:
    return F.size(split_words(text)).cast("long")


def collapse_whitespace(text: Column) -> Column:
    """Replace each whitespace run with a single space, treating null as empty."""
    return F.regexp_replace(null_to_empty(text), _IRREGULAR_WHITESPACE_PATTERN, " ")


def content_hash(text: Column) -> Column:
    """Return the 128-bit MD5 hash of the text, treating null as empty."""
    return F.unhex(F.md5(null_to_empty(text)))


def hash_text(text: Column) -> Column:
    """Return a SHA-256 join key for the text, treating null as empty.

    The key is non-nullable, so joins do not add a null filter that would hash each text again.
    """
    return F.coalesce(F.unhex(F.sha2(null_to_empty(text), 256)), F.lit(b""))
