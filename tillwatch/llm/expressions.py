"""Column expressions on text that need no Python on the executors."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _token_pattern(separators: str) -> str:
    # Java looks listed characters up in a table, but tries ranges of them one after the other.
    return "[^" + "".join(f"\\x{ord(character):02x}" for character in separators) + "]+"


# What a word is: anything between ASCII white space, or between ASCII characters other than
# letters and digits.
WHITESPACE_WORD_PATTERN = _token_pattern(string.whitespace)
ALPHANUMERIC_WORD_PATTERN = _token_pattern(
    "".join(c for c in map(chr, range(128)) if not c.isalnum())
)


def extract_words(text: Column, word: str = WHITESPACE_WORD_PATTERN) -> Column:
    """The words of a text as an array; none for a null."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(word), 0)


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other letter as it is."""
    by_table = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        by_table
    )


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, even if every element of an array uses it."""
    return F.transform(F.array(value), lambda bound: use(bound))[0]
