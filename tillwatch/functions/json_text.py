"""Strict JSON parsing for untrusted input.

``from_json`` is lenient by default: it accepts single quotes, ignores trailing content and returns
partial results for malformed documents. These functions parse the input as the first element of
an array that ends in a random sentinel unknown to producers. The sentinel is the second element
only if the input is exactly one JSON value, so validation needs no additional parse.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

_SENTINEL_KEY = f"seal_{secrets.token_hex(8)}"
_SENTINEL_OBJECT = f'{{"{_SENTINEL_KEY}":""}}'
_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def is_json(text: Column) -> Column:
    """Return whether ``text`` is exactly one valid JSON value of any type."""
    return _parse_with_sentinel(
        text, StringType(), lambda item: item == _SENTINEL_OBJECT
    ).isNotNull()


def json_members(text: Column) -> Column:
    """Parse a JSON object into a map of strings; null for any other input."""
    return _parse_with_sentinel(
        text, MapType(StringType(), StringType()), _has_sentinel
    )[0]


def parse_json_object(text: Column, schema: StructType) -> Column:
    """Parse a JSON object using ``schema``; null if it is malformed or does not match."""
    return _parse_with_sentinel(
        text, StructType([*schema]).add(_SENTINEL_KEY, StringType()), _has_sentinel
    )[0]


def _has_sentinel(item: Column) -> Column:
    return item[_SENTINEL_KEY].isNotNull()


def _parse_with_sentinel(
    text: Column, item_type: DataType, is_sentinel: Callable[[Column], Column]
) -> Column:
    """Return ``[parsed value, sentinel]``, or null unless ``text`` is exactly one valid value."""
    document = F.concat(
        F.lit(f'{{"{_SENTINEL_KEY}":['), text, F.lit(f",{_SENTINEL_OBJECT}]}}")
    )
    schema = (
        StructType()
        .add(_SENTINEL_KEY, ArrayType(item_type))
        .add("broken", StringType())
    )

    def extract_if_valid(parsed: Column) -> Column:
        items = parsed[_SENTINEL_KEY]
        is_single_value = (F.size(items) == 2) & is_sentinel(F.get(items, 1))
        return F.when(parsed["broken"].isNull() & is_single_value, items)

    # Bind the document to a lambda variable via a one-element array, so it is parsed only once.
    return F.transform(
        F.array(F.from_json(document, schema, _JSON_OPTIONS)), extract_if_valid
    )[0]
