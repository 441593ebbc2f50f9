"""Strict parsers for timestamps, numbers, CSV fields and JSON in string columns. Malformed values become null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    concat_ws,
    get,
    length,
    lit,
    md5,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    substring,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from wattloom.functions.projection import let

_TIMESTAMP_PATTERN = (
    r"\A((?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?)(?:Z|[+-]\d\d:\d\d)?\z"
)
_NUMBER_PATTERN = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
# Matches a field and its trailing comma. The group captures the quoted content, or the whole field if unquoted.
_CSV_FIELD_PATTERN = r'"?((?<=")(?:[^"]++|"")*+(?=",)|(?<!")[^,]*+)"?,'
_END_OF_DOCUMENT = "wattloom:end-of-document"
# Matches a JSON string including its quotes, or the text between two strings.
_JSON_TOKEN_PATTERN = r'(?s)("(?:[^"\\]++|\\.)*+"?|[^"]++)'
_MAX_JSON_STRING_LENGTH = 20_000_000


def parse_time(text: Column) -> Column:
    """Parse an ISO timestamp as wall-clock time. Any UTC offset is dropped without conversion."""
    return get(regexp_extract_all(text, lit(_TIMESTAMP_PATTERN)), 0).try_cast(
        "timestamp_ntz"
    )


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number. Unlike a cast, this rejects ``NaN``, ``inf``, ``3.1f`` and ``1e999``."""
    number = text.try_cast("double")
    return when(text.rlike(_NUMBER_PATTERN) & (F.abs(number) < float("inf")), number)


def split_cells(line: Column) -> Column:
    """Split a CSV line into fields and strip their enclosing quotes. Escaped quotes inside a field stay doubled."""
    return regexp_extract_all(concat(line, lit(",")), lit(_CSV_FIELD_PATTERN))


def parse_json_object(text: Column) -> Column:
    """Parse the text into a variant if it is exactly one JSON object, otherwise return null.

    Spark's parser stops after the first value and ignores trailing content. To detect that, the text is parsed
    as the first element of an array whose second element must be the sentinel appended here.
    """

    def unwrap_if_valid(parsed_array: Column) -> Column:
        has_sentinel = (
            try_variant_get(parsed_array, "$[1]", "string") == _END_OF_DOCUMENT
        )
        return when(has_sentinel, try_variant_get(parsed_array, "$[0]", "variant"))

    wrapped = concat(lit("["), text, lit(f',"{_END_OF_DOCUMENT}"]'))
    return when(text.rlike(r"\A\s*+\{"), let(try_parse_json(wrapped), unwrap_if_valid))


def blank_oversized_strings(text: Column) -> Column:
    """Replace JSON strings that exceed the length limit of Spark's parser with empty strings."""

    def blank_if_oversized(token: Column) -> Column:
        return when(
            token.startswith('"') & (length(token) > _MAX_JSON_STRING_LENGTH), '""'
        ).otherwise(token)

    tokens = transform(
        regexp_extract_all(text, lit(_JSON_TOKEN_PATTERN)), blank_if_oversized
    )
    return when(
        octet_length(text) > _MAX_JSON_STRING_LENGTH, array_join(tokens, "")
    ).otherwise(text)


def safe_folder_name(name: Column) -> Column:
    """Sanitize a folder name. Simple identifiers are unchanged; other names get a hash suffix to avoid collisions."""
    slug = substring(regexp_replace(name, "[^A-Za-z0-9]+", "_"), 1, 32)
    return when(name.rlike(r"\A[A-Za-z][A-Za-z0-9_]{0,63}\z"), name).otherwise(
        concat_ws("-", slug, md5(name))
    )
