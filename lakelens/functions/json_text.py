"""Strict JSON parsing for string columns."""

import json
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    schema_of_variant,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType

from lakelens.functions.arrays import bind

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
STRING_LITERAL_PATTERN = r'"(?:[^"\\]++|\\.)*+"'


def parse_json_object(
    text: Column, *fields: str, as_text: tuple[str, ...] = ()
) -> Column:
    """Parse `fields` into a struct of variants; return null unless the text is exactly one JSON object.

    Variants preserve the JSON type. Fields in `as_text` are returned as strings instead, which can hold values
    that a variant cannot represent.

    Spark's parser stops after the first value and ignores trailing content. To detect it, the text is wrapped in
    an array ending in a sentinel (the text's own hash), which the parser only reaches if there is no such content.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped_json = concat(lit("["), text, lit(',{"_seal":"'), sentinel, lit('"}]'))
    fields_ddl = "".join(f"`{name}` variant, " for name in fields) + "".join(
        f"`{name}` string, " for name in as_text
    )
    parsed = from_json(
        wrapped_json, f"array<struct<{fields_ddl}_seal string>>", STRICT_JSON_OPTIONS
    )
    return bind(
        parsed, lambda values: when(get(values, 1)["_seal"] == sentinel, get(values, 0))
    )


def is_json_object(text: Column) -> Column:
    """Check whether the text is exactly one valid JSON object, ignoring whitespace."""
    return parse_json_object(text).isNotNull()


def has_json_type(value: Column, data_type: DataType) -> Column:
    """Check whether a variant is missing, null or of `data_type` (string, bigint or an array of either)."""
    null_array_types = ["ARRAY<VOID>"] if isinstance(data_type, ArrayType) else []
    return value.isNull() | schema_of_variant(value).isin(
        data_type.simpleString().upper(), "VOID", *null_array_types
    )


def extract_raw_json(text: Column, *path: str) -> Column:
    """Extract the value at `path` verbatim from valid JSON, or null if missing. Duplicate keys use the last value.

    Spark's built-in extractors re-serialise the value, which loses precision on long numbers.
    """

    @arrow_udf("string")
    def extract(texts: pa.Array) -> pa.Array:
        values = texts.to_pylist()
        for key in path:
            values = [value and _members(value).get(key) for value in values]
        return pa.array(values, pa.string())

    return extract(text)


def _members(text: str) -> dict[str, str]:
    decode = json.JSONDecoder(parse_int=str, parse_float=str).raw_decode
    match_sep = re.compile(r"\s*[{:,]?\s*").match
    members, pos = {}, match_sep(text).end()
    while text.lstrip().startswith("{") and text[pos] != "}":
        key, pos = decode(text, pos)
        start = match_sep(text, pos).end()
        _, end = decode(text, start)
        members[key], pos = text[start:end], match_sep(text, end).end()
    return members


def json_string(value: Column) -> Column:
    """Return the variant's value if it is a JSON string, otherwise null."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def json_integer(value: Column) -> Column:
    """Return the variant's value if it is a JSON integer that fits in 64 bits, otherwise null."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def respaced(text: Column) -> Column:
    """Reformat valid JSON with one space after each comma and colon and no other whitespace outside strings."""
    minified = regexp_replace(text, rf"({STRING_LITERAL_PATTERN})|\s+", "$1")
    return regexp_replace(
        minified, rf'\G(?:{STRING_LITERAL_PATTERN}|[^",:]++)*+[,:]', "$0 "
    )
