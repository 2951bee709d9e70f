"""Column expressions for parsing JSON and CSV documents into records."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    forall,
    from_json,
    get,
    isnotnull,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    struct,
    to_json,
    transform,
    when,
)

from aerolag.functions.text import strip

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# The end-of-document sentinel is random so that a sender cannot spoof it.
_END_SENTINEL = uuid.uuid4().hex

# Possessive quantifiers keep the regex engine from recursing on long files.
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"?+)?+[^,\r\n]*+'
_CSV_LINE_PATTERN = rf"(?=[^\r\n]){_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+"


def parse_json_records(document: Column, fields: Iterable[str]) -> Column:
    """Parse a JSON array of objects, or a single object, into an array of structs with string fields.

    Any other document yields null, even if it starts with valid JSON. Fields are read as strings so
    that one malformed value does not invalidate the whole document.
    """
    return _parse_json_strict(document, list(fields), "string")


def parse_flat_json_records(document: Column, fields: Sequence[str]) -> Column:
    """Parse like ``parse_json_records``, but null out nested fields and keep their JSON in ``nested_values``."""

    def classify_fields(record: Column) -> Column:
        return transform(array(*[record[name] for name in fields]), classify_value)

    def classify_value(value: Column) -> Column:
        is_nested = to_json(value).rlike(r"\A[\[{]")
        text = when(~is_nested, value.try_cast("string"))
        return struct(text.alias("text"), when(is_nested, value).alias("nested"))

    def build_record(values: Column) -> Column:
        string_fields = [values[i]["text"].alias(name) for i, name in enumerate(fields)]
        return struct(
            *string_fields,
            to_json(F.filter(values["nested"], isnotnull)).alias("nested_values"),
        )

    # Only VARIANT distinguishes an object from a JSON-like string. It is slower, so use it only if nesting is possible.
    records = transform(
        transform(_parse_json_strict(document, fields, "variant"), classify_fields),
        build_record,
    )
    return when(document.rlike(r":\s*+[\[{]"), records).otherwise(
        parse_json_records(document, [*fields, "nested_values"])
    )


def split_csv_lines(document: Column) -> Column:
    """Split a CSV document into non-blank lines, preserving line breaks inside quoted fields."""
    return F.filter(
        regexp_extract_all(document, lit(_CSV_LINE_PATTERN), 0),
        lambda line: line.rlike(r"\S"),
    )


def csv_cells(line: Column) -> Column:
    """Split a CSV line into cells and unquote them."""

    def unquote(cell: Column) -> Column:
        inner = regexp_replace(cell, r'\A"((?:[^"]++|"")*+)"?', "$1")
        return when(
            cell.startswith('"'), replace(inner, lit('""'), lit('"'))
        ).otherwise(cell)

    cells = regexp_extract_all(
        concat(lit(","), line), lit(f",({_CSV_FIELD_PATTERN})"), 1
    )
    return transform(cells, unquote)


def parse_csv_header(line: Column) -> Column:
    """Parse a header into trimmed, lowercase column names, replacing each whitespace run with an underscore."""
    return transform(
        csv_cells(line),
        lambda name: regexp_replace(lower(strip(name)), r"(?U)\s+", "_"),
    )


def _parse_json_strict(
    document: Column, fields: Sequence[str], field_type: str
) -> Column:
    is_object = ~document.startswith("[") & document.rlike(r"\A\s*\{")
    # from_json stops after the first value. Append a sentinel that is only reached if there is no trailing content.
    suffix = f",{json.dumps([{fields[0]: _END_SENTINEL}])}]"
    wrapped = when(is_object, concat(lit("[["), document, lit(f"]{suffix}"))).otherwise(
        concat(lit("["), document, lit(suffix))
    )

    def validate_and_unwrap(wrapper: Column) -> Column:
        records = get(wrapper, 0)
        sentinel = get(get(wrapper, 1), 0)[fields[0]].try_cast("string")
        is_complete = (
            (size(wrapper) == 2)
            & (sentinel == _END_SENTINEL)
            & ((size(records) == 1) | ~is_object)
        )
        return when(is_complete & forall(records, isnotnull), records)

    fields_ddl = ", ".join(f"`{name}`: {field_type}" for name in fields)
    parsed = from_json(
        wrapped, f"array<array<struct<{fields_ddl}>>>", _STRICT_JSON_OPTIONS
    )
    # Bind the result to a lambda variable so the JSON is parsed once, however often it is referenced.
    return get(transform(array(parsed), validate_and_unwrap), 0)
