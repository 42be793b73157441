"""Strict, lossless parsing of loosely typed JSON that runs entirely in the JVM.

`from_json` alone is too lenient for amounts and ids. It ignores trailing text, reads `1.50` as
`1.5`, and cannot distinguish null from a missing field or an object from a string that looks like
one. To avoid this, every scalar is first encoded as a string that preserves its type and literal:

    "Ana"  becomes  ":Ana"        1.50  becomes  "1.50:"        null  becomes  "null:"

Spark's parser then validates the structure and decodes escapes. `parse_object` and `parse_array`
return these *marked values*, which the other functions read. A missing field is SQL null.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    map_keys,
    map_values,
    regexp_extract,
    regexp_replace,
    reverse,
    size,
    struct,
    substr,
    substring_index,
    to_json,
    transform,
    try_element_at,
    when,
)

_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
_BARE_VALUE = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+|true|false|null"
_SCALAR = rf'(?s)"({_STRING_BODY})"?|({_BARE_VALUE})(?!\s*+:)'
_MARKED_SCALAR = rf'(?s)"([^":]++):"|("):({_STRING_BODY}")'

_MEMBERS = "map<string,string>"
_READ_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def parse_object(text: Column) -> Column:
    """Parse exactly one JSON object into a map of its members; null for any other input."""
    return _parse_document(text, _MEMBERS, end_marker='{"end":"end"}', end_key="end")


def parse_array(text: Column) -> Column:
    """Parse exactly one JSON array into its marked elements; null for any other input."""
    return _parse_document(text, "array<string>", end_marker='["end"]', end_key=1)


def _parse_document(
    text: Column, schema: str, end_marker: str, end_key: str | int
) -> Column:
    # The end marker must parse as the second of two documents, which rules out trailing text.
    # The input cannot forge it, because every input string contains a colon after marking.
    marked = regexp_replace(text, _SCALAR, '"$2:$1"')
    wrapped = concat(lit('{"documents":['), marked, lit(f",{end_marker}]}}"))
    parsed = from_json(
        wrapped, f"documents array<{schema}>, corrupt string", _READ_OPTIONS
    )

    def extract_document(envelope: Column) -> Column:
        documents = envelope["documents"]
        has_end_marker = try_element_at(get(documents, 1), lit(end_key)) == "end"
        return when(envelope["corrupt"].isNull() & has_end_marker, get(documents, 0))

    # Bind the result to a lambda variable so that repeated references parse the JSON only once.
    return transform(array(parsed), extract_document)[0]


def get_members(value: Column) -> Column:
    """Return the members of a marked value, or null if it is not an object."""
    return when(value.startswith("{"), from_json(value, _MEMBERS))


def get_member(members: Column, name: str) -> Column:
    """Return a field's marked value, using the last occurrence of a duplicate key."""
    reverse_position = array_position(reverse(map_keys(members)), f":{name}").cast(
        "int"
    )
    return get(map_values(members), size(members) - reverse_position)


def has_only_fields(members: Column, names: Iterable[str]) -> Column:
    """Check whether all of the object's fields are in `names`."""
    allowed_keys = lit([f":{name}" for name in names])
    return size(array_except(map_keys(members), allowed_keys)) == 0


def get_entries(members: Column) -> Column:
    """Return all fields as `struct<name, value>` in document order, including duplicate keys."""
    return transform(
        map_entries(members),
        lambda entry: struct(
            as_text(entry["key"]).alias("name"), entry["value"].alias("value")
        ),
    )


def is_absent(value: Column) -> Column:
    """Check whether the field is missing or JSON null."""
    return value.isNull() | (value == "null:")


def is_true(value: Column) -> Column:
    return value == "true:"


def is_string(value: Column) -> Column:
    return value.startswith(":")


def is_container(value: Column) -> Column:
    return value.startswith("{") | value.startswith("[")


def as_text(value: Column) -> Column:
    """Return a string's content, a number, boolean or `null` verbatim, or '' for a container."""
    return (
        when(is_string(value), substr(value, lit(2)))
        .when(is_container(value), "")
        .otherwise(substring_index(value, ":", 1))
    )


def as_optional_text(value: Column) -> Column:
    """Like `as_text`, but return SQL null for a JSON null."""
    return when(value != "null:", as_text(value))


def get_json_type(value: Column) -> Column:
    """Return the name of the value's JSON type."""
    return (
        when(is_string(value), "string")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .when(value == "null:", "null")
        .when(value.isin("true:", "false:"), "boolean")
        .when(value.isNotNull(), "number")
    )


def as_json(value: Column) -> Column:
    """Convert a marked value back to standard JSON, preserving its numeric literals."""
    return (
        when(is_string(value), render_scalar(as_text(value)))
        .when(is_container(value), regexp_replace(value, _MARKED_SCALAR, "$1$2$3"))
        .otherwise(as_text(value))
    )


def render(record: Column) -> Column:
    """Serialize a struct or array to JSON, with explicit nulls and microsecond UTC timestamps."""
    return to_json(record, _WRITE_OPTIONS)


def render_scalar(scalar: Column) -> Column:
    """Serialize a string, number or timestamp to JSON."""
    return regexp_extract(render(array(scalar)), r"(?s)\A\[(.*)\]\z", 1)
