"""Parse JSON lines with stricter validation than ``from_json`` alone.

``from_json`` ignores trailing content after the first value, reformats numbers, and can't
distinguish ``5`` from ``"5"`` when reading fields as strings. So before parsing, every string
literal is prefixed with a type marker, and every number is quoted and given a different marker. A
field read as a string then retains its JSON type, and numbers keep their original digits. The
``as_*`` functions convert these *marked values*. Missing and null fields are always null.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    coalesce,
    concat,
    forall,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    regexp_replace,
    startswith,
    struct,
    substr,
    transform,
    when,
)

_MARK, _NUMBER_MARK = "s", "n"
_STRING_TAIL = r'(?s)((?:[^"\\]++|\\.)*+"?)'

# Match up to the next unquoted number, then the number itself if it is valid and ends a value.
_UP_TO_NUMBER = r'(?s)\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'
_NUMBER = (
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=[ \t\n\r]*+[,}\]])"
)

_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive expression once, no matter how often ``func`` references it."""
    return get(transform(array(value), func), 0)


def parse_json_fields(line: Column | str, field_names: Sequence[str]) -> Column:
    """Parse the given top-level fields of a JSON object into a struct of marked values.

    The struct is null unless the line is exactly one valid object. For duplicate keys, the last
    value is kept. The line is parsed as the first element of an array, followed by a sentinel with
    an unmarked key. No input can forge the sentinel, so finding it in second position proves that
    there is no trailing content.
    """
    marked = regexp_replace(line, f'"{_STRING_TAIL}', f'"{_MARK}$1')
    marked = regexp_replace(marked, _UP_TO_NUMBER + _NUMBER, f'$1"{_NUMBER_MARK}$2"')
    wrapped = concat(lit('{"items":['), marked, lit(',{"last":true}]}'))
    fields_ddl = ", ".join(f"`{_MARK}{name}`: string" for name in field_names)
    schema = f"items array<struct<{fields_ddl}, last: boolean>>, corrupt string"

    def extract_record(parsed: Column) -> Column:
        record = get(parsed["items"], 0)
        sentinel = get(parsed["items"], 1)
        is_valid = isnull(parsed["corrupt"]) & isnotnull(record) & sentinel["last"]
        return when(
            is_valid,
            struct(*(record[_MARK + name].alias(name) for name in field_names)),
        )

    return _bind_once(from_json(wrapped, schema, _OPTIONS), extract_record)


def _strip_type_marker(value: Column, marker: str) -> Column:
    return when(startswith(value, lit(marker)), substr(value, lit(2)))


def as_text(value: Column) -> Column:
    """Return the content of a string, or the JSON text of any other value."""
    json_text = regexp_replace(
        value, f'"{_NUMBER_MARK}([^"]*+)"|("){_MARK}{_STRING_TAIL}', "$1$2$3"
    )
    return coalesce(
        _strip_type_marker(value, _MARK),
        _strip_type_marker(value, _NUMBER_MARK),
        json_text,
    )


def as_integer(value: Column) -> Column:
    """Cast a number to bigint if it has no fraction or exponent and fits; otherwise return null."""
    return _strip_type_marker(value, _NUMBER_MARK).try_cast("bigint")


def as_number(value: Column) -> Column:
    """Cast a number to the nearest double, which may be infinite. Other values become null."""
    return _strip_type_marker(value, _NUMBER_MARK).try_cast("double")


def as_map(value: Column, convert: Callable[[Column], Column]) -> Column:
    """Parse an object into a map of converted values, keeping the last value for duplicate keys.

    Returns null if the value is not an object, or if ``convert`` rejects any of its fields.
    """
    parsed = from_json(when(startswith(value, lit("{")), value), "map<string,string>")

    def build_map(entries: Column) -> Column:
        def is_valid(entry: Column) -> Column:
            return isnull(entry["value"]) | isnotnull(convert(entry["value"]))

        def convert_entry(entry: Column) -> Column:
            return struct(substr(entry["key"], lit(2)), convert(entry["value"]))

        return when(
            forall(entries, is_valid),
            map_from_entries(transform(entries, convert_entry)),
        )

    return _bind_once(_bind_once(parsed, _deduplicate_entries), build_map)


def _deduplicate_entries(parsed: Column) -> Column:
    """Return the entries of a parsed object, keeping only the last occurrence of each key."""
    keys = map_keys(parsed)
    entries = map_entries(parsed)
    size = F.size(parsed)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~array_contains(F.slice(keys, index + 2, size), entry["key"])

    has_duplicates = F.size(array_distinct(keys)) < size
    return when(has_duplicates, F.filter(entries, is_last_occurrence)).otherwise(
        entries
    )
