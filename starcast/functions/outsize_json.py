"""Prune the rare JSON lines that are valid but exceed the limits of Spark's parser.

The parser rejects nesting deeper than 1,000 levels and field names longer than 50,000 characters,
even in fields that are not selected.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    octet_length,
    regexp_count,
    when,
)

from starcast.session import add_package_to_worker_path

_MAX_SAFE_BRACKETS = 990
_MAX_SAFE_BYTES = 49_000

_TOKEN = re.compile(
    r"""(?P<string> " (?: [^"\\\x00-\x1f] | \\["\\/bfnrt] | \\u[0-9a-fA-F]{4} )*+ " )
      | (?P<scalar> -? (?: 0 | [1-9]\d* ) (?: \.\d+ )? (?: [eE][+-]?\d+ )? | true | false | null )
      | [^ \t\n\r]""",
    re.VERBOSE | re.ASCII,
)
_VALUE_START_TOKENS = ("string", "scalar", "{", "[")


def may_exceed_parser_limits(line: Column) -> Column:
    """Check whether a line has enough bytes or brackets to possibly exceed a parser limit."""
    n_bytes = octet_length(line)
    is_deep = (n_bytes > _MAX_SAFE_BRACKETS) & (
        regexp_count(line, lit(r"[\[{]")) > _MAX_SAFE_BRACKETS
    )
    return (n_bytes > _MAX_SAFE_BYTES) | is_deep


def prune_oversized_json(line: Column, field_names: Sequence[str]) -> Column:
    """Prune a line to ``field_names`` if it may be too long or too deeply nested.

    All other lines are returned unchanged, and their content is never sent to the Python UDF.
    """
    add_package_to_worker_path(SparkSession.active())

    @arrow_udf("string")
    def prune_fields(lines: pa.Array) -> pa.Array:
        return pa.array(
            [x and select_json_fields(x, field_names) for x in lines.to_pylist()],
            pa.string(),
        )

    return coalesce(prune_fields(when(may_exceed_parser_limits(line), line)), line)


def select_json_fields(line: str, field_names: Sequence[str]) -> str | None:
    """Return a JSON object with only the given fields, keeping their values verbatim.

    Returns None unless the line is exactly one valid JSON object.
    """
    bracket_stack, fields = [], {}
    expected, expects_key, key, value_start = ("{",), False, None, 0
    for token in _TOKEN.finditer(line):
        token_type = token.lastgroup or token[0]
        if token_type not in expected:
            return None
        if token_type == "string" and expects_key:
            key, expected = json.loads(token[0]) if len(bracket_stack) == 1 else key, (
                ":",
            )
        elif token_type == ":":
            value_start = token.end() if len(bracket_stack) == 1 else value_start
            expected = _VALUE_START_TOKENS
        elif token_type == ",":
            expected = ("string",) if bracket_stack[-1] == "}" else _VALUE_START_TOKENS
        elif token_type in ("{", "["):
            bracket_stack.append("}" if token_type == "{" else "]")
            expected = (
                ("string", "}") if token_type == "{" else (*_VALUE_START_TOKENS, "]")
            )
        else:
            if token_type == bracket_stack[-1]:
                bracket_stack.pop()
            if len(bracket_stack) == 1 and key in field_names:
                fields[key] = line[value_start : token.end()]
            expected = (",", bracket_stack[-1]) if bracket_stack else ()
        expects_key = "string" in expected and "scalar" not in expected
    object_body = ",".join(
        f"{json.dumps(key)}:{value}" for key, value in fields.items()
    )
    return None if expected else f"{{{object_body}}}"
