"""Strict JSON record parser with no limit on nesting depth or value size."""

import json
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import Any

import pyarrow as pa

OK = "ok"

_TOKEN_PATTERN = re.compile(
    r"""[ \t\r\n]*+(?:
        (?P<string>"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+")
        |(?P<scalar>-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|true|false|null)
        |(?P<mark>[][{}:,]|\Z))""",
    re.VERBOSE,
)
_VALUE_START_TOKENS = {"string", "scalar", "{", "["}
_CLOSING_BRACKETS = {"{": "}", "[": "]"}
_END_OF_INPUT = ""


def parse_record(
    payload: str, fields: Mapping[str, str], keys: Sequence[str]
) -> dict[str, Any]:
    """Return the payload's parse `status` and, if it is `ok`, its `fields`. See `read_records`."""
    members = _parse_top_level_members(payload)
    if members is None:
        return {"status": "malformed"}
    try:
        values = {
            name: _decode_token(members.get(name, "null"), dtype)
            for name, dtype in fields.items()
        }
    except TypeError:
        return {"status": "bad_type"}
    return (
        {"status": OK, **values}
        if all(map(values.get, keys))
        else {"status": "missing_key"}
    )


def parse_batches(
    fields: Mapping[str, str],
    keys: Sequence[str],
    schema: pa.Schema,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Parse each row's `payload` with `parse_record` and add the result to the row."""
    for batch in batches:
        rows = [
            row | parse_record(row["payload"], fields, keys)
            for row in batch.to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(rows, schema)


def _parse_top_level_members(payload: str) -> dict[str, str] | None:
    """Map each member to its value's first token. Return None unless given exactly one object."""
    members = {}
    bracket_stack = [_END_OF_INPUT]
    expected = {"{"}
    name = None
    position = 0
    while match := _TOKEN_PATTERN.match(payload, position):
        token = match[match.lastgroup]
        position = match.end()
        token_type = token if match.lastgroup == "mark" else match.lastgroup
        if token_type == "string" and "name" in expected:
            name, expected = token, {":"}
            continue
        if token_type not in expected:
            break
        if token_type == _END_OF_INPUT:
            return members
        if token_type in _VALUE_START_TOKENS and len(bracket_stack) == 2:
            members[json.loads(name)] = token
        expected = _advance_parser(token_type, bracket_stack)
    return None


def _advance_parser(token_type: str, bracket_stack: list[str]) -> set[str]:
    """Update the stack of expected closing brackets and return the token types allowed next."""
    if token_type in _CLOSING_BRACKETS:
        bracket_stack.append(_CLOSING_BRACKETS[token_type])
    elif token_type == bracket_stack[-1]:
        bracket_stack.pop()
    item_start_tokens = {"name"} if bracket_stack[-1] == "}" else _VALUE_START_TOKENS
    if token_type in _CLOSING_BRACKETS:
        return item_start_tokens | {bracket_stack[-1]}
    if token_type in (",", ":"):
        return item_start_tokens if token_type == "," else _VALUE_START_TOKENS
    return (
        {_END_OF_INPUT}
        if bracket_stack[-1] == _END_OF_INPUT
        else {",", bracket_stack[-1]}
    )


def _decode_token(token: str, dtype: str) -> str | int | None:
    if token == "null":
        return None
    if dtype == "string" and token.startswith('"'):
        return json.loads(token).encode(errors="replace").decode()
    if (
        dtype == "bigint"
        and re.fullmatch("-?[0-9]{1,19}", token)
        and -(2**63) <= int(token) < 2**63
    ):
        return int(token)
    raise TypeError(f"Not a {dtype}")
