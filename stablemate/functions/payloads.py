"""Strict JSON parsing with explicit schemas.

By default, ``from_json`` ignores trailing text and accepts a single object as a one-element array.
Parsing ``[<text>,<sentinel>]`` detects both cases: the sentinel is parsed as the second element only if
the text is exactly one value of the expected type. The sentinel is random, so a payload cannot spoof it
and close the wrapper array early.
"""

import secrets

STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)

_SENTINEL = secrets.token_hex(16)


def parse_wrapped_json(text: str, data_type: str) -> str:
    """Wrap and parse an object or array of objects. Select the result as a column and pass it to the helpers below."""
    sentinel = f'{{"_seal":"{_SENTINEL}"}}'
    sentinel = f"[{sentinel}]" if data_type.startswith("ARRAY") else sentinel
    type_with_sentinel = data_type.replace(
        "STRUCT<", "STRUCT<_seal: STRING, ", 1
    ).replace(", >", ">")
    return f"from_json(concat('[', {text}, ',{sentinel}]'), 'ARRAY<{type_with_sentinel}>', {STRICT_JSON_OPTIONS})"


def unwrap_value(wrapped: str) -> str:
    """Return the parsed object, or null if the JSON was malformed."""
    return (
        f"if({_has_sentinel(wrapped, f'get({wrapped}, 1)')}, get({wrapped}, 0), NULL)"
    )


def is_entry_list(wrapped: str) -> str:
    """Check whether the JSON was a well-formed, non-empty array of objects."""
    entries = f"get({wrapped}, 0)"
    is_well_formed = _has_sentinel(wrapped, f"get(get({wrapped}, 1), 0)")
    return f"({is_well_formed} AND array_size({entries}) > 0 AND forall({entries}, e -> e IS NOT NULL))"


def as_json(value: str) -> str:
    """Serialize a struct or array to JSON, including null fields."""
    return f"to_json({value}, map('ignoreNullFields', 'false'))"


def _has_sentinel(wrapped: str, sentinel: str) -> str:
    return f"array_size({wrapped}) = 2 AND {sentinel}._seal <=> '{_SENTINEL}'"
