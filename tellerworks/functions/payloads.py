"""Strict parsing of JSON payloads and their values.

Spark's JSON parser and casts are lenient: they ignore trailing text, parse unquoted numbers as
doubles, trim whitespace and fill in partial dates. Ledger data must not be silently coerced, so these
expressions accept only the documented formats and return null for everything else.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_MAP_TYPE = "map<string,string>"
_END_SENTINEL = "end of payload"

# Match up to the next field whose value is an unquoted number with a fraction or exponent, skipping strings.
_JSON_FLOAT_PATTERN = r"-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_JSON_STRING_PATTERN = r'"(?>[^"\\]*)(?:\\.(?>[^"\\]*))*+"'
_UNQUOTED_FLOAT_PATTERN = rf'\G((?:{_JSON_STRING_PATTERN}|(?>[^":]+)|:(?!\s*+{_JSON_FLOAT_PATTERN}))*+:\s*+)({_JSON_FLOAT_PATTERN})'

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"
_INTEGER_PATTERN = r"[+-]?\d+"
_DECIMAL_PATTERN = rf"{_INTEGER_PATTERN}(\.\d+)?([eE][+-]?0*\d{{1,4}})?"
# Zero with any exponent, or a number so small that expanding it would exhaust executor resources.
_ZERO_OR_UNDERFLOW_PATTERN = rf"[+-]?0+(\.0+)?[eE]{_INTEGER_PATTERN}|{_INTEGER_PATTERN}(\.\d+)?[eE]-0*[1-9]\d{{4,}}"
_PATTERNS_BY_TYPE = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "date": _DATE_PATTERN,
    "timestamp_ntz": f"{_DATE_PATTERN}( {_TIME_PATTERN})?",
}

# Pseudo-type for `conversion_sql`: `YYYY-MM-DDTHH:MM:SSZ`, parsed as TIMESTAMP_NTZ.
ISO_INSTANT = "iso instant"


def _quote_floats(payload: Column) -> Column:
    return F.regexp_replace(payload, _UNQUOTED_FLOAT_PATTERN, '$1"$2"')


def _parse_single_object(payload: Column) -> Column:
    # The sentinel is parsed as the second element only if the object has no trailing content.
    pair = F.from_json(
        F.concat(F.lit("["), payload, F.lit(f',{{"{_END_SENTINEL}":""}}]')),
        f"array<{_JSON_MAP_TYPE}>",
        _STRICT_JSON_OPTIONS,
    )
    return F.transform(
        F.array(pair),
        lambda parsed: F.when(
            (F.size(parsed) == 2) & F.get(parsed, 1)[_END_SENTINEL].isNotNull(),
            parsed[0],
        ),
    )[0]


def parse_json_map(payload: Column) -> Column:
    """Parse a payload into a string map, or return null unless it is a single well-formed JSON object.

    Strings are unquoted, numbers keep their original digits, and nested values are returned as JSON strings.
    """
    original_map = F.from_json(payload, _JSON_MAP_TYPE, _STRICT_JSON_OPTIONS)
    return F.transform_values(
        _parse_single_object(_quote_floats(payload)),
        lambda key, value: F.when(
            value.startswith("{") | value.startswith("["), original_map[key]
        ).otherwise(value),
    )


def is_json_object(payload: Column) -> Column:
    """Check whether a payload is a single well-formed JSON object with no extra content."""
    return _parse_single_object(payload).isNotNull()


def parse_payload(payload: Column, schema: str) -> Column:
    """Parse well-formed JSON using `schema`, whose leaf fields are strings. Mismatched fields become null."""
    return parse_nested_json(_quote_floats(payload), schema)


def preserve_escaped_quotes(payload: Column) -> Column:
    """Re-escape quotes inside strings to keep their backslash after parsing, so no string is mistaken for an object."""
    escapes = {r"\\": r"\u005c", r"\u0022": r"\"", r"\"": r"\\\""}
    for escape, replacement in escapes.items():
        payload = F.replace(payload, F.lit(escape), F.lit(replacement))
    return payload


def parse_nested_json(nested_json: Column, schema: str) -> Column:
    """Parse a nested value that `parse_payload` left as a JSON string."""
    return F.from_json(nested_json, schema, _STRICT_JSON_OPTIONS)


def _full_match_sql(expr: str, pattern: str) -> str:
    return rf"{expr} RLIKE r'\A({pattern})\z'"


def conversion_sql(expr: str, data_type: str) -> str:
    """Build SQL that casts the string expression `expr` to `data_type`, or to null if its format is invalid.

    Decimals are rounded half away from zero from their original digits, and must then fit the target type.
    """
    if data_type == "string":
        return expr
    if data_type == "boolean":
        return f"CASE WHEN {expr} IN ('true', '1') THEN true WHEN {expr} IN ('false', '0') THEN false END"
    if data_type == ISO_INSTANT:
        return f"CASE WHEN {_full_match_sql(expr, f'{_DATE_PATTERN}T{_TIME_PATTERN}Z')} THEN try_cast(left({expr}, 19) AS timestamp_ntz) END"
    if data_type.startswith("decimal"):
        number_sql = f"CASE WHEN {_full_match_sql(expr, _ZERO_OR_UNDERFLOW_PATTERN)} THEN '0' WHEN {_full_match_sql(expr, _DECIMAL_PATTERN)} THEN {expr} END"
        return f"try_cast({number_sql} AS {data_type})"
    return f"CASE WHEN {_full_match_sql(expr, _PATTERNS_BY_TYPE[data_type])} THEN try_cast({expr} AS {data_type}) END"
