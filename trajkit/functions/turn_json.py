"""Strict parsing and serialization of conversations stored as JSON strings.

``from_json`` alone is too permissive for ingestion: it ignores trailing text after the first value, accepts a
bare object as a single-element array, coerces numbers to strings and cannot distinguish a missing key from
null. Two checks address this. First, the text is wrapped in an envelope array that ends in a checksum sentinel,
which is parsed at the expected position only if the text is exactly one JSON value. Second, the few arrays with
a field that may have been coerced to a string are parsed again as variants, which preserve the JSON type.

The parsing functions take column names and are written in SQL because nearly every job builds these
expressions, and constructing them node by node from Python takes half a second.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, get, isnull, to_json, when

_STRICT_JSON_OPTIONS = f"map('allowSingleQuotes', 'false', 'maxStringLen', '{2**31 - 1}', 'maxNumLen', '{2**31 - 1}')"

# Leading characters and literals that suggest a non-string JSON value was coerced to a string.
_NON_STRING_STARTS = tuple(map(ord, '[{"+-0123456789'))
_NON_STRING_LITERALS = ("true", "false", "NaN", "Infinity")


def _checksum(json_col: str) -> str:
    return f"string(xxhash64({json_col}))"


def _sentinel_expr(json_col: str) -> str:
    return f"""concat('[{{"role":"', {_checksum(json_col)}, '"}}]')"""


def _parse_with_sentinel(json_col: str, element_type: str) -> str:
    return f"from_json(concat('[', {json_col}, ',', {_sentinel_expr(json_col)}, ']'), 'array<{element_type}>', {_STRICT_JSON_OPTIONS})"


def _all_fields_match(envelope_expr: str, predicate: str) -> str:
    return f"forall(get({envelope_expr}, 0), turn -> {predicate.format('turn.role')} AND {predicate.format('turn.content')})"


def parse_envelope(json_col: str) -> Column:
    """Parse a JSON column into an envelope. This is the expensive step; ``extract_turns`` and ``is_turn_list`` reuse it."""
    return expr(
        _parse_with_sentinel(json_col, "array<struct<role:string,content:string>>")
    )


def extract_turns(envelope_col: str) -> Column:
    """Return the parsed turns, keeping only role and content. Valid only where ``is_turn_list`` is true."""
    return get(envelope_col, 0)


def is_turn_list(json_col: str, envelope_col: str) -> Column:
    """Return whether the column is a single JSON array of objects that all have a string or null role and content."""
    sentinel_matches = f"size({envelope_col}) = 2 AND get(get({envelope_col}, 1), 0).role = {_checksum(json_col)}"
    fast_check = _all_fields_match(
        envelope_col,
        f"ascii({{0}}) NOT IN {_NON_STRING_STARTS} AND {{0}} NOT IN {_NON_STRING_LITERALS}",
    )
    variants = _parse_with_sentinel(
        json_col, "array<struct<role:variant,content:variant>>"
    )
    variant_check = _all_fields_match(
        variants, "schema_of_variant({0}) IN ('STRING', 'VOID')"
    )
    return expr(
        f"coalesce({sentinel_matches} AND ({fast_check} OR {variant_check}), false)"
    )


def invalid_reason(json_col: str) -> Column:
    """Return why a value failed ``is_turn_list``: 'null_value', 'bad_json', 'not_array' or 'bad_turn'."""
    well_formed = expr(
        f"slice({_parse_with_sentinel(json_col, 'string')}, 2, 2) <=> array({_sentinel_expr(json_col)})"
    )
    return (
        when(isnull(json_col), "null_value")
        .when(~well_formed, "bad_json")
        .when(~col(json_col).rlike(r"^\s*\["), "not_array")
        .otherwise("bad_turn")
    )


def to_turn_json(turns: Column) -> Column:
    """Serialize turns to JSON, keeping null fields so that the result passes ``is_turn_list``."""
    return to_json(turns, {"ignoreNullFields": "false"})
