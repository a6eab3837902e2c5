"""Flatten JSON reports with arbitrary schemas into named numeric metrics.

Parsing runs in a Python Arrow UDF. Spark's JSON functions need the schema up front, and its variant type
rejects the unquoted ``NaN`` values and duplicate keys found in saved reports.
"""

import json
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

_HEADER_FIELDS = ("eval_mode", "model_name", "profile", "checkpoint")
_REPORT_TYPE = pa.struct(
    {
        "reason": pa.string(),
        **dict.fromkeys(_HEADER_FIELDS, pa.string()),
        "metrics": pa.map_(pa.string(), pa.float64()),
    }
)


def _sanitize_surrogates(text: str) -> str:
    """Escape unpaired surrogates, which JSON can represent but UTF-8 cannot encode."""
    return text.encode(errors="backslashreplace").decode()


def _iter_numeric_fields(
    section: dict, prefix: str = ""
) -> Iterator[tuple[str, float]]:
    for key, value in section.items():
        if "." in key:
            continue
        if isinstance(value, dict):
            yield from _iter_numeric_fields(value, f"{prefix}{key}.")
        elif isinstance(value, float) and math.isfinite(value):
            yield _sanitize_surrogates(prefix + key), value


def _flatten_report(body: str | None) -> dict:
    if not body or body.isspace():
        return {"reason": "empty"}
    try:
        document = json.loads(body, parse_int=float)
        if not isinstance(document, dict):
            return {"reason": "not_object"}
        metrics = dict(_iter_numeric_fields(document))
    except (ValueError, RecursionError):
        return {"reason": "bad_json"}
    header = {
        name: _sanitize_surrogates(document[name])
        for name in _HEADER_FIELDS
        if isinstance(document.get(name), str)
    }
    return {**header, "metrics": metrics}


def _flatten_batch(bodies: pa.Array) -> pa.Array:
    return pa.array(
        [_flatten_report(body) for body in bodies.to_pylist()], _REPORT_TYPE
    )


def parse_report(body: Column) -> Column:
    """Parse a report into a struct of its header fields and a ``metrics`` map.

    ``metrics`` holds every finite number outside arrays, keyed by dotted path. Keys that contain a dot are
    skipped because their paths would be ambiguous. If the body is not a JSON object, only ``reason`` is set:
    'empty', 'bad_json' or 'not_object'.
    """
    # Marked non-deterministic only to stop Spark from evaluating the UDF twice when filtering on its result.
    return arrow_udf(
        _flatten_batch, from_arrow_type(_REPORT_TYPE)
    ).asNondeterministic()(body)
