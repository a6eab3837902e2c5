"""Build pretty-printed JSON that supports both explicit nulls and omitted fields."""

import json

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    concat_ws,
    lit,
    regexp_extract,
    replace,
    to_json,
)

_JSON_OPTIONS = {"ignoreNullFields": "false", "pretty": "true"}


def json_value(value: Column | str) -> Column:
    """Serialize a value of any type to JSON, including ``null``."""
    array_json = to_json(array(value), _JSON_OPTIONS)
    return regexp_extract(array_json, r"(?s)\A\[ (.*) \]\z", 1)


def json_object(**fields: Column) -> Column:
    """Build a JSON object from serialized values, in argument order. Fields that are SQL NULL are omitted."""
    members = (
        concat(lit(f"\n{json.dumps(name)} : "), value_json)
        for name, value_json in fields.items()
    )
    return concat(
        lit("{"), replace(concat_ws(",", *members), lit("\n"), lit("\n  ")), lit("\n}")
    )
