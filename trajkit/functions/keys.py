"""Keys derived from ids, file names and timestamps."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    conv,
    date_from_unix_date,
    floor,
    lit,
    md5,
    pmod,
    regexp_extract,
    replace,
    substring,
    timestamp_micros,
    try_url_decode,
    unix_micros,
    unix_seconds,
    url_decode,
    url_encode,
    when,
)

DEFAULT_SEED = 42
UNKNOWN_SOURCE = "unknown"
# Spark's readers skip hidden files, and Hadoop file names cannot contain a colon or a slash.
UNREADABLE_NAME_PATTERN = r"^[_.]|[:/]"

_ESCAPED_SOURCE_PREFIX = "%~"
_MICROS_PER_HOUR = 3_600_000_000


def shuffle_key(row_id: Column | str, seed: int = DEFAULT_SEED) -> Column:
    """Return a pseudo-random sort key of 32 hex digits that depends only on the row id and the seed."""
    return md5(concat(lit(f"{seed}:"), row_id))


def sample_hash(row_id: Column | str, seed: int = DEFAULT_SEED) -> Column:
    """Return the first 32 bits of the shuffle key as a long."""
    return conv(substring(shuffle_key(row_id, seed), 1, 8), 16, 10).cast("long")


def is_sampled(
    row_id: Column | str, fraction: float, seed: int = DEFAULT_SEED
) -> Column:
    """Return true for approximately ``fraction`` of all ids, using deterministic per-id hash sampling."""
    return sample_hash(row_id, seed) / 2**32 < fraction


def extract_source(file_name: Column) -> Column:
    """Return the part of a shard file name before the last ``_shard_``, or 'unknown' if there is none."""
    raw_source = regexp_extract(file_name, r"(?s)^(.*)_shard_", 1)
    unescaped = when(
        file_name.startswith(_ESCAPED_SOURCE_PREFIX),
        try_url_decode(replace(raw_source, lit(_ESCAPED_SOURCE_PREFIX))),
    )
    return when(
        file_name.contains("_shard_"), coalesce(unescaped, raw_source)
    ).otherwise(UNKNOWN_SOURCE)


def shard_name_prefix(source: Column) -> Column:
    """Build a source's shard file name prefix. Names Spark cannot read are escaped; ``extract_source`` unescapes them."""
    needs_escape = (
        (source == "")
        | source.rlike(UNREADABLE_NAME_PATTERN)
        | source.startswith(_ESCAPED_SOURCE_PREFIX)
    )
    escaped = concat(lit(_ESCAPED_SOURCE_PREFIX), url_encode(source))
    return concat(when(needs_escape, escaped).otherwise(source), lit("_shard_"))


def percent_decode(path: Column) -> Column:
    """Decode the ``%XX`` escapes in a URI path, treating '+' as a literal."""
    return url_decode(replace(path, lit("+"), lit("%2B")))


def utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the UTC hour, regardless of the session time zone."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, _MICROS_PER_HOUR))


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))
