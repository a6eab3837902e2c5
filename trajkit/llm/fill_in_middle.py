"""Fill-in-the-middle (FIM) transformation for training left-to-right models to infill (Bavarian et al., 2022).

Each text is split at two unit boundaries. The ``psm`` format orders the segments as prefix, suffix, middle and ``spm``
as suffix, prefix, middle, each preceded by its sentinel. Some texts stay ``plain``. All random choices derive from a
hash of the seed and document id, so results are deterministic across reruns and executor failures. No shuffle is needed.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import product
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    conv,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    substr,
    substring,
    when,
)

from trajkit.llm.arrays import sizes_to_offsets
from trajkit.llm.skip_list import SkipList
from trajkit.llm.steps import limit_arrow_batch_size, restore_doc_columns
from trajkit.llm.words import byte_lengths, concat_texts, split_by_bytes
from trajkit.operators.relational import with_columns_evaluated_once

PLAIN, PSM, SPM = "plain", "psm", "spm"
# Patterns for units that are longer than a code point.
WORD_PATTERN = r"\S+\s*"
LINE_PATTERN = r"[^\n]*\n|[^\n]+"

_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_WIDTH_BY_LEADING_BYTE = bytes(
    1 + (byte >= 0xC0) + (byte >= 0xE0) + (byte >= 0xF0) for byte in range(256)
)
_SPLIT_FIELDS = ("n", "prefix_chars", "middle_chars", "prefix_bytes", "middle_bytes")


@dataclass(frozen=True)
class Sentinels:
    """Tokens marking the start of each segment. A token overlapping itself or another would make parsing ambiguous."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __iter__(self) -> Iterator[str]:
        return iter((self.prefix, self.suffix, self.middle))

    def __post_init__(self):
        n_contained = sum(token in other for token, other in product(self, self))
        overlaps = (
            token.endswith(other[:size])
            for token, other in product(self, self)
            for size in range(1, len(other))
        )
        if n_contained > 3 or any(overlaps):
            raise ValueError("Sentinels must neither contain nor overlap each other.")


DEFAULT_SENTINELS = Sentinels()


def _unit_widths(
    texts: pa.Array, unit: str | None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the unit count of each text, and the code point and byte lengths of all units in order."""
    if unit is None:
        n_bytes = np.frombuffer(
            concat_texts(texts)[0].translate(
                _WIDTH_BY_LEADING_BYTE, _CONTINUATION_BYTES
            ),
            np.uint8,
        )
        return pc.utf8_length(texts).to_numpy(), np.ones_like(n_bytes), n_bytes
    pattern = re.compile(f"(?:{unit})|(?s:.)")
    matches = (
        [match[0] for match in pattern.finditer(text) if match[0]]
        for text in texts.to_pylist()
    )
    units = pa.array(matches, pa.list_(pa.string()))
    return (
        units.value_lengths().to_numpy(),
        pc.utf8_length(units.values).to_numpy(),
        byte_lengths(units.values),
    )


def _compute_split_points(
    texts: pa.Array, draws: np.ndarray, unit: str | None
) -> pa.StructArray:
    """Compute each text's split points from two random ``draws``, using one skip list over the units of all texts."""
    counts, code_points, n_bytes = _unit_widths(texts, unit)
    ranks = sizes_to_offsets(counts)[:-1] + np.vstack(
        [np.zeros_like(counts), np.sort(draws % (counts + 1), axis=0)]
    )
    char_and_byte_offsets = SkipList.build(code_points, n_bytes).seek(ranks.ravel())
    lengths = (
        length
        for offsets in char_and_byte_offsets
        for length in np.diff(offsets.reshape(ranks.shape), axis=0)
    )
    return pa.StructArray.from_arrays(
        [counts.astype(np.int64), *lengths], _SPLIT_FIELDS
    )


def _random_draw(index: int) -> Column:
    return conv(substring("lot", 8 * index + 1, 8), 16, 10).cast("long")


def _format_fim_text(sentinels: Sentinels) -> Column:
    data = col("whole").cast("binary")
    prefix_len = col("cuts.prefix_bytes")
    middle_len = col("cuts.middle_bytes")
    prefix, suffix, middle = (
        concat(lit(sentinel), substr(data, *bounds).cast("string"))
        for sentinel, bounds in zip(
            sentinels,
            [
                (lit(1), prefix_len),
                (prefix_len + middle_len + 1,),
                (prefix_len + 1, middle_len),
            ],
        )
    )
    formatted = when(col("form") == PSM, concat(prefix, suffix, middle))
    return formatted.when(col("form") == SPM, concat(suffix, prefix, middle)).otherwise(
        col("whole")
    )


def fill_in_middle(
    docs: DataFrame,
    percent: int = 90,
    spm_percent: int = 20,
    unit: str | None = None,
    sentinels: Sentinels = DEFAULT_SENTINELS,
    seed: int = 1,
) -> DataFrame:
    """Apply FIM to about ``percent`` percent of the ``text`` values, using SPM for ``spm_percent`` percent of those.

    Units are left-to-right matches of the regular expression ``unit``, falling back to single code points where it is
    None or does not match. Both split points are sampled uniformly from the unit boundaries, including both ends of
    the text. Adds or overwrites the columns ``n`` (unit count), ``form``, ``prefix_chars`` and ``middle_chars`` (in
    code points; null if plain). All other columns pass through.

    Null text is treated as empty, and invalid UTF-8 is replaced with U+FFFD. A text stays plain if it is empty,
    contains a sentinel or has a null id. Equal split points produce an empty middle. Very long texts can be split
    anywhere along their length and need about ten times their size in task memory. Duplicate rows get identical
    results, and empty input produces empty output.
    """
    if not (0 <= percent <= 100 and 0 <= spm_percent <= 100):
        raise ValueError("Percentages must lie between 0 and 100.")
    limit_arrow_batch_size(docs.sparkSession)

    def find_splits(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, *draws in batches:
            for chunk in split_by_bytes(texts):
                yield _compute_split_points(
                    texts[chunk],
                    np.array([draw[chunk].fill_null(0).to_numpy() for draw in draws]),
                    unit,
                )

    df = docs.select(
        struct("*").alias("doc"),
        make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("whole"),
        sha2(concat(lit(f"{seed}:"), col("doc_id").cast("string")), 256).alias("lot"),
    )
    full_text = col("whole")
    use_fim = (
        (full_text != "")
        & ~reduce(or_, map(full_text.contains, sentinels))
        & (_random_draw(2) % 100 < percent)
    )
    form = when(
        use_fim, when(_random_draw(3) % 100 < spm_percent, SPM).otherwise(PSM)
    ).otherwise(PLAIN)
    splits = arrow_udf(
        find_splits, ", ".join(f"{name} long" for name in _SPLIT_FIELDS)
    )(full_text, _random_draw(0), _random_draw(1))
    length_cols = {
        name: when(col("form") != PLAIN, col("cuts")[name])
        for name in ("prefix_chars", "middle_chars")
    }
    df = with_columns_evaluated_once(df, form=form, cuts=splits)
    return restore_doc_columns(
        df,
        text=_format_fim_text(sentinels),
        n=col("cuts.n"),
        form=col("form"),
        **length_cols,
    )


def restore_original_text(
    text: Column, form: Column, sentinels: Sentinels = DEFAULT_SENTINELS
) -> Column:
    """Invert ``fill_in_middle``, reconstructing the original text from the transformed ``text`` and its ``form``."""

    def split_part(column: Column, sentinel: str, part_num: int) -> Column:
        return F.split_part(column, lit(sentinel), lit(part_num))

    def extract_between(opening: str, closing: str) -> Column:
        return split_part(split_part(text, opening, 2), closing, 1)

    prefix, suffix, middle = sentinels
    from_psm = concat(
        extract_between(prefix, suffix),
        split_part(text, middle, 2),
        extract_between(suffix, middle),
    )
    from_spm = concat(
        extract_between(prefix, middle),
        split_part(text, middle, 2),
        extract_between(suffix, prefix),
    )
    return when(form == PSM, from_psm).when(form == SPM, from_spm).otherwise(text)
