"""Texts as rows of n-grams.

Positions are exploded and each n-gram is put together from its tokens afterwards, which keeps the work inside
generated code and never builds an array of all of a text's n-grams.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, explode, explode_outer, lit, size, when

from trajkit.functions.text import ngram_at, ngram_starts, words


def with_words(texts: DataFrame) -> DataFrame:
    """Add ``tokens``, the words of ``reply``."""
    return texts.withColumn("tokens", words("reply"))


def explode_ngrams(texts: DataFrame, n: int) -> DataFrame:
    """One row per n-gram of ``tokens``, adding ``start`` (from 0) and ``ngram``."""
    tokens = col("tokens")
    return texts.withColumn("start", explode(ngram_starts(tokens, n))).withColumn(
        "ngram", ngram_at(tokens, col("start"), n)
    )


def explode_ngram_orders(texts: DataFrame, orders: Sequence[int]) -> DataFrame:
    """Rows of ``n`` and ``ngram`` for several orders at once.

    ``ngram`` is null where the text ends too soon, so every text has a row for every order.
    """
    tokens = col("tokens")
    start = col("start")
    n = col("n")
    by_order = coalesce(
        *(when(n == order, ngram_at(tokens, start, order)) for order in orders)
    )
    return (
        texts.withColumn("start", explode_outer(ngram_starts(tokens, min(orders))))
        .withColumn("n", explode(lit(list(orders))))
        .withColumn("ngram", when(start + n <= size(tokens), by_order))
    )
