"""The exact set of a corpus's n-grams, packed and split into partitions of bounded size.

Query texts are packed the same way and cogrouped with the corpus by partition, so neither side is ever broadcast, and
n-grams are never shuffled as individual rows.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from trajkit.models.ngram_packing import NgramPacking


@dataclass(frozen=True)
class NgramStore:
    """The distinct packed ``runs`` of a corpus, partitioned by ``route``."""

    packing: NgramPacking
    runs: DataFrame

    @classmethod
    def build(
        cls,
        corpus: DataFrame,
        n: int,
        query_texts: DataFrame,
        rank: Column | None = None,
    ) -> "NgramStore":
        """Pack the corpus's replies into partitions sized to also hold the expected ``query_texts``.

        Each n-gram keeps the minimum ``rank`` of the replies that contain it.
        """
        packing = NgramPacking.fit(
            corpus.select("reply").union(query_texts.select("reply")), n
        )
        return cls(
            packing, packing.in_parts(corpus, rank=lit(0) if rank is None else rank)
        )

    def _meet(
        self,
        query_runs: DataFrame,
        compare: Callable[[pa.Table, pa.Table], pa.Table],
        schema,
    ) -> DataFrame:
        return (
            self.runs.groupBy("route")
            .cogroup(query_runs.groupBy("route"))
            .applyInArrow(compare, schema)
        )

    def tally(self, texts: DataFrame, group: Sequence[str]) -> DataFrame:
        """Return partial counts for the caller to sum: the texts' ``matched_ngrams``, including duplicates, per partition
        and group; and the number of distinct ``stored_ngrams`` per partition, in a row with null group columns.
        """
        packing = self.packing

        def count_matches(stored_runs: pa.Table, query_runs: pa.Table) -> pa.Table:
            ngrams = packing.unpack(stored_runs, query_runs)
            is_stored = np.zeros(len(ngrams.number), bool)
            is_stored[ngrams.number[ngrams.run < len(stored_runs)]] = True
            hits = np.bincount(
                ngrams.run[is_stored[ngrams.number]],
                minlength=len(stored_runs) + len(query_runs),
            )[len(stored_runs) :]
            weighted = query_runs.append_column(
                "hits", pa.array(hits * query_runs["copies"].to_numpy())
            )
            matched = (
                weighted.group_by(group)
                .aggregate([("hits", "sum")])
                .rename_columns([*group, "matched_ngrams"])
            )
            stored_count = pa.table({"stored_ngrams": [is_stored.sum()]})
            return pa.concat_tables([matched, stored_count], promote_options="default")

        schema = (
            texts.select(*group)
            .schema.toNullable()
            .add("matched_ngrams", "long")
            .add("stored_ngrams", "long")
        )
        return self._meet(packing.in_parts(texts, group), count_matches, schema)

    def shared_with(self, texts: DataFrame) -> DataFrame:
        """Return each ``ngram`` that occurs in both the corpus and the texts, with its minimum ``rank`` in the corpus."""
        packing = self.packing

        def intersect(stored_runs: pa.Table, query_runs: pa.Table) -> pa.Table:
            ngrams = packing.unpack(stored_runs, query_runs)
            is_stored = ngrams.run < len(stored_runs)
            shared = np.flatnonzero(
                is_stored & np.isin(ngrams.number, ngrams.number[~is_stored])
            )
            ranks = stored_runs["rank"].to_numpy()[ngrams.run[shared]]
            rank_order = np.argsort(ranks)
            min_rank_indices = rank_order[
                np.unique(ngrams.number[shared[rank_order]], return_index=True)[1]
            ]
            return pa.table(
                {
                    "ngram": ngrams.as_text(shared[min_rank_indices]),
                    "rank": ranks[min_rank_indices],
                }
            )

        return self._meet(
            packing.in_parts(texts),
            intersect,
            StructType.fromDDL("ngram string, rank bigint"),
        )
