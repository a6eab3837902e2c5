"""Gibbs sampling of seating arrangements in a hierarchical Pitman-Yor process (Teh, 2006).

In Chinese restaurant process terms, each context has a restaurant whose customers are the words that follow it. Each
of its tables is a customer in the parent restaurant shared by all contexts, and each parent table is a draw from the
uniform distribution. Predictions depend on a seating only through the table count per dish, so that is what is sampled.

To resample all dishes in parallel, a sweep first draws each restaurant's new-table rate (an auxiliary variable) and
the parent distribution itself. Dishes are conditionally independent given those, so this is a blocked Gibbs sampler
rather than an approximation with stale counts. A dish with one customer always has one table and is not stored.

Word pairs are hash-partitioned, so the restaurant of a very frequent word is spread over all shards. In each sweep,
every pair shard sends its table count updates to the shards that own its words and receives their new weights.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline

from trajkit.llm.arrays import pack_counts, unpack, unpack_counts
from trajkit.llm.routing import KEY_BATCH_SCHEMA, Delivery, ShardRouter
from trajkit.llm.steps import flat_map_rows, settle, flat_map_with_messages
from trajkit.llm.tally import Tally
from trajkit.sources.scratch import release_materialized

# At this discount the total weight of all seatings with t tables has a closed form, so resampling a dish takes
# constant time regardless of its customer count.
DISCOUNT = 0.5

_STRENGTH_GRID = np.geomspace(0.25, 2**24, 53)
_TABLE_COUNTS_SCHEMA = (
    "shard int, keys binary, counts binary, tables binary, kept binary"
)
_PARENT_SCHEMA = f"""{_TABLE_COUNTS_SCHEMA}, replies array<struct<to: int, answers: binary>>, guests long, parent_tables long,
    mass double, fit array<double>"""


def resample_table_counts(
    customers: np.ndarray,
    tables: np.ndarray,
    weight: np.ndarray,
    rng: np.random.Generator,
    steps: int,
):
    """Run Gibbs steps on the table count of each dish, where every table multiplies the odds by ``weight``.

    The seatings of c customers at t tables have total weight ``(4 weight)^t Gamma(2c - t) binomial(c - 1, t - 1)``.
    Conditional on a Gamma(2c - t) variable, each customer after the first thus opens a table with equal probability.
    """
    for _ in range(steps):
        new_table_prob = (
            4
            * weight
            / (
                4 * weight
                + rng.standard_gamma(2 * customers - np.minimum(tables, customers))
            )
        )
        tables = 1 + rng.binomial(customers - 1, new_table_prob)
    return tables


def _sample_unallocated_mass(
    table_rate: float, rng: np.random.Generator, size: int | None = None
):
    """Sample the parent's mass on unoccupied tables, which is inverse Gaussian at a discount of 0.5."""
    return rng.wald(table_rate / 2, table_rate**2 / 2, size)


def _sum_log_rising_factorials(bases: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return, for each base, the sum of its log rising factorials over ``lengths``."""
    lengths, frequencies = np.unique(lengths, return_counts=True)
    log_gamma = np.vectorize(math.lgamma, otypes=[float])
    return (
        log_gamma(bases[:, None] + lengths) - log_gamma(bases)[:, None]
    ) @ frequencies


def _strength_log_likelihoods(tables: np.ndarray, customers: np.ndarray) -> np.ndarray:
    """Return the log-likelihood of each candidate strength, given per-restaurant table and customer counts."""
    return _sum_log_rising_factorials(
        _STRENGTH_GRID / DISCOUNT, tables
    ) - _sum_log_rising_factorials(_STRENGTH_GRID, customers)


def _get_table_counts(row: pa.StructScalar, counts: np.ndarray) -> np.ndarray:
    """Return the stored table counts, or initialize them to ``ceil(sqrt(counts))``, their typical growth at this discount."""
    return (
        unpack_counts(row["tables"])
        if row["tables"].is_valid
        else np.ceil(np.sqrt(counts)).astype(np.int64)
    )


def _index_pair_words(
    pairs: pa.StructScalar,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a pair shard's distinct words as keys, and the index into them of each pair's context and dish."""
    words, indices = np.unique(unpack(pairs["keys"], np.uint64), return_inverse=True)
    return words[None], *indices.reshape(2, -1)


@dataclass(frozen=True)
class GibbsSweep:
    """The parameters shared by all tasks of one sweep, and the per-shard update steps.

    If ``keep`` is set, pair shards add their table counts to the ``kept`` column. Word shards append to it the table
    count of each word's own restaurant, followed by its customer and table counts in the parent.
    """

    seed: int
    routes: ShardRouter
    number: int = 0
    keep: bool = False
    strength: float = 1.0
    appetite_per_word: float = 1.0
    total_mass: float = 1.0

    def _random(self, level: int, row: pa.StructScalar) -> np.random.Generator:
        return np.random.default_rng(
            [self.seed, self.number, level, row["shard"].as_py()]
        )

    def reseat_pairs(self, row: pa.StructScalar, responses: pa.Table) -> Iterator[dict]:
        counts = unpack_counts(row["counts"])
        tables = _get_table_counts(row, counts)
        if len(counts):
            words, context_indices, dish_indices = _index_pair_words(row)
            table_rate, mass = self.routes.in_key_order(responses, words).view(
                np.float64
            )
            weight = (
                DISCOUNT
                * table_rate[context_indices]
                * mass[dish_indices]
                / self.total_mass
            )
            tables = resample_table_counts(
                counts, tables, weight, self._random(1, row), steps=2
            )
        table_sums = (
            unpack_counts(row["kept"]) if row["kept"].is_valid else 0
        ) + self.keep * tables
        yield {**row, "tables": pack_counts(tables), "kept": pack_counts(table_sums)}

    def report_tables(self, row: pa.StructScalar) -> Iterator[dict]:
        """Emit per-word counts of the customers that joined an existing table, with the word as context and as dish."""
        counts, (words, *word_indices) = unpack_counts(
            row["counts"]
        ), _index_pair_words(row)
        joined_counts = [
            np.bincount(
                indices, counts - _get_table_counts(row, counts), words.shape[1]
            )
            for indices in word_indices
        ]
        return self.routes.key_lists(
            row["shard"].as_py(), words, np.array(joined_counts)
        )

    def reseat_words(self, row: pa.StructScalar, updates: pa.Table) -> Iterator[dict]:
        """Resample the parent's table counts, then draw the parent's masses and the contexts' new-table rates."""
        keys = unpack(row["keys"], np.uint64)
        counts = unpack_counts(row["counts"])
        rng = self._random(2, row)
        requested_indices = [
            np.searchsorted(keys, unpack(words, np.uint64)) for words in updates["keys"]
        ]
        # A word occurs equally often as context and as dish. Subtract customers who joined a table to get table counts.
        context_tables, parent_customers = table_totals = np.array([counts, counts])
        for indices, joined_counts in zip(requested_indices, updates["counts"]):
            table_totals[:, indices] -= unpack_counts(joined_counts).reshape(2, -1)
        tables = resample_table_counts(
            parent_customers,
            _get_table_counts(row, counts),
            DISCOUNT * self.appetite_per_word,
            rng,
            steps=4,
        )
        mass = rng.standard_gamma(
            parent_customers - DISCOUNT * tables
        ) + _sample_unallocated_mass(self.appetite_per_word, rng, len(keys))
        draws = np.column_stack(
            [rng.standard_gamma(self.strength / DISCOUNT + context_tables), mass]
        ).view(np.int64)
        previous_samples = [unpack_counts(row["kept"])] if row["kept"].is_valid else []
        yield {
            **row,
            "tables": pack_counts(tables),
            "kept": (
                pack_counts(
                    np.concatenate(
                        [*previous_samples, context_tables, parent_customers, tables]
                    )
                )
                if self.keep
                else None
            ),
            "replies": [
                (sender, pack_counts(draws[indices]))
                for sender, indices in zip(
                    updates["sender"].to_pylist(), requested_indices
                )
            ],
            "guests": parent_customers.sum(),
            "parent_tables": tables.sum(),
            "mass": mass.sum(),
            "fit": _strength_log_likelihoods(context_tables, counts),
        }


class PitmanYorSampler:
    """Distributed Gibbs sampler. Its state is the ``words`` and ``pairs`` DataFrames (one row per shard) and a few totals."""

    def __init__(self, words: Tally, pairs: Tally, routes: ShardRouter, seed: int):
        initial_columns = (
            "shard",
            "keys",
            "counts",
            "binary(NULL) AS tables",
            "binary(NULL) AS kept",
        )
        self.words = words.sums.selectExpr(*initial_columns)
        self.pairs = pairs.sums.selectExpr(*initial_columns)
        self._single_words, self.vocabulary, self.tokens = words.totals()
        self.parent_strength, self.parent_guests, self.parent_tables = (
            1.0,
            self.tokens,
            self.vocabulary,
        )
        self.samples: list[tuple[int, int]] = []
        self._now = GibbsSweep(seed, routes)
        self._stored = []
        self._reseat_parent()

    @property
    def strength(self) -> float:
        return self._now.strength

    @property
    def stored(self) -> list[DataFrame]:
        return [*self._stored, *self._reports.relays]

    def sweep(self, keep: bool) -> None:
        """Resample every restaurant once. Record the result as a sample if ``keep`` is set; otherwise tune the strengths."""
        self._now = replace(self._now, number=self._now.number + 1, keep=keep)
        responses_df = self._reports.returned(
            self.words.select("shard", inline("replies"))
        )
        responses_df = responses_df.withColumn("to", col("to").cast("int"))
        self.pairs = self._store(
            flat_map_with_messages(
                self.pairs,
                "shard",
                responses_df,
                "to",
                self._now.reseat_pairs,
                _TABLE_COUNTS_SCHEMA,
            )
        )
        release_materialized(*self._reports.relays)
        log_likelihoods = self._reseat_parent()
        if keep:
            self.samples.append((self.parent_guests, self.parent_tables))
        else:
            self._now = replace(
                self._now, strength=_STRENGTH_GRID[np.argmax(log_likelihoods)]
            )
            self.parent_strength = _STRENGTH_GRID[
                np.argmax(
                    _strength_log_likelihoods(
                        [self.parent_tables], [self.parent_guests]
                    )
                )
            ]

    def _store(self, state_df: DataFrame) -> DataFrame:
        """Materialize ``state_df``, keeping only the latest pair state and word state on disk."""
        self._stored.append(settle(state_df, "none"))
        release_materialized(*self._stored[:-2])
        del self._stored[:-2]
        return self._stored[-1]

    def _reseat_parent(self) -> list[float]:
        """Resample the parent restaurant and return the log-likelihood of each candidate context strength."""
        rng = np.random.default_rng([self._now.seed, self._now.number])
        num_singletons = self._single_words
        # One extra dish beyond the vocabulary represents all out-of-vocabulary words.
        table_rate = rng.standard_gamma(
            self.parent_strength / DISCOUNT + self.parent_tables
        ) / (self.vocabulary + 1)
        current_sweep = replace(self._now, appetite_per_word=table_rate)
        self._reports = Delivery.of(
            flat_map_rows(self.pairs, current_sweep.report_tables, KEY_BATCH_SCHEMA),
            current_sweep.routes,
        )
        state_df = self.words.select(self.pairs.columns)
        updates_df = self._reports.lists
        self.words = self._store(
            flat_map_with_messages(
                state_df,
                "shard",
                updates_df,
                "shard",
                current_sweep.reseat_words,
                _PARENT_SCHEMA,
            )
        )
        sum_columns = [
            "guests",
            "parent_tables",
            "mass",
            *(f"fit[{i}]" for i in range(len(_STRENGTH_GRID))),
        ]
        customers, tables, mass, *log_likelihoods = self.words.selectExpr(
            *(f"zeroifnull(sum({name}))" for name in sum_columns)
        ).first()
        self.parent_guests, self.parent_tables = (
            customers + num_singletons,
            tables + num_singletons,
        )
        mass += rng.standard_gamma(
            num_singletons * (1 - DISCOUNT)
        ) + _sample_unallocated_mass(table_rate * (num_singletons + 1), rng)
        self._now = replace(current_sweep, total_mass=mass)
        return log_likelihoods
