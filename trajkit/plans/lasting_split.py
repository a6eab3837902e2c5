"""A persistent train/test split that maintains the exact test size as the crawl grows and never reassigns a pair.

Re-splitting a larger crawl shifts the cutoff, which leaks a checkpoint's training pairs into its test set. Splitting
by id alone avoids the leakage but does not give an exact test size. Persisting each pair's assignment achieves both.
"""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, zeroifnull

from trajkit.operators.leakage import with_holdout_split
from trajkit.operators.split import (
    DEFAULT_SPLIT,
    TEST,
    SplitRule,
    filter_split,
    build_incremental_split_label,
)
from trajkit.sources.files import HadoopFileSystem
from trajkit.sources.keyed_table import KeyedTable
from trajkit.sources.scratch import release_materialized, materialize

_ASSIGNMENT_SCHEMA = "pair_id bigint, edition int, split string"


class PersistentSplit:
    """Stores each pair's ``split`` and the ``edition`` (version) that added it. The first edition is the regular split.

    Editions are committed atomically, so an interrupted job assigns no pairs. Assumes a single writer.
    """

    def __init__(self, spark: SparkSession, root: str, rule: SplitRule = DEFAULT_SPLIT):
        fs = HadoopFileSystem(spark)
        rule_path = f"{root}/rule.json"
        if not fs.exists(rule_path):
            fs.write_json(rule_path, asdict(rule))
        elif (stored_rule := SplitRule(**fs.read_json(rule_path))) != rule:
            raise ValueError(
                f"The split in {root} was made under {stored_rule}, not {rule}."
            )
        # Each id is inserted only once, so the combine function is a no-op.
        self._sides = KeyedTable(
            spark, root, _ASSIGNMENT_SCHEMA, ["pair_id"], lambda df: df
        )
        self._rule = rule

    def read(self, edition: int | None = None) -> DataFrame:
        """Return all split assignments, or the assignments as of ``edition``."""
        assignments = self._sides.read()
        return (
            assignments
            if edition is None
            else assignments.filter(col("edition") <= edition)
        )

    def admit(self, pairs: DataFrame) -> int:
        """Assign a split to any unassigned pairs, committing them as a new edition. Returns the latest edition.

        New pairs are held out in shuffled order until the test split reaches its target size. Only ids are
        shuffled, and they are deduplicated first.
        """
        existing = self.read()
        aggregates = (
            count("*"),
            count_if(col("split") == TEST),
            zeroifnull(F.max("edition")),
        )
        assigned_count, test_count, edition = existing.select(*aggregates).first()
        new_ids = materialize(
            pairs.select("pair_id").distinct().join(existing, "pair_id", "anti")
        )
        if not new_ids.isEmpty():
            edition = edition + 1
            label = build_incremental_split_label(
                new_ids, self._rule, assigned_count, test_count
            )
            self._sides.merge(
                new_ids.withColumns({"edition": lit(edition), "split": label})
            )
        release_materialized(new_ids)
        return edition

    def with_split(self, pairs: DataFrame) -> DataFrame:
        """Assign any new pairs and add the ``split`` column. Reads ``pairs`` twice."""
        self.admit(pairs)
        return with_holdout_split(pairs, filter_split(self.read(), TEST))
