"""Training data files (feeds) for the SFT and DPO stages, partitioned by split."""

import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from trajkit.operators.conversations import (
    with_first_turns,
    with_sft_messages,
    without_repeated_prompt,
)
from trajkit.operators.split import with_split
from trajkit.plans.dataset import DEFAULT_LOAD, LoadSettings, load_filtered_pairs
from trajkit.sources.files import HadoopFileSystem
from trajkit.sources.schemas import PAIRS_SCHEMA, SIDES, TURN_LIST_COLUMNS, TURNS_SCHEMA
from trajkit.sources.tables import save_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Feed:
    """Record format for a stage: ``pair_id`` plus the turn-list columns (``lists``) produced by ``shape``."""

    shape: Callable[[DataFrame], DataFrame]
    lists: tuple[str, ...]
    file_format: str

    @property
    def schema(self) -> str:
        return ", ".join(
            [
                "pair_id bigint",
                *(f"{name} {TURNS_SCHEMA}" for name in self.lists),
                "split string",
            ]
        )

    def write(self, split_pairs: DataFrame, folder: str, *partition_cols: str) -> None:
        """Write one record per pair, overwriting any existing feed. Null roles and contents are written explicitly.

        The output is partitioned by ``partition_cols``, then by ``split``.
        """
        records = self.shape(split_pairs).select(
            "pair_id", *self.lists, *partition_cols, "split"
        )
        target = HadoopFileSystem(records.sparkSession).vacate(folder)
        records.write.option("ignoreNullFields", False).save(
            target, self.file_format, partitionBy=[*partition_cols, "split"]
        )

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        return spark.read.option("mode", "FAILFAST").load(
            folder, self.file_format, self.schema
        )


SFT_FEED = Feed(with_sft_messages, ("messages",), "json")
PREFERENCE_FEED = Feed(without_repeated_prompt, TURN_LIST_COLUMNS, "parquet")

FEEDS = {"sft": SFT_FEED, "dpo": PREFERENCE_FEED}
STAGES = {"sft": ("sft",), "dpo": ("dpo",), "both": ("sft", "dpo")}


def resolve_stages(stage: str) -> tuple[str, ...]:
    """Resolve 'sft', 'dpo' or 'both' to stage names in execution order."""
    if stage not in STAGES:
        raise ValueError(f"stage must be one of {', '.join(STAGES)}, not {stage!r}.")
    return STAGES[stage]


def prepare_feeds(
    spark: SparkSession,
    location: str,
    out_dir: str,
    stage: str = "both",
    settings: LoadSettings = DEFAULT_LOAD,
) -> dict[str, DataFrame]:
    """Write the feeds for stage 'sft', 'dpo' or 'both' under ``out_dir`` and return them, read back from storage.

    The shards are loaded once into ``<out_dir>/loaded``, and every feed is derived from that snapshot. Both stages
    therefore get the same pairs and splits, even if new shards arrive in between. A step is complete once its
    marker file exists in ``<out_dir>/finished``; a restart skips completed steps and rewrites the rest.
    """
    stages = resolve_stages(stage)
    fs = HadoopFileSystem(spark)
    request = {"location": location, **asdict(settings)}

    def run_step_once(step: str, write: Callable[[str], object]) -> str:
        folder = f"{out_dir}/{step}"
        marker_path = f"{out_dir}/finished/{step}.json"
        if not fs.exists(marker_path):
            write(folder)
            fs.write_json(marker_path, request)
        elif fs.read_json(marker_path) == request:
            log.info("%s is finished already.", folder)
        else:
            raise ValueError(
                f"{folder} was prepared with other settings; choose a new output folder."
            )
        return folder

    loaded_dir = run_step_once(
        "loaded",
        lambda folder: save_table(
            load_filtered_pairs(spark, location, settings), folder
        ),
    )
    pairs = with_split(
        spark.read.schema(PAIRS_SCHEMA).parquet(loaded_dir), settings.split
    )
    return {
        name: FEEDS[name].read(
            spark, run_step_once(name, partial(FEEDS[name].write, pairs))
        )
        for name in stages
    }


def export_first_turns(pairs: DataFrame, out_dir: str) -> tuple[DataFrame, int]:
    """Write the feed for a single-turn reward model; return its records and the number of skipped pairs.

    Records go to ``first_turns/skipped=false``; the ids of pairs without a reply go to the ``skipped=true`` partition.
    """
    columns = (f"{side}_{suffix}" for suffix in ("turn_no", "first") for side in SIDES)
    records = with_first_turns(pairs).select(
        "pair_id", *columns, isnull("chosen_first").alias("skipped")
    )
    saved = save_table(records, f"{out_dir}/first_turns", partition_by="skipped")
    return (
        saved.filter(~col("skipped")).drop("skipped"),
        saved.filter("skipped").count(),
    )
