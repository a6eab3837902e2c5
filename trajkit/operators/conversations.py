"""Format preference pairs for trainers, reward models and human review."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    col,
    concat,
    get,
    greatest,
    lit,
    posexplode_outer,
    size,
    transform,
    when,
)

from trajkit.functions import turns
from trajkit.operators.relational import explode_columns
from trajkit.operators.split import (
    DEFAULT_SPLIT,
    TEST,
    TRAIN,
    SplitRule,
    take_pairs_per_split,
    filter_split,
    with_split,
    with_split_rank,
)
from trajkit.sources.schemas import SIDES, TURN_LIST_COLUMNS
from trajkit.sources.scratch import materialize

PREVIEWED_PROMPT_TURNS = 3


def has_first_replies() -> Column:
    """Return whether both branches of a pair contain an assistant turn."""
    return turns.both_have_reply(*map(col, TURN_LIST_COLUMNS))


def explode_turns(df: DataFrame, turns_col: str, keep_cols: Sequence[str]) -> DataFrame:
    """Explode ``turns_col`` to one row per turn with ``keep_cols``, 0-based ``turn_no``, ``role`` and ``content``."""
    exploded = df.select(
        *keep_cols, posexplode_outer(turns_col).alias("turn_no", "turn")
    )
    return exploded.filter(col("turn_no").isNotNull()).select(
        *keep_cols, "turn_no", "turn.role", "turn.content"
    )


def explode_pair_turns(pairs: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Explode a pair's three turn lists to one row per turn, with the source column in ``list_name``."""
    turn_lists = pairs.select(
        *keep_cols,
        explode_columns(
            list_name=TURN_LIST_COLUMNS, turns=[col(name) for name in TURN_LIST_COLUMNS]
        ),
    )
    return explode_turns(turn_lists, "turns", [*keep_cols, "list_name"])


def with_sft_messages(pairs: DataFrame, single_prefix: bool = False) -> DataFrame:
    """Add ``messages``, the conversation for supervised fine-tuning: the prompt followed by the chosen side.

    This duplicates the prompt if the shards store full trajectories. With ``single_prefix``, the prompt is
    prepended only if the side does not already start with it. ``prompt_added`` records whether it was prepended.
    """
    needs_prompt = (
        ~turns.starts_with(col("chosen"), col("prompt")) if single_prefix else lit(True)
    )
    messages = when(col("prompt_added"), concat("prompt", "chosen")).otherwise(
        col("chosen")
    )
    return pairs.withColumn("prompt_added", needs_prompt).withColumn(
        "messages", messages
    )


def without_repeated_prompt(pairs: DataFrame) -> DataFrame:
    """Strip the prompt from each side that starts with it, because preference trainers prepend it themselves."""
    return pairs.withColumns(
        {side: turns.strip_prompt(col(side), col("prompt")) for side in SIDES}
    )


def with_first_turns(pairs: DataFrame) -> DataFrame:
    """Add a truncated version of each side in the format a single-turn reward model was trained on.

    Adds ``<side>_turn_no``, the index of the branch's first assistant turn, and ``<side>_first``, the prompt
    followed by that turn. Both conversations are null unless both branches have an assistant turn.
    """
    reply_indexes = {
        f"{side}_turn_no": turns.first_reply_index(col(side), col("prompt"))
        for side in SIDES
    }
    both_have_reply = (
        col("chosen_turn_no").isNotNull() & col("rejected_turn_no").isNotNull()
    )
    truncated = {
        f"{side}_first": when(
            both_have_reply, array_append("prompt", get(side, f"{side}_turn_no"))
        )
        for side in SIDES
    }
    return pairs.withColumns(reply_indexes).withColumns(truncated)


def extract_last_replies(pairs: DataFrame) -> DataFrame:
    """Return each pair's ``source`` and the last assistant ``reply`` of its chosen side, or ``''`` if there is none."""
    return pairs.select(
        "pair_id", "source", turns.last_reply(col("chosen")).alias("reply")
    )


def extract_human_replies(
    pairs: DataFrame, rule: SplitRule = DEFAULT_SPLIT
) -> DataFrame:
    """Return the non-empty replies from ``extract_last_replies`` with their pair's ``split``.

    Train replies are the reference corpus for measuring memorisation; test replies represent unseen human
    text. The replies are materialized, so the shards are parsed once regardless of the number of consumers.
    """
    return with_split(materialize(extract_last_replies(pairs)), rule).filter(
        col("reply") != ""
    )


def build_training_corpus(
    pairs: DataFrame, rule: SplitRule = DEFAULT_SPLIT, max_docs: int | None = None
) -> DataFrame:
    """Return the human replies in the train split, optionally limited to the first ``max_docs`` in split order."""
    corpus = filter_split(extract_human_replies(pairs, rule), TRAIN)
    if max_docs is None:
        return corpus
    return (
        with_split_rank(corpus, rule.seed, "doc_rank")
        .filter(col("doc_rank") <= max_docs)
        .drop("doc_rank")
    )


def previews(ranked_pairs: DataFrame) -> DataFrame:
    """Build truncated previews of the prompt and both branches from ``take_pairs_per_split`` output."""
    prompt_previews = transform(
        F.slice("prompt", 1, PREVIEWED_PROMPT_TURNS), turns.preview
    )
    branches = {side: turns.branch_turns(col(side), col("prompt")) for side in SIDES}
    return ranked_pairs.select(
        "split",
        "split_rank",
        "pair_id",
        array_join(prompt_previews, "\n").alias("prompt_preview"),
        greatest(size("prompt") - PREVIEWED_PROMPT_TURNS, lit(0)).alias("more_turns"),
        *(
            size(branch).alias(f"{side}_branch_turns")
            for side, branch in branches.items()
        ),
        *(
            turns.preview(get(branch, 0)).alias(f"{side}_preview")
            for side, branch in branches.items()
        ),
    )


def select_evaluation_sample(
    pairs: DataFrame,
    max_eval: int = 500,
    num_samples: int = 10,
    diversity_prompts: int = 30,
    rule: SplitRule = DEFAULT_SPLIT,
) -> DataFrame:
    """Select the first ``max_eval`` test pairs for expensive model calls, with flags for how each is used.

    Pairs that cannot be scored on their first replies still count towards the limits.
    """
    rank = col("split_rank")
    return filter_split(take_pairs_per_split(pairs, max_eval, rule), TEST).select(
        *pairs.columns,
        rank.alias("eval_rank"),
        (rank <= num_samples).alias("for_samples"),
        (rank <= diversity_prompts).alias("for_diversity"),
        (~has_first_replies()).alias("first_turn_skipped"),
    )
