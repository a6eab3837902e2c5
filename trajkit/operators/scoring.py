"""Score conversations with a pluggable scorer."""

from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit

from trajkit.functions.turns import as_text, continuation_prefix, append_reply
from trajkit.operators.conversations import with_first_turns
from trajkit.operators.logs import RUN_PAIR_KEY, get_generations
from trajkit.operators.ranking import with_row_number
from trajkit.operators.relational import explode_columns
from trajkit.operators.skew import salted_join
from trajkit.sources.schemas import SIDES
from trajkit.sources.scratch import materialize


class Scorer(Protocol):
    """Interface for text scorers. ``trajkit.models.scorers`` implements it for word weights and for any Python model."""

    def score(self, texts: DataFrame) -> DataFrame:
        """Replace ``text`` with its ``score``. The other columns form the row's unique key and are preserved."""


def score_pair_sides(pairs: DataFrame, scorer: Scorer) -> DataFrame:
    """Score each pair's full chosen and rejected conversations, returning one row per ``side``."""
    side_texts = explode_columns(
        side=SIDES, text=[as_text(col(side)) for side in SIDES]
    )
    return scorer.score(pairs.select("pair_id", side_texts))


def build_subject_texts(pairs: DataFrame) -> DataFrame:
    """Build the reward model inputs for each pair, one ``text`` per ``subject``.

    'chosen' and 'rejected' are the full conversations. If both branches contain an assistant turn, 'chosen_first'
    and 'rejected_first' are the prompt followed by that branch's first assistant turn.
    """
    subjects = [*SIDES, *(f"{side}_first" for side in SIDES)]
    return (
        with_first_turns(pairs)
        .select(
            "pair_id",
            explode_columns(subject=subjects, turns=[col(name) for name in subjects]),
        )
        .filter(col("turns").isNotNull())
        .select("pair_id", "subject", as_text(col("turns")).alias("text"))
    )


def build_generation_texts(generations: DataFrame, pairs: DataFrame) -> DataFrame:
    """Inner join generations to their pairs and add ``text``, the prompt with the reply as the next assistant turn."""
    joined = salted_join(
        generations, pairs.select("pair_id", "prompt"), ["pair_id"], ["gen_id"]
    )
    return joined.withColumn("text", as_text(append_reply(col("prompt"), col("reply"))))


def rescore_candidates(
    generations: DataFrame, pairs: DataFrame, scorer: Scorer
) -> DataFrame:
    """Score each best-of-N candidate as the next assistant turn after its prompt, and add its rank as ``place``."""
    candidate_texts = build_generation_texts(
        get_generations(generations, "best_of_n"), pairs
    )
    scored = materialize(
        scorer.score(
            candidate_texts.select("gen_id", *RUN_PAIR_KEY, "sample_no", "text")
        )
    )
    ranked = with_row_number(
        scored, RUN_PAIR_KEY, [desc("score"), "sample_no", "gen_id"], "place"
    )
    return ranked.select("gen_id", *RUN_PAIR_KEY, "score", col("place").cast("int"))


def build_chosen_start_texts(pairs: DataFrame) -> DataFrame:
    """Build each pair's 'chosen_start' ``text``: the prompt followed by a prefix of the human-written next turn."""
    conversation = append_reply(
        col("prompt"), continuation_prefix(col("chosen"), col("prompt"))
    )
    return pairs.select(
        "pair_id",
        lit("chosen_start").alias("subject"),
        as_text(conversation).alias("text"),
    )


def rescore_samples(
    generations: DataFrame, pairs: DataFrame, scorer: Scorer
) -> DataFrame:
    """Score each sampled reply and the prefix of the human reply as responses to the same prompt."""
    sampled_pair_ids = (
        generations.filter(col("kind") == "sample").select("pair_id").distinct()
    )
    sampled_pairs = materialize(
        pairs.select("pair_id", "prompt", "chosen").join(
            sampled_pair_ids, "pair_id", "semi"
        )
    )
    sample_texts = build_generation_texts(
        get_generations(generations, "sample"), sampled_pairs
    )
    generated_scores = materialize(
        scorer.score(sample_texts.select("gen_id", *RUN_PAIR_KEY, "text"))
    )
    human_scores = scorer.score(build_chosen_start_texts(sampled_pairs)).select(
        "pair_id", col("score").alias("rm_score_chosen")
    )
    return salted_join(generated_scores, human_scores, ["pair_id"], ["gen_id"]).select(
        "gen_id",
        *RUN_PAIR_KEY,
        col("score").alias("rm_score_generated"),
        "rm_score_chosen",
        (col("score") - col("rm_score_chosen")).alias("rm_score_delta"),
    )
