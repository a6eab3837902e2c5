"""Per-token log-probabilities, and the preference losses built on them."""

from pyspark.sql import Column
from pyspark.sql.functions import greatest, lit, try_divide, when

from trajkit.functions.numeric import softplus

# Maximum context length, in tokens, when a model scores a conversation.
SCORING_CONTEXT = 4096


def scored_logprob(
    token: Column,
    position: Column,
    pad_token_id: Column,
    context_length: int = SCORING_CONTEXT,
) -> Column:
    """Return a token's log-probability, or null if it is padding, at position 0 or outside the context window."""
    return when(
        position.between(1, context_length - 1) & (token.token_id != pad_token_id),
        token.logprob,
    )


def log_ratio(token: Column) -> Column:
    """Return a token's policy log-probability minus its log-probability under the frozen reference model."""
    return token.policy_lp.cast("double") - token.ref_lp.cast("double")


def ipo_residual(gap: Column, beta: Column) -> Column:
    """Return the per-token log-ratio gap minus the IPO target ``1 / (2 beta)``, or null if beta is 0."""
    return gap - try_divide(lit(1.0), 2 * beta)


def pair_loss(
    loss_type: Column, beta: Column, margin: Column, per_token_gap: Column
) -> Column:
    """Compute the sigmoid (DPO), hinge or IPO loss of a pair. Any other loss type yields null."""
    return (
        when(loss_type == "sigmoid", softplus(-margin))
        .when(loss_type == "hinge", greatest(1 - margin, lit(0.0)))
        .when(loss_type == "ipo", ipo_residual(per_token_gap, beta) ** 2)
    )
