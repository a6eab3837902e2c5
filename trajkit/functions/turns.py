"""Column expressions for conversations, represented as arrays of ``(role, content)`` turns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_position,
    concat,
    floor,
    format_string,
    get,
    length,
    lit,
    nullif,
    size,
    struct,
    substring,
    transform,
    try_element_at,
    when,
)

from trajkit.functions.numeric import or_zero
from trajkit.functions.text import null_to_empty

ASSISTANT = "assistant"
CHARS_PER_TOKEN = 4
PREVIEW_CHARS = 120
CONTINUATION_CHARS = 200


def content_length(turns: Column) -> Column:
    """Return the total content length of all turns, in code points."""
    return aggregate(
        turns,
        lit(0).cast("long"),
        lambda acc, turn: acc + or_zero(length(turn.content)),
    )


def estimated_tokens(turns: Column) -> Column:
    """Estimate the token count without a tokenizer: one token per four characters, rounded down."""
    return floor(content_length(turns) / CHARS_PER_TOKEN)


def branch_turns(conversation: Column, prompt: Column) -> Column:
    """Drop the first ``size(prompt)`` turns, without checking that they match the prompt."""
    return F.slice(conversation, size(prompt) + 1, size(conversation))


def starts_with(turns: Column, prefix: Column) -> Column:
    """Return whether ``turns`` starts with ``prefix``. Roles and contents are compared with null-safe equality."""
    return F.slice(turns, 1, size(prefix)) == prefix


def strip_prompt(conversation: Column, prompt: Column) -> Column:
    """Remove the prompt prefix if present; otherwise return the conversation unchanged."""
    return when(
        starts_with(conversation, prompt), branch_turns(conversation, prompt)
    ).otherwise(conversation)


def prompt_relation(conversation: Column, prompt: Column) -> Column:
    """Classify a conversation relative to its prompt as 'equal', 'extends', 'shorter' or 'differs'."""
    return (
        when(conversation == prompt, "equal")
        .when(starts_with(conversation, prompt), "extends")
        .when(starts_with(prompt, conversation), "shorter")
        .otherwise("differs")
    )


def first_reply_index(conversation: Column, prompt: Column) -> Column:
    """Return the zero-based index in ``conversation`` of the first assistant turn after the prompt, or null if none."""
    return (
        nullif(
            array_position(branch_turns(conversation, prompt).role, ASSISTANT), lit(0)
        ).cast("int")
        + size(prompt)
        - 1
    )


def both_have_reply(prompt: Column, chosen: Column, rejected: Column) -> Column:
    """Return whether both branches contain an assistant turn, which is required to compare their first replies."""
    return (
        first_reply_index(chosen, prompt).isNotNull()
        & first_reply_index(rejected, prompt).isNotNull()
    )


def last_reply(turns: Column) -> Column:
    """Return the content of the last assistant turn, or ``''``. An empty reply never falls back to an earlier turn."""
    replies = F.filter(turns, lambda turn: turn.role == ASSISTANT)
    return null_to_empty(try_element_at(replies, lit(-1)).content)


def continuation_prefix(
    conversation: Column, prompt: Column, max_chars: int = CONTINUATION_CHARS
) -> Column:
    """Return the first ``max_chars`` characters of the turn after the prompt, regardless of role, or ``''``."""
    return substring(
        null_to_empty(get(conversation, size(prompt)).content), 1, max_chars
    )


def append_reply(prompt: Column, reply: Column) -> Column:
    """Append ``reply`` to the prompt as an assistant turn."""
    return concat(
        prompt,
        array(
            struct(lit(ASSISTANT).alias("role"), null_to_empty(reply).alias("content"))
        ),
    )


def as_text(turns: Column) -> Column:
    """Format a conversation as input for text models, with one ``role: content`` line per turn."""
    lines = transform(
        turns,
        lambda turn: concat(
            null_to_empty(turn.role), lit(": "), null_to_empty(turn.content)
        ),
    )
    return array_join(lines, "\n")


def preview(turn: Column) -> Column:
    """Format a turn as ``[role] truncated content...``, or return null for a null turn."""
    snippet = substring(null_to_empty(turn.content), 1, PREVIEW_CHARS)
    return when(
        turn.isNotNull(), format_string("[%s] %s...", null_to_empty(turn.role), snippet)
    )
