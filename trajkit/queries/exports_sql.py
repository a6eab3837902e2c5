"""DuckDB SQL equivalents of the ``exports`` queries."""

from trajkit.queries.inputs_sql import (
    CONFIGURED_PAIRS,
    FILTERED_PAIRS,
    branch,
    chars,
    starts_with,
    explode_turns_query,
)

_SIDES = ", ".join(
    f"if({starts_with(side, 'prompt')}, {branch(side)}, {side})"
    for side in ("chosen", "rejected")
)

_FEEDS = f"""{FILTERED_PAIRS},
sft AS (SELECT pair_id, split, list_concat(prompt, chosen) AS turns FROM kept),
dpo AS (
    SELECT pair_id, split, unnest(['prompt', 'chosen', 'rejected']) AS list_name, unnest([prompt, {_SIDES}]) AS turns
    FROM kept)"""

SFT_FEED_EXPORT = f"WITH {_FEEDS} {explode_turns_query('sft', 'pair_id, split')}"

PREFERENCE_FEED_EXPORT = (
    f"WITH {_FEEDS} {explode_turns_query('dpo', 'pair_id, split, list_name')}"
)

SFT_MESSAGES_SINGLE_PREFIX = f"""WITH {FILTERED_PAIRS},
messages AS (
    SELECT pair_id, NOT {starts_with("chosen", "prompt")} AS prompt_added,
        if(prompt_added, list_concat(prompt, chosen), chosen) AS turns
    FROM kept)
SELECT pair_id, turn_no, role, content, prompt_added FROM ({explode_turns_query("messages", "pair_id, prompt_added")})"""

TWO_STAGE_FEED_RESUME = f"""WITH {_FEEDS}
SELECT stage, split, count(DISTINCT pair_id) AS records, sum(len(written))::BIGINT AS turns,
    sum({chars("written")})::BIGINT AS chars
FROM (
    SELECT 'sft' AS stage, pair_id, split, turns AS written FROM sft
    UNION ALL SELECT 'dpo', pair_id, split, turns FROM dpo)
GROUP BY stage, split"""

CONFIGURED_FEED_EXPORT = f"""WITH {CONFIGURED_PAIRS}
SELECT config_id, stage, pair_id, split, len(written) AS turns, {chars("written")} AS chars
FROM (
    SELECT *, unnest(['sft', 'dpo']) AS stage,
        unnest([list_concat(prompt, chosen), list_concat(prompt, {_SIDES})]) AS written
    FROM configured)"""

EXPORTED_PAIR_SIZES = f"""WITH {FILTERED_PAIRS}
SELECT pair_id, source, score_delta, len(everything) AS turns, {chars("everything")} AS chars
FROM (SELECT *, list_concat(prompt, chosen, rejected) AS everything FROM kept)"""
