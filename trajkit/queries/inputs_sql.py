"""Shared DuckDB expressions and CTEs for the ``*_sql`` modules.

The reference queries favour simplicity over performance, using global sorts and pairwise joins, and share no
code with the Spark queries that they are compared with.
"""

WHITESPACE_CHARS = r"\t-\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"


def words(text: str) -> str:
    return f"regexp_extract_all(coalesce({text}, ''), '[^{WHITESPACE_CHARS}]+')"


def ngrams(tokens: str, n: int | str) -> str:
    start_positions = f"range(1, len({tokens}) - {n} + 2)"
    return f"list_transform({start_positions}, lambda i: array_to_string({tokens}[i : i + {n} - 1], ' '))"


def chars(turns: str) -> str:
    return f"coalesce(list_sum(list_transform({turns}, lambda t: length(t.content))), 0)::BIGINT"


def as_text(turns: str) -> str:
    lines = f"list_transform({turns}, lambda t: coalesce(t.role, '') || ': ' || coalesce(t.content, ''))"
    return f"array_to_string({lines}, chr(10))"


def branch(side: str) -> str:
    return f"{side}[len(prompt) + 1 :]"


def starts_with(turns: str, prefix: str) -> str:
    return f"(to_json({turns}[1 : len({prefix})]) = to_json({prefix}))"


def greater(left: str, right: str) -> str:
    return f"coalesce({left} > {right} AND NOT isnan({left}), false)"


def share(numerator: str, denominator: str) -> str:
    return f"coalesce({numerator} / nullif({denominator}, 0), 0)"


def _invalid_reason(column: str) -> str:
    invalid_field_template = (
        "coalesce(json_type(t, '$.{}'), 'missing') NOT IN ('VARCHAR', 'NULL')"
    )
    is_invalid_turn = f"{invalid_field_template.format('role')} OR {invalid_field_template.format('content')}"
    return f"""CASE
        WHEN {column} IS NULL THEN 'null_value'
        WHEN NOT json_valid({column}) THEN 'bad_json'
        WHEN json_type({column}) <> 'ARRAY' THEN 'not_array'
        WHEN len(list_filter(json_extract({column}, '$[*]'), lambda t: {is_invalid_turn})) > 0 THEN 'bad_turn' END"""


def _parse_turns_json(column: str) -> str:
    return f"""CASE WHEN reason IS NULL THEN from_json({column}, '[{{"role": "VARCHAR", "content": "VARCHAR"}}]') END"""


VALIDATED_ROWS = f"""
faults AS MATERIALIZED (
    SELECT *, {_invalid_reason("prompt")} AS in_prompt, {_invalid_reason("chosen")} AS in_chosen, {_invalid_reason("rejected")} AS in_rejected
    FROM shard_rows),
checked AS MATERIALIZED (
    SELECT *,
        if(contains(file_name, '_shard_'), regexp_extract(file_name, '(?s)^(.*)_shard_', 1), 'unknown') AS source,
        CASE WHEN in_prompt IS NOT NULL THEN 'prompt' WHEN in_chosen IS NOT NULL THEN 'chosen'
            WHEN in_rejected IS NOT NULL THEN 'rejected' WHEN score_delta IS NULL THEN 'score_delta' END AS bad_column,
        coalesce(in_prompt, in_chosen, in_rejected, if(score_delta IS NULL, 'null_value', NULL)) AS reason,
        {greater("score_delta", "0")} AS positive
    FROM faults)"""

OUTCOME_COUNTS = """count(*) AS total_rows, count(reason) AS invalid,
    count(*) FILTER (reason IS NULL AND positive) AS kept,
    count(*) FILTER (reason IS NULL AND NOT positive) AS dropped"""

VALID_PAIRS = f"""{VALIDATED_ROWS},
valid AS MATERIALIZED (
    SELECT pair_id, folder, file_name, row_index, source, score_delta, positive, md5('42:' || pair_id) AS lot,
        {_parse_turns_json("prompt")} AS prompt, {_parse_turns_json("chosen")} AS chosen, {_parse_turns_json("rejected")} AS rejected
    FROM checked WHERE reason IS NULL)"""

FILTERED_PAIRS = f"""{VALID_PAIRS},
kept AS MATERIALIZED (
    SELECT *,
        if(row_number() OVER (ORDER BY lot) <= (count(*) OVER () + 19) // 20, 'test', 'train') AS split,
        len(prompt) + list_position(list_transform({branch("chosen")}, lambda t: t.role), 'assistant') AS chosen_at,
        len(prompt) + list_position(list_transform({branch("rejected")}, lambda t: t.role), 'assistant') AS rejected_at,
        chosen_at IS NOT NULL AND rejected_at IS NOT NULL AS has_replies
    FROM valid WHERE positive)"""

CONFIGURED_PAIRS = f"""{VALID_PAIRS},
configured AS MATERIALIZED (
    SELECT config_id, valid.*,
        if(row_number() OVER (PARTITION BY config_id ORDER BY lot)
            <= ceil(count(*) OVER (PARTITION BY config_id) * coalesce(test_split, 0.05)), 'test', 'train') AS split
    FROM train_configs JOIN valid USING (folder)
    WHERE starts_with(file_name, coalesce(source_filter, ''))
        AND {greater("score_delta", "coalesce(score_delta_threshold, 0)")})"""

REPLIES = f"""{FILTERED_PAIRS},
replies AS MATERIALIZED (
    SELECT *, {words("reply")} AS tokens, row_number() OVER (PARTITION BY split ORDER BY lot) AS doc_rank
    FROM (
        SELECT pair_id, source, split, lot, list_filter(chosen, lambda t: t.role = 'assistant')[-1].content AS reply
        FROM kept)
    WHERE reply <> '')"""

CORPUS = f"""{REPLIES},
corpus AS MATERIALIZED (
    SELECT pair_id, doc_rank, unnest({ngrams("tokens", 8)}) AS ngram FROM replies WHERE split = 'train')"""

TEXTS = f"""
texts AS MATERIALIZED (
    SELECT gen_id, run_id, pair_id, created_at, coalesce(reply, '') AS reply, {words("reply")} AS tokens
    FROM (SELECT DISTINCT * FROM generations WHERE kind = 'diversity'))"""

TEXT_OVERLAP = f"""{CORPUS}, {TEXTS},
placed AS MATERIALIZED (
    SELECT gen_id, run_id, unnest({ngrams("tokens", 8)}) AS ngram, unnest(range(1, len(tokens) - 6)) AS place
    FROM texts),
hits AS MATERIALIZED (SELECT * FROM placed WHERE ngram IN (SELECT ngram FROM corpus)),
text_overlap AS (
    SELECT texts.*, greatest(len(tokens) - 7, 0) AS generated, coalesce(matched, 0) AS matched
    FROM texts LEFT JOIN (SELECT gen_id, count(*) AS matched FROM hits GROUP BY ALL) USING (gen_id))"""

SCORES = """
newest_scores AS MATERIALIZED (
    SELECT * FROM pair_scores
    QUALIFY row_number() OVER (PARTITION BY run_id, pair_id, subject ORDER BY scored_at DESC, score_id DESC) = 1),
scores AS MATERIALIZED (
    SELECT run_id, pair_id, list(subject) AS subjects,
        max(score) FILTER (subject = 'chosen') AS chosen_score,
        max(score) FILTER (subject = 'rejected') AS rejected_score,
        max(score) FILTER (subject = 'chosen_first') AS chosen_first_score,
        max(score) FILTER (subject = 'rejected_first') AS rejected_first_score,
        max(score) FILTER (subject = 'chosen_start') AS chosen_start_score,
        chosen_score - rejected_score AS full_delta,
        chosen_first_score - rejected_first_score AS first_delta
    FROM newest_scores GROUP BY run_id, pair_id)"""

CANDIDATES = """
candidates AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY run_id, pair_id ORDER BY score DESC, sample_no, gen_id) AS place
    FROM (
        SELECT DISTINCT gen_id, run_id, pair_id, sample_no, reply, score
        FROM generations JOIN generation_scores USING (gen_id)
        WHERE kind = 'best_of_n' AND isfinite(score))),
picks AS (
    SELECT run_id, pair_id, count(*) AS candidates,
        first(gen_id ORDER BY place) AS best_gen_id, first(reply ORDER BY place) AS best_reply,
        last(gen_id ORDER BY place) AS worst_gen_id, last(reply ORDER BY place) AS worst_reply,
        list(score ORDER BY place) AS all_scores, max(score) - min(score) AS score_spread
    FROM candidates GROUP BY ALL)"""


def word_scores_subquery(relation: str, keys: str) -> str:
    """Build a subquery that computes ``words_used`` and the word-weight reward ``score`` for each row's ``turns``."""
    return f"""(
    SELECT {keys}, count(word)::INT AS words_used, {share("sum(weight)", "count(word)")} AS score
    FROM (SELECT {keys}, unnest(list_append({words(as_text("turns"))}[1:4096], NULL)) AS word FROM {relation})
        LEFT JOIN scorer_weights USING (word)
    GROUP BY {keys})"""


def explode_turns_query(relation: str, keys: str) -> str:
    """Build a query that explodes ``turns`` into one row per turn."""
    return f"""
SELECT {keys}, turn_no::INT AS turn_no, turn.role AS role, turn.content AS content
FROM (SELECT {keys}, unnest(range(len(turns))) AS turn_no, unnest(turns) AS turn FROM {relation})"""
