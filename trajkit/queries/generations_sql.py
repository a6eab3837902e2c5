"""DuckDB SQL reference implementations of the ``generations`` queries."""

from trajkit.queries.inputs_sql import (
    CORPUS,
    WHITESPACE_CHARS,
    TEXT_OVERLAP,
    TEXTS,
    ngrams,
    share,
    words,
)


def _distinct_n_subquery(relation: str, keys: str) -> str:
    """Build a subquery that computes ``distinct_1`` and ``distinct_2`` per group."""
    return f"""(
    SELECT {keys}, {share("len(list_distinct(ones))", "len(ones)")} AS distinct_1,
        {share("len(list_distinct(twos))", "len(twos)")} AS distinct_2
    FROM (
        SELECT {keys}, flatten(list(tokens)) AS ones, flatten(list({ngrams("tokens", 2)})) AS twos
        FROM {relation} GROUP BY {keys}))"""


_TOKENIZED = rf"""
cleaned AS (
    SELECT gen_id, run_id, pair_id,
        ' ' || reply.regexp_replace('[{WHITESPACE_CHARS}]+$', '').replace('<skipped>', '').replace('-' || chr(10), '')
            .replace('&quot;', '"').replace('&amp;', '&').replace('&lt;', '<').replace('&gt;', '>') || ' ' AS padded
    FROM texts),
spaced AS (
    SELECT *, padded.regexp_replace('([!-&(-+/:-@\[-`{{-~])', ' \1 ', 'g')
        .regexp_replace('([^0-9])([.,])', '\1 \2 ', 'g').regexp_replace('([.,])([^0-9])', ' \1 \2', 'g')
        .regexp_replace('([0-9])(-)', '\1 \2 ', 'g') AS apart
    FROM cleaned),
tokenized AS MATERIALIZED (
    SELECT gen_id, run_id, pair_id, {words("apart")} AS pieces, len(pieces)::INT AS token_count FROM spaced)"""

_BLEU = f"""{_TOKENIZED},
counted AS MATERIALIZED (
    SELECT gen_id, run_id, pair_id, n, ngram, count(*) AS times
    FROM (SELECT *, unnest({ngrams("pieces", "n")}) AS ngram FROM (SELECT *, unnest([1, 2, 3, 4]) AS n FROM tokenized))
    GROUP BY ALL),
clipped AS (
    SELECT own.gen_id, own.n, own.times, least(own.times, coalesce(max(other.times), 0)) AS matched
    FROM counted AS own LEFT JOIN counted AS other ON own.run_id = other.run_id AND own.pair_id = other.pair_id
        AND own.ngram = other.ngram AND own.gen_id <> other.gen_id
    GROUP BY own.gen_id, own.n, own.ngram, own.times),
orders AS (SELECT gen_id, n, sum(times) AS total, sum(matched) AS matches FROM clipped GROUP BY ALL),
precisions AS (
    SELECT gen_id, sum(matches) > 0 AS any_match, exp(avg(ln(if(matches > 0, matches, pow(0.5, z)) / total))) AS mean
    FROM (SELECT *, count(*) FILTER (matches = 0) OVER (PARTITION BY gen_id ORDER BY n) AS z FROM orders) GROUP BY ALL),
nearest AS (
    SELECT own.gen_id, run_id, pair_id, own.token_count,
        first(other.token_count ORDER BY abs(other.token_count - own.token_count), other.token_count) AS ref_length
    FROM tokenized AS own JOIN tokenized AS other USING (run_id, pair_id)
    WHERE own.gen_id <> other.gen_id GROUP BY ALL),
bleu_scores AS (
    SELECT nearest.*,
        if(any_match, 100 * mean * if(token_count < ref_length, exp(1 - ref_length / token_count), 1), 0) AS bleu
    FROM nearest LEFT JOIN precisions USING (gen_id))"""

_TONE = """
tone AS (
    SELECT run_id, count(informal) AS num_texts, count(*) - count(informal) AS unrated,
        coalesce(avg(informal), 0) AS mean_informal_prob
    FROM texts LEFT JOIN (
        SELECT DISTINCT gen_id, if(regexp_matches(tone_label, '(?i)informal'), score, 1 - score) AS informal
        FROM tone_predictions WHERE tone_label IS NOT NULL AND isfinite(score)) USING (gen_id)
    GROUP BY run_id)"""

EXTRA_METRICS_WITHOUT_MAUVE = f"""WITH {TEXT_OVERLAP}, {_BLEU}, {_TONE},
sizes AS (
    SELECT run_id, sum(size)::BIGINT AS num_texts, count(*) AS num_prompts,
        min(size) AS min_samples, max(size) AS max_samples
    FROM (SELECT run_id, count(*) AS size FROM texts GROUP BY run_id, pair_id) GROUP BY ALL),
rates AS (SELECT run_id, {share("sum(matched)", "sum(generated)")} AS overlap_rate FROM text_overlap GROUP BY ALL)
SELECT sizes.*, distinct_1, distinct_2, self_bleu, overlap_rate, mean_informal_prob
FROM sizes JOIN {_distinct_n_subquery("texts", "run_id")} USING (run_id) JOIN rates USING (run_id) JOIN tone USING (run_id)
    LEFT JOIN (SELECT run_id, avg(bleu) AS self_bleu FROM bleu_scores GROUP BY ALL) USING (run_id)
WHERE run_id IN (SELECT run_id FROM eval_runs WHERE extra_metrics)"""

DISTINCT_N = f"""WITH {TEXTS}
SELECT run_id, n, len(everything) AS total_ngrams, len(list_distinct(everything)) AS unique_ngrams,
    {share("unique_ngrams", "total_ngrams")} AS ratio
FROM (
    SELECT run_id, n, flatten(list({ngrams("tokens", "n")})) AS everything
    FROM (SELECT *, unnest([1, 2]) AS n FROM texts) GROUP BY run_id, n)"""

BLEU_TOKENS = f"""WITH {TEXTS}, {_TOKENIZED}
SELECT gen_id, coalesce(array_to_string(pieces, ' '), '') AS tokens, token_count FROM tokenized"""

SELF_BLEU_SCORES = f"WITH {TEXTS}, {_BLEU} SELECT * FROM bleu_scores"

PROMPT_DIVERSITY = f"""WITH {TEXTS}, {_BLEU}
SELECT *
FROM (SELECT run_id, pair_id, count(*) AS samples, count(DISTINCT reply) AS unique_replies FROM texts GROUP BY ALL)
    JOIN {_distinct_n_subquery("texts", "run_id, pair_id")} USING (run_id, pair_id)
    LEFT JOIN (SELECT run_id, pair_id, avg(bleu) AS self_bleu FROM bleu_scores GROUP BY ALL) USING (run_id, pair_id)"""

REPEATED_PHRASES = f"""WITH {TEXTS}
SELECT run_id, (row_number() OVER (PARTITION BY run_id ORDER BY prompts DESC, occurrences DESC, phrase))::INT AS place,
    phrase, prompts, occurrences
FROM (
    SELECT run_id, phrase, count(DISTINCT pair_id) AS prompts, count(*) AS occurrences
    FROM (SELECT run_id, pair_id, unnest({ngrams("tokens", 4)}) AS phrase FROM texts) GROUP BY ALL)
QUALIFY place <= 20"""

INFORMAL_PROBABILITY = f"WITH {TEXTS}, {_TONE} SELECT * FROM tone"

TRAIN_NGRAM_INDEX = f"""WITH {CORPUS}
SELECT ngram, count(*) AS occurrences, count(DISTINCT pair_id) AS docs FROM corpus GROUP BY ALL"""

TRAINING_OVERLAP = f"""WITH {TEXT_OVERLAP}
SELECT run_id, 8 AS ngram_size, sum(generated)::BIGINT AS generated_ngrams, sum(matched)::BIGINT AS matched_ngrams,
    {share("matched_ngrams", "generated_ngrams")} AS overlap_rate,
    (SELECT count(*) FROM replies WHERE split = 'train') AS training_docs_used,
    (SELECT count(DISTINCT ngram) FROM corpus) AS training_unique_ngrams
FROM text_overlap GROUP BY run_id"""

MEMORIZED_SPANS = f"""WITH {TEXT_OVERLAP},
starts AS (SELECT * FROM hits ANTI JOIN hits AS b ON b.gen_id = hits.gen_id AND b.place = hits.place - 1),
ends AS (SELECT * FROM hits ANTI JOIN hits AS b ON b.gen_id = hits.gen_id AND b.place = hits.place + 1),
spans AS (
    SELECT gen_id, starts.place AS first_word, min(ends.place) + 7 AS last_word
    FROM starts JOIN ends USING (gen_id) WHERE ends.place >= starts.place GROUP BY ALL)
SELECT gen_id, first_word::INT AS start_word, run_id, (last_word - first_word + 1)::INT AS span_words,
    array_to_string(tokens[first_word:last_word], ' ') AS span_text
FROM spans JOIN texts USING (gen_id)"""

OVERLAP_BY_CORPUS_SIZE = f"""WITH {TEXT_OVERLAP},
included AS (
    SELECT * FROM (SELECT doc_rank, unnest([50, 500, 5000, 50000, 0]) AS max_docs FROM replies WHERE split = 'train')
    WHERE max_docs = 0 OR doc_rank <= max_docs),
found AS (
    SELECT run_id, max_docs, count(*) AS matched
    FROM placed JOIN (SELECT DISTINCT max_docs, ngram FROM corpus JOIN included USING (doc_rank)) USING (ngram)
    GROUP BY ALL),
totals AS (SELECT run_id, sum(generated)::BIGINT AS generated_ngrams FROM text_overlap GROUP BY ALL)
SELECT run_id, max_docs, coalesce(docs, 0) AS training_docs_used, generated_ngrams,
    coalesce(matched, 0) AS matched_ngrams, {share("matched_ngrams", "generated_ngrams")} AS overlap_rate
FROM (SELECT *, unnest([50, 500, 5000, 50000, 0]) AS max_docs FROM totals)
    LEFT JOIN found USING (run_id, max_docs)
    LEFT JOIN (SELECT max_docs, count(*) AS docs FROM included GROUP BY ALL) USING (max_docs)"""

HUMAN_REPLY_YARDSTICK = f"""WITH {CORPUS},
held_out AS (SELECT * FROM replies WHERE split = 'test'),
rates AS (
    SELECT source, avg((ngram IN (SELECT ngram FROM corpus))::INT) AS rate
    FROM (SELECT source, unnest({ngrams("tokens", 8)}) AS ngram FROM held_out) GROUP BY source)
SELECT source, num_texts, distinct_1, distinct_2, coalesce(rate, 0) AS overlap_rate
FROM (SELECT source, count(*) AS num_texts FROM held_out GROUP BY ALL)
    JOIN {_distinct_n_subquery("held_out", "source")} USING (source) LEFT JOIN rates USING (source)"""
