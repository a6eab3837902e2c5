"""Simple, independent DuckDB reference implementations for the parts of ``queries`` that SQL can express."""


def _lower(text: str) -> str:
    return (
        f"translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def _words(text: str, pattern: str = r"[^\x20\x09-\x0D]+") -> str:
    return f"regexp_extract_all(coalesce({text}, ''), '{pattern}')"


_LICENCE_WORDS = _words(_lower("text"), r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

EXACT_TOP_K = """
WITH whole AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM whole AS q JOIN whole AS c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 5"""

UNIGRAM_BASE_SCORES = f"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append({_words(_lower("text"))}, ' end')) AS token FROM documents_with_folds),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
    sum(log10((coalesce(c, 0) + 0.5) / (n + 0.5 * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY ALL"""

URL_RULE_VERDICTS = f"""
WITH rules(verdict, domain, prefix) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'), ('block', 'example.com', '/de/'),
        ('allow', 'org', '/fr/')),
parts AS (
    SELECT page_id, {_lower("coalesce(regexp_extract(url, '://([^/?#]*)', 1), '')")} AS host,
        coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages)
SELECT page_id, host, path, domain || prefix AS rule, coalesce(verdict, 'allow') AS verdict
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(domain || prefix) DESC) = 1"""

SUBSTRING_DEDUP = f"""
WITH split AS (SELECT doc_id, {_words("text")} AS words FROM documents),
placed AS (SELECT doc_id, unnest(range(len(words))) AS place, unnest(words) AS word, len(words) AS n FROM split),
windows AS (
    SELECT *, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 0 PRECEDING AND 49 FOLLOWING)
        AS passage
    FROM placed),
judged AS (SELECT *, place + 50 <= n AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS repeated FROM windows),
covered AS (SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS cut FROM judged)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (cut) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT cut), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id"""

LICENCE_PHRASE_PLACES = f"""
WITH split AS (SELECT doc_id, {_LICENCE_WORDS} AS words FROM documents),
placed AS (SELECT doc_id, unnest(range(len(words))) AS place, unnest(words) AS word FROM split),
labelled AS (
    SELECT doc_id, place, concat_ws(' ', word, lead(word) OVER ahead) AS two,
        concat_ws(' ', two, lead(word, 2) OVER ahead) AS three,
        CASE WHEN two = 'cc by' THEN 'cc-by' WHEN three = 'general public license' THEN 'gpl'
            WHEN three = 'all rights reserved' THEN 'reserved' END AS label
    FROM placed WINDOW ahead AS (PARTITION BY doc_id ORDER BY place))
SELECT doc_id, len(words) AS n_words, count(label) AS n_base, min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN (FROM labelled WHERE label IS NOT NULL) USING (doc_id) GROUP BY ALL"""

FILL_IN_MIDDLE_ROUND_TRIP = """
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole, length(whole) AS n,
        list_transform([1, 9, 17, 25], lambda place: ('0x' || substr(sha256('1:' || doc_id), place, 8))::BIGINT) AS h
    FROM documents),
cut AS (
    SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS low, greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
        CASE WHEN n = 0 OR regexp_matches(whole, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
            WHEN h[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form,
        '<P>' || substr(whole, 1, low) AS p, '<S>' || substr(whole, high + 1) AS s,
        '<M>' || substr(whole, low + 1, high - low) AS m
    FROM drawn)
SELECT doc_id, n, form, if(form = 'plain', NULL, low) AS prefix_chars,
    if(form = 'plain', NULL, high - low) AS middle_chars,
    sha256(CASE form WHEN 'psm' THEN p || s || m WHEN 'spm' THEN s || p || m ELSE whole END) AS output_sha256,
    sha256(whole) AS restored_sha256
FROM cut"""

GRID_DEVIATIONS = """
WITH entries AS (
    SELECT vec_id, unnest(range(len(embedding))) AS place, floor(64 * unnest(embedding)::DOUBLE)::BIGINT + 1000000 AS x
    FROM embeddings WHERE len(list_filter(embedding, lambda c: isfinite(c))) = len(embedding)),
gaps AS (SELECT vec_id, count(*) OVER same AS n, n * x - sum(x) OVER same AS gap FROM entries
    WINDOW same AS (PARTITION BY place))
SELECT vec_id, n, sum(gap * gap)::BIGINT AS deviation FROM gaps GROUP BY ALL"""

SUFFIX_ARRAY_DEDUP = """
WITH spelt AS (SELECT doc_id, encode(text) AS bytes, strlen(text) AS n FROM documents),
placed AS (
    SELECT doc_id, n, unnest(range(n)) AS place, unnest(regexp_extract_all(hex(bytes), '..')) AS byte,
        unnest(list_transform(range(n), lambda start: bytes[start + 1 : start + 100])) AS string
    FROM spelt),
judged AS (
    SELECT *, place + 100 <= n AND row_number() OVER (PARTITION BY string ORDER BY doc_id, place) > 1 AS repeated
    FROM placed),
covered AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 99 PRECEDING) AS cut,
        repeated AND sum(repeated::INT) OVER (PARTITION BY doc_id ORDER BY place ROWS 100 PRECEDING) = 1 AS opens
    FROM judged)
SELECT doc_id, count(byte) AS n_bytes, count(byte) FILTER (cut) AS n_removed, count(byte) FILTER (opens) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT cut), ''))) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id"""
