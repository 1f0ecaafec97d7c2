"""DuckDB reference queries that the tests use to validate the archive jobs' output."""

from wardtalk.sql_fragments import (
    ALL_TOKENS,
    CHUNKS,
    POST_TEXTS,
    SCORED,
    TOKENS,
    build_chunks_cte,
)

YESTERDAY_POSTS = """
SELECT DISTINCT post_id, collection_name, handle, contents, posted_at,
       posted_at::DATE || 'T00:00:00' AS window_start, posted_at::DATE || 'T23:59:59' AS window_end
FROM posts
WHERE posted_at::DATE = (SELECT max(batch_date) - 1 FROM posts) AND lang = 'en'
  AND collection_name IN ('heart', 'brain', 'cancer', 'immune')
"""

CLEAN_POSTS = f"""
WITH {POST_TEXTS}
SELECT post_id, batch_date, handle, text AS contents,
       (length(texts.contents) - length(text))::INT AS quotes_removed,
       sentiment AS original_sentiment
FROM texts WHERE text <> ''
"""

LATE_ARRIVALS = f"""
WITH {POST_TEXTS}
SELECT posted_at::DATE AS posted_day, count(*) AS posts, count(*) FILTER (days > 0) AS late_posts,
       avg((days > 0)::INT) AS late_share, greatest(max(days), 0)::INT AS max_lag_days,
       max(received_at) AS complete_at
FROM (SELECT *, received_at::DATE - posted_at::DATE AS days FROM texts)
WHERE posted_at IS NOT NULL
GROUP BY ALL
"""

POST_VOLUMES = f"""
WITH {POST_TEXTS},
grains AS (
    SELECT 'collection_day' AS grain, collection AS name, batch_date::VARCHAR AS day, * FROM texts
    UNION ALL SELECT 'collection', collection, 'all', * FROM texts
    UNION ALL SELECT 'day', 'all', batch_date::VARCHAR, * FROM texts
    UNION ALL SELECT 'total', 'all', 'all', * FROM texts
)
SELECT grain, name AS collection_name, day AS batch_day, count(*) AS posts,
       count(*) FILTER (starts_with(contents, 'RT @')) AS reposts, count(DISTINCT author) AS authors
FROM grains
GROUP BY grain, name, day
"""

POST_ANNOTATIONS = f"""
WITH {POST_TEXTS},{TOKENS}
SELECT post_id,
       CASE WHEN text <> ''
            THEN [{{first_char: 0, last_char: (length(text) - 1)::INT, result: text}}]
            ELSE [] END AS document,
       coalesce(sentence, []) AS sentence, coalesce(token, []) AS token
FROM texts
LEFT JOIN (
    SELECT id, list({{
        first_char: first_char, last_char: (first_char + length(sentence) - 1)::INT,
        result: sentence
    }} ORDER BY first_char) AS sentence
    FROM sentences GROUP BY id
) USING (id)
LEFT JOIN (
    SELECT id, list(
        {{first_char: first_char, last_char: last_char, result: token}} ORDER BY first_char
    ) AS token
    FROM tokens GROUP BY id
) USING (id)
"""

POST_SENTENCES = f"""
WITH {POST_TEXTS},{TOKENS}
SELECT id AS post_id, sentence_no, sentence FROM sentences
"""

POST_TOKENS = rf"""
WITH {POST_TEXTS},{TOKENS}
SELECT id AS post_id, sentence_no, token_no, token,
       regexp_full_match(token, '[\p{{L}}\p{{N}}]+') AS is_word
FROM tokens
"""

TOKEN_VECTORS = f"""
WITH {POST_TEXTS},{ALL_TOKENS}
SELECT id AS post_id, token_no, token, embedding
FROM all_tokens LEFT JOIN word_vectors ON lower(token) = word
"""

TOKEN_TAGS = f"""
WITH {POST_TEXTS},{CHUNKS},
tagged AS (
    SELECT tokens.*, model_name,
           CASE WHEN token_no = first_token THEN 'B-' ELSE 'I-' END || ner_label AS tag
    FROM tokens LEFT JOIN chunks
      ON chunks.id = tokens.id AND chunks.sentence_no = tokens.sentence_no
     AND token_no BETWEEN first_token AND last_token
)
SELECT id AS post_id, sentence_no, token_no, token,
       coalesce(max(tag) FILTER (model_name = 'ner_diseases'), 'O') AS disease_tag,
       coalesce(max(tag) FILTER (model_name = 'ner_posology'), 'O') AS posology_tag,
       coalesce(max(tag) FILTER (model_name = 'ner_clinical'), 'O') AS clinical_tag
FROM tagged GROUP BY ALL
"""

ENTITY_CHUNKS = f"""
WITH {POST_TEXTS},{CHUNKS}
SELECT post_id, model_name, first_char, last_char,
       substring(text, first_char + 1, last_char - first_char + 1) AS chunk, ner_label
FROM chunks JOIN texts USING (id)
"""

PHRASE_ENTITIES = f"""
WITH RECURSIVE {POST_TEXTS},{TOKENS},
found AS MATERIALIZED (
    SELECT id, model_name, sentence_no, token_no AS first_token,
           (token_no + len(parts) - 1)::INT AS last_token, term, entity AS ner_label
    FROM tokens
    JOIN (SELECT *, string_split(term, ' ') AS parts FROM entity_lexicon) ON word = parts[1]
    JOIN (
        SELECT id, sentence_no, list(word ORDER BY token_no) AS words FROM tokens GROUP BY ALL
    ) USING (id, sentence_no)
    WHERE words[token_no + 1 : token_no + len(parts)] = parts
),
taken AS (
    SELECT DISTINCT id, model_name, sentence_no, -1 AS first_token, -1 AS last_token,
           '' AS term, '' AS ner_label
    FROM found
    UNION ALL
    SELECT found.* FROM taken JOIN found USING (id, model_name, sentence_no)
    WHERE found.first_token > taken.last_token
    QUALIFY row_number() OVER (
        PARTITION BY id, model_name, sentence_no ORDER BY found.first_token, found.last_token DESC
    ) = 1
)
SELECT id AS post_id, * EXCLUDE (id) FROM taken WHERE first_token >= 0
"""

POST_VECTORS = f"""
WITH {POST_TEXTS},{ALL_TOKENS},
gathered AS (
    SELECT post_id, count(token)::INT AS tokens, count(word)::INT AS known_tokens,
           list(embedding::DOUBLE[]) FILTER (word IS NOT NULL) AS vectors
    FROM texts LEFT JOIN all_tokens USING (id) LEFT JOIN word_vectors ON lower(token) = word
    WHERE text <> ''
    GROUP BY post_id
)
SELECT post_id, tokens, known_tokens,
       [list_avg([vector[axis] FOR vector IN vectors])
        FOR axis IN generate_series(1, len(vectors[1]))] AS embedding
FROM gathered
"""

POST_SENTIMENT = f"""
WITH {POST_TEXTS},{SCORED}
SELECT post_id, positive_tokens, negative_tokens, score, mood AS sentiment FROM scored
"""

FLAT_ANNOTATIONS = """
SELECT annotation_id, chunk_no, model_name, handle, contents,
       span.result AS chunk, span.metadata['entity'] AS ner_label
FROM (
    SELECT *, unnest(ner_chunk) AS span, (generate_subscripts(ner_chunk, 1) - 1)::INT AS chunk_no
    FROM annotated_posts
)
"""

BACKFILL_LEDGER = f"""
WITH {POST_TEXTS},{CHUNKS},
expected AS (
    SELECT id, batch_date,
           unnest((SELECT list(DISTINCT model_name) FROM entity_lexicon)) AS model_name
    FROM texts
)
SELECT batch_date, model_name, count(DISTINCT expected.id) AS posts,
       count(DISTINCT chunks.id) AS posts_with_chunks, count(chunks.id) AS chunks
FROM expected LEFT JOIN chunks USING (id, model_name)
GROUP BY ALL
"""

_OLD_LEXICON = (
    "(FROM entity_lexicon WHERE added_in < (SELECT max(added_in) FROM entity_lexicon))"
)

RETAGGED_CHUNKS = f"""
WITH {POST_TEXTS},{CHUNKS},{build_chunks_cte("old_chunks", _OLD_LEXICON)}
SELECT id AS post_id, model_name, ner_label, mention,
       coalesce(earlier, 0)::INT AS chunks_before, coalesce(later, 0)::INT AS chunks_after
FROM (SELECT id, model_name, ner_label, mention, count(*) AS earlier FROM old_chunks GROUP BY ALL)
FULL JOIN (SELECT id, model_name, ner_label, mention, count(*) AS later FROM chunks GROUP BY ALL)
USING (id, model_name, ner_label, mention)
WHERE earlier IS DISTINCT FROM later
"""
