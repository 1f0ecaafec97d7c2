"""Common table expressions shared by the ``sql`` modules.

Those modules define each job's expected output as simple, unoptimized DuckDB reference queries.
They are used only by the tests to verify job results.
"""

# Defines `texts`: deduplicated posts with cleaned `text` and the `id` used by downstream CTEs.
POST_TEXTS = """
texts AS (
    SELECT *, post_id AS id, replace(contents, '"', '') AS text,
           lower(nullif(handle, '')) AS author, coalesce(collection_name, 'unknown') AS collection
    FROM (SELECT DISTINCT * FROM posts)
)"""

# Requires `texts`. Defines `sentences` and their `tokens`, both with character offsets.
TOKENS = r"""
stretches AS (
    SELECT id, place, piece,
           sum(length(piece)) OVER (PARTITION BY id ORDER BY place) - length(piece) AS start
    FROM (
        SELECT id, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place
        FROM (SELECT id, regexp_extract_all(text, '[^.!?\n]+[.!?]*|[.!?\n]') AS pieces FROM texts)
    )
),
sentences AS (
    SELECT id, (row_number() OVER (PARTITION BY id ORDER BY place) - 1)::INT AS sentence_no,
           regexp_replace(piece, '^[\s\v]+|[\s\v]+$', '', 'g') AS sentence,
           (start + length(regexp_extract(piece, '^[\s\v]*')))::INT AS first_char
    FROM stretches
    WHERE regexp_matches(piece, '^[^.!?\n]') AND regexp_matches(piece, '[^\s\v]')
),
sentence_pieces AS (
    SELECT *, first_char - 1 + sum(length(token)) OVER (PARTITION BY id, sentence_no ORDER BY place)
              AS last_char
    FROM (
        SELECT id, sentence_no, first_char,
               unnest(pieces) AS token, generate_subscripts(pieces, 1) AS place
        FROM (SELECT *, regexp_extract_all(sentence, '[\p{L}\p{N}]+|.') AS pieces FROM sentences)
    )
),
tokens AS (
    SELECT id, sentence_no, token, lower(token) AS word,
           (row_number() OVER (PARTITION BY id, sentence_no ORDER BY place) - 1)::INT AS token_no,
           (last_char - length(token) + 1)::INT AS first_char, last_char::INT AS last_char
    FROM sentence_pieces
    WHERE NOT regexp_matches(token, '[\s\v]')
)"""


def build_chunks_cte(cte_name: str, lexicon: str) -> str:
    """Build a CTE that extracts entity chunks from ``tokens`` using the given lexicon."""
    return f"""
{cte_name} AS (
    SELECT id, sentence_no, model_name, entity AS ner_label,
           min(token_no) AS first_token, max(token_no) AS last_token,
           min(first_char) AS first_char, max(last_char) AS last_char,
           string_agg(token, ' ' ORDER BY token_no) AS chunk,
           string_agg(word, ' ' ORDER BY token_no) AS mention
    FROM (
        SELECT *, sum(opens::INT) OVER (PARTITION BY id, sentence_no, model_name ORDER BY token_no)
                  AS run
        FROM (
            SELECT *, (lag(token_no) OVER line + 1, lag(entity) OVER line)
                      IS DISTINCT FROM (token_no, entity) AS opens
            FROM tokens JOIN {lexicon} ON word = term
            WINDOW line AS (PARTITION BY id, sentence_no, model_name ORDER BY token_no)
        )
    )
    GROUP BY id, sentence_no, model_name, entity, run
)"""


CHUNKS = f"{TOKENS},{build_chunks_cte('chunks', 'entity_lexicon')}"

# Requires `posts`. Defines `texts`, `chunks`, distinct `mentions` per post, and the `drugs` subset.
POST_MENTIONS = f"""{POST_TEXTS},{CHUNKS},
mentions AS (
    SELECT * FROM (
        SELECT id, model_name, ner_label, mention, count(*) AS chunks FROM chunks GROUP BY ALL
    ) JOIN texts USING (id)
),
drugs AS (
    SELECT *, mention AS drug FROM mentions WHERE model_name = 'ner_posology' AND ner_label = 'DRUG'
)"""

# Requires `texts`. Defines `all_tokens`: the tokens of each text, without sentence splitting.
ALL_TOKENS = r"""
all_tokens AS (
    SELECT id, unnest(found) AS token, (generate_subscripts(found, 1) - 1)::INT AS token_no
    FROM (
        SELECT id, regexp_extract_all(text, '[\p{L}\p{N}]+|[^\s\v\p{L}\p{N}]') AS found FROM texts
    )
)"""

# Requires `texts`. Defines `scored`: non-empty texts with a polarity `score` and `mood` label.
SCORED = f"""{ALL_TOKENS},
scored AS (
    SELECT texts.*, coalesce(above, 0)::INT AS positive_tokens,
           coalesce(below, 0)::INT AS negative_tokens, coalesce(total, 0)::BIGINT AS score,
           CASE WHEN total > 0 THEN 'positive' WHEN total < 0 THEN 'negative' ELSE 'neutral' END
           AS mood
    FROM texts LEFT JOIN (
        SELECT id, sum(polarity) AS total, count(*) FILTER (polarity > 0) AS above,
               count(*) FILTER (polarity < 0) AS below
        FROM all_tokens JOIN polarity_lexicon ON lower(token) = word
        GROUP BY id
    ) USING (id)
    WHERE text <> ''
)"""

SENTIMENT_COUNTS = """
    count(*) FILTER (mood = 'positive') AS positive,
    count(*) FILTER (mood = 'negative') AS negative,
    count(*) FILTER (mood = 'neutral') AS neutral"""


def build_score_sql(json_path: str) -> str:
    """Build a SQL expression that extracts a numeric score from ``record`` at ``json_path``."""
    return rf"""CASE
        WHEN json_type(record, '{json_path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
          OR regexp_full_match(record ->> '{json_path}', '-?\d+(\.\d+)?')
        THEN (record ->> '{json_path}')::DOUBLE END"""


def build_file_name_sql(
    date_expr: str, suffix: str = "''", hashed_suffix: str = ""
) -> str:
    window_expr = (
        f"strftime({date_expr}, '%Y-%m-%dT00:00:00_%Y-%m-%dT23:59:59{hashed_suffix}')"
    )
    return f"sha256({window_expr}) || {suffix} || '.csv'"


# Defines `responses` from all feeds with their `items` arrays, and the unnested `records`.
RECORDS = """
responses AS (
    SELECT *, CASE WHEN json_type(document, path) = 'ARRAY'
                   THEN json_extract(document, path)::JSON[] END AS items
    FROM (
        SELECT *, CASE WHEN json_valid(body) THEN body END AS document
        FROM (
            SELECT 'posts' AS feed, '$.tweets' AS path, * FROM post_responses
            UNION ALL SELECT 'people', '$.influencers', * FROM people_responses
            UNION ALL SELECT 'links', '$.urls', * FROM link_responses
        )
    )
),
records AS (
    SELECT *, (batch_date, fetched_at, response_id, record_no) AS recency,
           batch_date || 'T00:00:00' AS window_start,
           CASE WHEN len(names) > 0 THEN array_to_string(names, ' , ') END
           AS stakeholder_categories,
           CASE WHEN feed = 'people' AND json_type(record, '$.user') IS DISTINCT FROM 'OBJECT'
                THEN 'missing_user'
                WHEN feed = 'links' AND json_type(record, '$.meta') IS DISTINCT FROM 'OBJECT'
                THEN 'missing_meta'
                WHEN list_count(names) < len(names) THEN 'category_without_name' END AS reason
    FROM (
        SELECT *, [category ->> 'name' FOR category IN
                   CASE feed
                   WHEN 'posts' THEN json_extract(record, '$.tweet.user.stakeholder_categories[*]')
                   WHEN 'people' THEN json_extract(record, '$.user.stakeholder_categories[*]')
                   END] AS names
        FROM (
            SELECT feed, response_id, account_id, batch_date, fetched_at, unnest(items) AS record,
                   (generate_subscripts(items, 1) - 1)::INT AS record_no
            FROM responses
        )
    )
)"""

POST_RECORDS = f"""{RECORDS},
post_records AS (
    SELECT *, coalesce(record ->> '$.tweet.user.display_name', '') AS author_name,
           coalesce('@' || (record ->> '$.tweet.user.screen_name'), '') AS handle,
           coalesce(record ->> '$.tweet.text', '') AS contents,
           coalesce(record ->> '$.timestamp', '') AS posted
    FROM records WHERE feed = 'posts' AND reason IS NULL
)"""

PEOPLE_RECORDS = f"""{RECORDS},
people AS (
    SELECT *, record ->> '$.user.display_name' AS influencer_name,
           {build_score_sql("$.influence_rank")} AS influence_rank,
           {build_score_sql("$.user.hsg_score")} AS hsg_score,
           coalesce(record ->> '$.user.profile_image', '') AS profile_image
    FROM records WHERE feed = 'people'
),
named_people AS (SELECT * FROM people WHERE influencer_name <> '' AND reason IS NULL),
ranked_people AS (SELECT * FROM people WHERE influencer_name <> '' AND influence_rank IS NOT NULL)
"""

LINK_RECORDS = f"""{RECORDS},
links AS (
    SELECT *, record ->> '$.url' AS url, record ->> '$.resolved_url' AS resolved_url,
           record ->> '$.meta.title' AS title, record ->> '$.meta.description' AS description
    FROM records WHERE feed = 'links'
)"""
