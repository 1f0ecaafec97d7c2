"""DuckDB reference queries that the tests use to verify report output."""

from wardtalk.sql_fragments import (
    CHUNKS,
    LINK_RECORDS,
    SENTIMENT_COUNTS,
    PEOPLE_RECORDS,
    POST_MENTIONS,
    POST_TEXTS,
    SCORED,
)

ENTITY_DAILY_COUNTS = f"""
WITH {POST_MENTIONS}
SELECT batch_date, model_name, mention, ner_label, sum(chunks)::BIGINT AS chunks,
       count(*) AS posts, count(DISTINCT author) AS authors
FROM mentions GROUP BY ALL
"""

TOP_ENTITIES = f"""
WITH {POST_MENTIONS}
SELECT collection AS collection_name, model_name, ner_label, (row_number() OVER (
           PARTITION BY collection, model_name, ner_label ORDER BY count(*) DESC, mention
       ))::INT AS place, mention, count(*) AS posts
FROM mentions GROUP BY collection, model_name, ner_label, mention
QUALIFY place <= 10
"""

ENTITY_SPIKES = f"""
WITH {POST_MENTIONS},
daily AS (SELECT batch_date, model_name, mention, count(*) AS posts FROM mentions GROUP BY ALL)
SELECT today.*, coalesce(sum(earlier.posts), 0) / 7 AS baseline
FROM daily today LEFT JOIN daily earlier
  ON earlier.model_name = today.model_name AND earlier.mention = today.mention
 AND today.batch_date - earlier.batch_date BETWEEN 1 AND 7
WHERE today.posts >= 5 AND today.batch_date >= (SELECT min(batch_date) + 7 FROM posts)
GROUP BY ALL
HAVING today.posts * 7 >= 3 * coalesce(sum(earlier.posts), 0)
"""

MODEL_OVERLAP = f"""
WITH {POST_TEXTS},{CHUNKS},
pairs AS (
    SELECT a.model_name AS model_a, a.ner_label AS label_a,
           b.model_name AS model_b, b.ner_label AS label_b,
           sign(a.first_char - b.first_char) AS starts, sign(a.last_char - b.last_char) AS ends
    FROM chunks a JOIN chunks b
      ON a.id = b.id AND a.model_name < b.model_name
     AND a.first_char <= b.last_char AND b.first_char <= a.last_char
)
SELECT model_a, label_a, model_b, label_b,
       count(*) FILTER (starts = 0 AND ends = 0) AS same_span,
       count(*) FILTER (starts <> ends) AS nested,
       count(*) FILTER (starts = ends AND ends <> 0) AS crossing
FROM pairs GROUP BY ALL
"""

# The exact counts that the sketches in `approx_entity_reach` estimate.
EXACT_ENTITY_REACH = f"""
WITH {POST_MENTIONS}
SELECT model_name, mention, count(DISTINCT batch_date)::INT AS days_seen,
       count(DISTINCT author) AS authors
FROM mentions WHERE author IS NOT NULL GROUP BY ALL
"""

DRUG_SHARES = f"""
WITH {POST_MENTIONS},
shares AS (
    SELECT date_trunc('week', batch_date)::DATE AS week_start, collection, drug, count(*) AS posts,
           count(*) / sum(count(*)) OVER (PARTITION BY week_start, collection) AS share
    FROM drugs GROUP BY week_start, collection, drug
)
SELECT this.week_start, this.collection AS collection_name, this.drug, this.posts, this.share,
       coalesce(earlier.share, 0) AS previous_share
FROM shares this LEFT JOIN shares earlier
  ON earlier.collection = this.collection AND earlier.drug = this.drug
 AND earlier.week_start = this.week_start - 7
"""

DRUG_SENTIMENT = f"""
WITH {POST_TEXTS},{CHUNKS},
named AS (
    SELECT DISTINCT id, sentence_no, mention AS drug
    FROM chunks WHERE model_name = 'ner_posology' AND ner_label = 'DRUG'
),
scores AS (
    SELECT id, sentence_no, coalesce(sum(polarity), 0) AS score
    FROM tokens LEFT JOIN polarity_lexicon USING (word) GROUP BY ALL
)
SELECT drug, count(*) AS sentences, count(*) FILTER (score > 0) AS positive,
       count(*) FILTER (score < 0) AS negative, count(*) FILTER (score = 0) AS neutral,
       avg(score) AS mean_score
FROM named JOIN scores USING (id, sentence_no) GROUP BY drug
"""

DRUG_PROBLEM_SIGNALS = f"""
WITH {POST_MENTIONS},
problems AS (
    SELECT id, mention AS problem, count(*) OVER (PARTITION BY mention) AS problem_posts
    FROM mentions
    WHERE model_name = 'ner_clinical' AND ner_label = 'PROBLEM' AND id IN (SELECT id FROM drugs)
),
counts AS (
    SELECT drug, problem, count(*) AS both_posts, drug_posts,
           any_value(problem_posts) - count(*) AS other_posts
    FROM (SELECT id, drug, count(*) OVER (PARTITION BY drug) AS drug_posts FROM drugs)
    JOIN problems USING (id)
    GROUP BY drug, problem, drug_posts
)
SELECT *, (both_posts / drug_posts) / (
           nullif(other_posts, 0) / ((SELECT count(DISTINCT id) FROM drugs) - drug_posts)
       ) AS reporting_ratio
FROM counts WHERE both_posts >= 3
"""

DRUG_REGIMENS = f"""
WITH {POST_TEXTS},{CHUNKS},
posology AS (SELECT * FROM chunks WHERE model_name = 'ner_posology'),
owned AS (
    SELECT part.*, drug.first_char AS drug_start, drug.mention AS drug
    FROM posology part JOIN posology drug USING (id, sentence_no)
    WHERE drug.ner_label = 'DRUG'
    QUALIFY row_number() OVER (
        PARTITION BY id, part.first_char
        ORDER BY greatest(part.first_token - drug.last_token, drug.first_token - part.last_token),
                 drug.first_token
    ) = 1
)
SELECT id AS post_id, (row_number() OVER (PARTITION BY id ORDER BY drug_start) - 1)::INT AS drug_no,
       drug,
       arg_min(mention, first_char) FILTER (ner_label = 'STRENGTH') AS strength,
       arg_min(mention, first_char) FILTER (ner_label = 'DOSAGE') AS dosage,
       arg_min(mention, first_char) FILTER (ner_label = 'FORM') AS form,
       arg_min(mention, first_char) FILTER (ner_label = 'ROUTE') AS route,
       arg_min(mention, first_char) FILTER (ner_label = 'FREQUENCY') AS frequency,
       arg_min(mention, first_char) FILTER (ner_label = 'DURATION') AS duration
FROM owned GROUP BY id, drug_start, drug
"""

DRUG_SWITCHES = f"""
WITH {POST_MENTIONS},
single AS (
    SELECT * FROM drugs WHERE author IS NOT NULL AND posted_at IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY id) = 1
)
SELECT from_drug, drug AS to_drug, count(*) AS switches, count(DISTINCT author) AS authors
FROM (
    SELECT *, lag(drug) OVER (PARTITION BY author ORDER BY posted_at, id) AS from_drug FROM single
)
WHERE from_drug <> drug
GROUP BY ALL
"""

SENTIMENT_TREND = f"""
WITH {POST_TEXTS},{SCORED},
daily AS (
    SELECT collection AS collection_name, batch_date, {SENTIMENT_COUNTS}
    FROM scored GROUP BY collection, batch_date
)
SELECT *, (positive - negative) / (positive + negative + neutral) AS net_sentiment,
       sum(positive - negative) OVER week / sum(positive + negative + neutral) OVER week
       AS net_sentiment_7d
FROM daily
WINDOW week AS (PARTITION BY collection_name ORDER BY batch_date RANGE INTERVAL 6 DAYS PRECEDING)
"""

STAKEHOLDER_SENTIMENT = f"""
WITH {POST_TEXTS},{SCORED},
categories AS (
    SELECT DISTINCT *
    FROM (SELECT id, unnest(string_split(stakeholder_categories, ' , ')) AS name FROM texts)
    WHERE name <> ''
)
SELECT coalesce(name, 'unknown') AS category, collection AS collection_name, {SENTIMENT_COUNTS},
       count(DISTINCT author) AS authors, avg(score) AS mean_score
FROM scored LEFT JOIN categories USING (id)
GROUP BY category, collection
"""

SENTIMENT_AGREEMENT = f"""
WITH {POST_TEXTS},{SCORED},
cells AS (
    SELECT given, unnest(['positive', 'negative', 'neutral']) AS computed
    FROM (SELECT unnest(['positive', 'negative', 'neutral']) AS given)
)
SELECT given AS original_sentiment, computed AS sentiment, count(id) AS posts,
       count(id) / nullif(sum(count(id)) OVER (PARTITION BY given), 0) AS share
FROM cells LEFT JOIN scored ON lower(trim(scored.sentiment, ' ')) = given AND mood = computed
GROUP BY given, computed
"""

AUTHOR_PROFILES = f"""
WITH {POST_MENTIONS},
diseases AS (
    SELECT author, mention AS main_disease, count(*) AS disease_posts
    FROM mentions WHERE model_name = 'ner_diseases' GROUP BY author, mention
    QUALIFY row_number() OVER (PARTITION BY author ORDER BY count(*) DESC, mention) = 1
)
SELECT author AS handle, count(*) AS posts, count(DISTINCT batch_date)::INT AS active_days,
       arg_max(author_name, (received_at, id)) FILTER (author_name <> '') AS author_name,
       arg_max(stakeholder_categories, (received_at, id)) FILTER (stakeholder_categories <> '')
       AS stakeholder_categories,
       main_disease, coalesce(disease_posts, 0) AS disease_posts
FROM texts LEFT JOIN diseases USING (author)
WHERE author IS NOT NULL
GROUP BY author, main_disease, disease_posts
"""

_DAILY_RANKS_CTE = f"""{PEOPLE_RECORDS},
daily_ranks AS (
    SELECT batch_date, influencer_name, arg_max(influence_rank, recency) AS influence_rank
    FROM ranked_people GROUP BY ALL
)"""

RANK_MOVES = f"""
WITH {_DAILY_RANKS_CTE}
SELECT *, lag(batch_date) OVER person AS previous_day,
       lag(place) OVER person - place AS places_gained
FROM (
    SELECT *, rank() OVER (PARTITION BY batch_date ORDER BY influence_rank DESC) AS place
    FROM daily_ranks
)
WINDOW person AS (PARTITION BY influencer_name ORDER BY batch_date)
"""

RANKED_POSTS = f"""
WITH {POST_TEXTS},{_DAILY_RANKS_CTE}
SELECT post_id, texts.batch_date, author_name, influence_rank, daily_ranks.batch_date AS rank_day
FROM texts ASOF LEFT JOIN daily_ranks
  ON author_name = influencer_name AND texts.batch_date >= daily_ranks.batch_date
"""

# The values whose quantiles `approx_score_quantiles` estimates.
RANKS_BY_CATEGORY = f"""
WITH {PEOPLE_RECORDS}
SELECT category, list(influence_rank ORDER BY influence_rank) AS ranks
FROM (
    SELECT influence_rank, unnest(CASE WHEN len(named) > 0 THEN named ELSE ['unknown'] END) category
    FROM (SELECT *, list_distinct([nullif(name, '') FOR name IN names]) AS named FROM people)
    WHERE influence_rank IS NOT NULL AND reason IS DISTINCT FROM 'missing_user'
)
GROUP BY category
"""

LINK_ENTITIES = f"""
WITH {LINK_RECORDS},
pages AS (
    SELECT * FROM links WHERE reason IS NULL AND url <> ''
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY recency DESC) = 1
),
texts AS (
    SELECT 't' || url AS id, url, true AS is_title, replace(title, '"', '') AS text FROM pages
    UNION ALL SELECT 'd' || url, url, false, replace(description, '"', '') FROM pages
),{CHUNKS}
SELECT url, model_name, mention, ner_label, count(*) FILTER (is_title)::INT AS title_chunks,
       count(*) FILTER (NOT is_title)::INT AS description_chunks
FROM chunks JOIN texts USING (id) GROUP BY ALL
"""

HOST_RANKING = rf"""
WITH {LINK_RECORDS},
addresses AS (
    SELECT *, coalesce(nullif(resolved_url, ''), url) AS address,
           regexp_extract(lower(address), '^https?://(?:www\.)?([^/:?#]*)', 1) AS host
    FROM links WHERE reason IS NULL
)
SELECT date_trunc('week', batch_date)::DATE AS week_start, host, count(DISTINCT address) AS links,
       count(DISTINCT (account_id, batch_date, address)) AS listings,
       rank() OVER (PARTITION BY week_start ORDER BY listings DESC) AS place
FROM addresses WHERE host <> ''
GROUP BY week_start, host
"""

LINK_SENTIMENT = rf"""
WITH {POST_TEXTS},{SCORED},{LINK_RECORDS},
shares AS (
    SELECT mood, author,
           unnest(list_distinct(regexp_extract_all(text, 'https?://[^\s\v]*[^\s\v.,!?)]'))) AS url
    FROM scored
),
titles AS (SELECT url, arg_max(title, recency) AS title FROM links WHERE title <> '' GROUP BY url)
SELECT url, count(*) AS posts, count(*) FILTER (mood = 'positive') AS positive,
       count(*) FILTER (mood = 'negative') AS negative, count(DISTINCT author) AS authors, title
FROM shares LEFT JOIN titles USING (url) GROUP BY ALL
"""

LINK_CHAINS = f"""
WITH RECURSIVE {LINK_RECORDS},
pointers AS MATERIALIZED (
    SELECT url, arg_max(resolved_url, recency) AS target
    FROM links WHERE url <> '' AND resolved_url <> '' GROUP BY url
),
onward AS (SELECT * FROM pointers WHERE target <> url),
walks AS (
    SELECT url, url AS reached, [url] AS visited FROM pointers
    UNION ALL
    SELECT walks.url, target, list_append(visited, target)
    FROM walks JOIN onward ON onward.url = reached
    WHERE NOT list_contains(visited, target)
)
SELECT url, reached AS final_url, (len(visited) - 1)::INT AS hops, reached IS NULL AS is_loop
FROM pointers LEFT JOIN (FROM walks WHERE reached NOT IN (SELECT url FROM onward)) USING (url)
"""

LEXICON_ACCURACY = f"""
WITH texts AS (
    SELECT *, annotation_id AS id, contents AS text FROM annotated_posts WHERE ner_chunk IS NOT NULL
),{CHUNKS},
found AS (
    SELECT id, model_name, first_char, last_char, ner_label, 1 AS is_found
    FROM chunks JOIN texts USING (id, model_name)
),
marked AS (
    SELECT DISTINCT id, model_name, span.first_char, span.last_char,
           span.metadata['entity'] AS ner_label, 1 AS is_marked
    FROM (SELECT *, unnest(ner_chunk) AS span FROM texts)
    WHERE span.first_char + span.last_char IS NOT NULL AND span.metadata['entity'] IS NOT NULL
)
SELECT model_name, ner_label, count(is_found) AS predicted, count(is_marked) AS gold,
       count(is_found + is_marked) AS matched, matched / nullif(predicted, 0) AS span_precision,
       matched / nullif(gold, 0) AS span_recall, 2 * matched / (predicted + gold) AS f1
FROM found FULL JOIN marked USING (id, model_name, first_char, last_char, ner_label)
GROUP BY model_name, ner_label
"""

# `words`: one row per distinct word in the posts, with its occurrence and post counts.
_WORDS_CTE = rf"""{POST_TEXTS},
words AS (
    SELECT lower(written) AS word, count(*) AS occurrences, count(DISTINCT id) AS posts,
           min(batch_date) AS first_day
    FROM (SELECT *, unnest(regexp_extract_all(text, '[\p{{L}}\p{{N}}]+')) AS written FROM texts)
    GROUP BY ALL
)"""

WORD_COUNTS = f"WITH {_WORDS_CTE} SELECT word, occurrences FROM words"

VOCABULARY_GAPS = f"""
WITH {_WORDS_CTE},
gaps AS (FROM words WHERE posts >= 2 AND word NOT IN (SELECT word FROM word_vectors)),
drugs AS (SELECT term FROM entity_lexicon WHERE model_name = 'ner_posology' AND entity = 'DRUG'),
spellings AS (
    SELECT name, unnest(flatten([
        [name[:cut] || '*' || name[cut + 1:], name[:cut] || '*' || name[cut + 2:]]
        FOR cut IN generate_series(0, length(name))
    ])) AS pattern
    FROM (SELECT word AS name FROM gaps UNION SELECT term FROM drugs)
),
near AS (
    SELECT misspelt.name AS word, arg_min(term, (term <> misspelt.name, term)) AS likely_drug
    FROM spellings misspelt JOIN spellings spelt USING (pattern) JOIN drugs ON term = spelt.name
    GROUP BY ALL
)
SELECT * FROM gaps LEFT JOIN near USING (word)
"""

LEXICON_CANDIDATES = f"""
WITH {_WORDS_CTE},
vectors AS (
    SELECT word, embedding::DOUBLE[] AS vector FROM word_vectors
    WHERE list_max(embedding) > 0 OR list_min(embedding) < 0
),
models AS (
    SELECT model_name, list({{term: term, entity: entity, vector: vector}}) AS entries
    FROM entity_lexicon JOIN vectors ON word = term GROUP BY model_name
),
nearest AS (
    SELECT model_name, word, posts, list_min([
        {{distance: -list_cosine_similarity(entry.vector, vector), entry: entry}}
        FOR entry IN entries
    ]) AS best
    FROM (
        SELECT *, unnest((SELECT list(model_name) FROM models)) AS model_name
        FROM words JOIN vectors USING (word)
    ) JOIN models USING (model_name)
    WHERE (model_name, word) NOT IN (SELECT (model_name, term) FROM entity_lexicon)
)
SELECT model_name, word, best.entry.term AS nearest_term, best.entry.entity AS entity,
       -best.distance AS similarity, posts
FROM nearest WHERE similarity >= 0.85
"""

# The exact counts that `approx_top_hashtags` estimates.
HASHTAG_COUNTS = rf"""
WITH {POST_TEXTS}
SELECT collection AS collection_name, lower(tag) AS hashtag, count(DISTINCT id) AS posts
FROM (SELECT *, unnest(regexp_extract_all(contents, '#[\p{{L}}\p{{N}}_]+')) AS tag FROM texts)
GROUP BY collection, hashtag
"""

REPOST_CASCADES = """
WITH once AS (SELECT DISTINCT * FROM posts),
reposts AS (
    SELECT *, lower(regexp_extract(contents, '^RT (@\\w+): ', 1)) AS source_handle,
           contents[length(source_handle) + 6:] AS message
    FROM once WHERE regexp_matches(contents, '^RT @\\w+: ')
),
originals AS (
    SELECT lower(handle) AS source_handle, contents AS message, post_id AS original_id,
           posted_at AS first_posted_at
    FROM once
    QUALIFY row_number() OVER (
        PARTITION BY lower(handle), contents ORDER BY received_at, post_id
    ) = 1
)
SELECT source_handle, message, original_id, count(*) AS reposts,
       count(DISTINCT lower(nullif(handle, ''))) AS reposters,
       median((epoch_us(posted_at) - epoch_us(first_posted_at)) / 1e6) AS median_delay
FROM reposts LEFT JOIN originals USING (source_handle, message) GROUP BY ALL
"""
