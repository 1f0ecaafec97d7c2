"""DuckDB reference queries used by the tests to verify the final output of the streaming jobs."""

from wardtalk.sql_fragments import (
    PEOPLE_RECORDS,
    POST_MENTIONS,
    POST_RECORDS,
    POST_TEXTS,
    SCORED,
)

DISTINCT_COLLECTED_POSTS = f"""
WITH {POST_RECORDS}
SELECT DISTINCT account_id, batch_date, handle, posted, contents FROM post_records
"""

INFLUENCER_LEADERBOARD = f"""
WITH {PEOPLE_RECORDS}
SELECT account_id, (row_number() OVER (
           PARTITION BY account_id ORDER BY newest_rank DESC, influencer_name
       ))::INT AS place, influencer_name, newest_rank AS influence_rank, rank_day
FROM (
    SELECT account_id, influencer_name, arg_max(influence_rank, recency) AS newest_rank,
           max(batch_date) AS rank_day
    FROM ranked_people GROUP BY ALL
)
QUALIFY place <= 10
"""

LABELLED_POSTS = f"""
WITH {POST_TEXTS},{SCORED}
SELECT post_id, batch_date, text AS document, mood AS sentiment FROM scored
"""

HOURLY_ENTITY_COUNTS = f"""
WITH {POST_MENTIONS}
SELECT date_trunc('hour', posted_at) AS hour_start, model_name, ner_label,
       sum(chunks)::BIGINT AS chunks, count(DISTINCT id) AS posts
FROM mentions WHERE posted_at IS NOT NULL GROUP BY ALL
"""

NEGATIVE_ALERTS = f"""
WITH {POST_MENTIONS},{SCORED}
SELECT window_start, drug, count(*) AS posts, count(*) FILTER (mood = 'negative') AS negative_posts
FROM (
    SELECT drug, mood,
           time_bucket(INTERVAL 6 HOURS, drugs.posted_at) - to_hours(unnest([0, 6, 12, 18]))
           AS window_start
    FROM drugs JOIN scored USING (id)
    WHERE drugs.posted_at IS NOT NULL
)
GROUP BY ALL
HAVING count(*) >= 5 AND 2 * negative_posts >= count(*)
"""

AUTHOR_BURSTS = f"""
WITH {POST_TEXTS},
pauses AS (
    SELECT author, posted_at, posted_at > lag(posted_at) OVER (
        PARTITION BY author ORDER BY posted_at
    ) + INTERVAL 30 MINUTES AS opens
    FROM texts WHERE author IS NOT NULL AND posted_at IS NOT NULL
)
SELECT author AS handle, min(posted_at) AS burst_start, max(posted_at) AS burst_end,
       count(*) AS posts
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY author ORDER BY posted_at) AS burst
    FROM pauses
)
GROUP BY author, burst
"""
