"""DuckDB reference queries that the tests use to verify the collection jobs' output."""

from wardtalk.sql_fragments import (
    LINK_RECORDS,
    PEOPLE_RECORDS,
    POST_RECORDS,
    RECORDS,
    build_file_name_sql,
)

COLLECTED_POSTS = f"""
WITH {POST_RECORDS}
SELECT response_id, record_no, batch_date, author_name, handle, stakeholder_categories, contents,
       posted
FROM post_records
"""

COLLECTED_PEOPLE = f"""
WITH {PEOPLE_RECORDS}
SELECT response_id, record_no, window_start, coalesce(influencer_name, '') AS influencer_name,
       influence_rank, hsg_score, profile_image, stakeholder_categories
FROM people WHERE reason IS NULL
"""

COLLECTED_LINKS = f"""
WITH {LINK_RECORDS}
SELECT response_id, record_no, window_start, coalesce(url, '') AS url,
       coalesce(resolved_url, '') AS resolved_url, coalesce(title, '') AS title,
       coalesce(description, '') AS description
FROM links WHERE reason IS NULL
"""

_FEED_SUFFIX = (
    "CASE feed WHEN 'people' THEN '_influencers' WHEN 'links' THEN '_urls' ELSE '' END"
)

RUN_MANIFEST = f"""
WITH {RECORDS}
SELECT batch_date, feed, {build_file_name_sql("batch_date", _FEED_SUFFIX)} AS file_name,
       responses, bad_responses,
       coalesce(written, 0) AS rows_written, coalesce(rejected, 0) AS rows_rejected
FROM (
    SELECT batch_date, feed, count(*) AS responses, count(*) - count(items) AS bad_responses
    FROM responses GROUP BY ALL
) LEFT JOIN (
    SELECT batch_date, feed, count(*) - count(reason) AS written, count(reason) AS rejected
    FROM records GROUP BY ALL
) USING (batch_date, feed)
"""


def _complete_responses(records_table: str, *paths: str) -> str:
    has_required_keys = " AND ".join(
        f"coalesce(json_exists(record, '$.{path}'), false)" for path in paths
    )
    return f"SELECT response_id FROM {records_table} GROUP BY ALL HAVING bool_and({has_required_keys})"


STRICTLY_COLLECTED_PEOPLE = f"""
WITH {PEOPLE_RECORDS}
SELECT response_id, record_no, window_start, influencer_name, influence_rank, hsg_score,
       {build_file_name_sql("batch_date", hashed_suffix="_influencers")} AS file_name
FROM people
WHERE response_id IN (
    {_complete_responses("people", "influence_rank", "user.display_name", "user.hsg_score")}
)
"""

STRICTLY_COLLECTED_LINKS = f"""
WITH {LINK_RECORDS}
SELECT response_id, record_no, window_start, url, resolved_url, title, description,
       {build_file_name_sql("batch_date", hashed_suffix="_urls")} AS file_name
FROM links
WHERE response_id IN (
    {_complete_responses("links", "url", "resolved_url", "meta.title", "meta.description")}
)
"""

REJECTED_RECORDS = f"""
WITH {RECORDS}
SELECT feed, response_id, record_no, batch_date, reason,
       coalesce(record::VARCHAR, 'null') AS raw_record
FROM records WHERE reason IS NOT NULL
"""

RESPONSE_VERDICTS = rf"""
WITH {RECORDS}
SELECT feed, response_id, account_id, batch_date,
       CASE WHEN regexp_full_match(coalesce(body, ''), '[\s\v]*') THEN 'empty'
            WHEN document IS NULL THEN 'not_json'
            WHEN items IS NULL THEN 'no_array'
            ELSE 'ok' END AS status,
       len(items)::INT AS records,
       count(items) OVER (PARTITION BY feed, account_id, batch_date) = 0 AS needs_refetch
FROM responses
"""

FIELD_PRESENCE = f"""
WITH {RECORDS},
fields AS (
    SELECT 'posts' AS feed, unnest([
        'timestamp', 'tweet.text', 'tweet.user.display_name', 'tweet.user.screen_name',
        'tweet.user.stakeholder_categories'
    ]) AS field_path
    UNION ALL SELECT 'people', unnest([
        'influence_rank', 'user.display_name', 'user.hsg_score', 'user.profile_image',
        'user.stakeholder_categories'
    ])
    UNION ALL SELECT 'links', unnest(['url', 'resolved_url', 'meta.title', 'meta.description'])
)
SELECT feed, batch_date, field_path,
       count(*) FILTER (kind IS NULL) AS missing,
       count(*) FILTER (kind = 'NULL') AS json_null,
       count(*) FILTER (kind <> 'NULL' AND written IN ('""', '[]')) AS blank,
       count(*) FILTER (kind <> 'NULL' AND written NOT IN ('""', '[]')) AS filled
FROM (
    SELECT *, json_type(record, '$.' || field_path) AS kind,
           json_extract(record, '$.' || field_path)::VARCHAR AS written
    FROM records JOIN fields USING (feed)
)
GROUP BY ALL
"""

SCHEMA_DRIFT = f"""
WITH {RECORDS},
paths AS (
    SELECT feed, batch_date, record, unnest(flatten([
        json_keys(record),
        ['tweet.' || name FOR name IN json_keys(record, '$.tweet')],
        ['tweet.user.' || name FOR name IN json_keys(record, '$.tweet.user')],
        ['user.' || name FOR name IN json_keys(record, '$.user')],
        ['meta.' || name FOR name IN json_keys(record, '$.meta')]
    ])) AS field_path
    FROM records
)
SELECT feed, field_path,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(*) AS records, min(batch_date) AS first_day, max(batch_date) AS last_day
FROM (SELECT *, json_type(record, '$.' || field_path) AS kind FROM paths)
GROUP BY ALL
"""

CURRENT_POSTS = f"""
WITH {POST_RECORDS}
SELECT account_id, batch_date, record_no, response_id, handle, contents
FROM post_records
WHERE response_id IN (
    SELECT arg_max(response_id, (fetched_at, response_id))
    FROM responses WHERE feed = 'posts' AND items IS NOT NULL
    GROUP BY account_id, batch_date
)
"""

PEOPLE_REGISTRY = f"""
WITH {PEOPLE_RECORDS}
SELECT influencer_name, influence_rank, hsg_score, profile_image, stakeholder_categories,
       min(batch_date) OVER person AS first_day, max(batch_date) OVER person AS last_day,
       (count(DISTINCT batch_date) OVER person)::INT AS days_seen
FROM named_people
WINDOW person AS (PARTITION BY influencer_name)
QUALIFY row_number() OVER (PARTITION BY influencer_name ORDER BY recency DESC) = 1
"""

PEOPLE_HISTORY = f"""
WITH {PEOPLE_RECORDS},
daily AS (
    SELECT *, to_json([profile_image, stakeholder_categories])::VARCHAR AS state
    FROM named_people
    QUALIFY row_number() OVER (PARTITION BY influencer_name, batch_date ORDER BY recency DESC) = 1
),
changes AS (
    SELECT * FROM daily
    QUALIFY state IS DISTINCT FROM
            lag(state) OVER (PARTITION BY influencer_name ORDER BY batch_date)
)
SELECT influencer_name, (row_number() OVER person)::INT AS version_no, profile_image,
       stakeholder_categories, batch_date AS valid_from, lead(batch_date) OVER person AS valid_to
FROM changes
WINDOW person AS (PARTITION BY influencer_name ORDER BY batch_date)
"""

LINK_CATALOGUE = f"""
WITH {LINK_RECORDS}
SELECT url, arg_max(resolved_url, recency) FILTER (resolved_url <> '') AS resolved_url,
       arg_max(title, recency) FILTER (title <> '') AS title,
       arg_max(description, recency) FILTER (description <> '') AS description,
       min(batch_date) AS first_day, max(batch_date) AS last_day
FROM links WHERE reason IS NULL AND url <> ''
GROUP BY url
"""
