"""DuckDB reference queries that the tests use to verify the output of the CSV jobs."""

from wardtalk.sql_fragments import CHUNKS, POST_RECORDS, SCORED, build_file_name_sql

_DETECTED_SEPARATOR = (
    "CASE WHEN contains(split_part(body, chr(10), 1), '|') THEN '|' ELSE ',' END"
)


def _csv_records_cte(separator: str) -> str:
    """Build CSV parsing CTEs: ``files`` with ``header``, and ``file_records`` with ``fields``."""
    return rf"""
cells AS (
    SELECT file_id, unnest(regexp_extract_all(body, pattern, 1)) AS written,
           unnest(regexp_extract_all(body, pattern, 2)) AS quoted,
           unnest(regexp_extract_all(body, pattern, 3)) AS rest,
           unnest(regexp_extract_all(body, pattern, 4)) AS ending,
           generate_subscripts(regexp_extract_all(body, pattern), 1) AS place
    FROM (
        SELECT file_id, body || chr(10) AS body, replace(
            '((?:"((?:[^"]|"")*)(?:"|\n\z))?([^;\n]*?))([;]|\r?\n|\z)', ';', {separator}
        ) AS pattern
        FROM post_files
    )
),
lines AS (
    SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY min(place)) AS line_no,
           list(nullif(replace(coalesce(quoted, ''), '""', '"') || rest, '') ORDER BY place)
           AS fields
    FROM (
        SELECT *, count(*) FILTER (ending NOT IN ('|', ',')) OVER (
            PARTITION BY file_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS line
        FROM cells
    )
    GROUP BY file_id, line
    HAVING count(*) > 1 OR max(written) <> ''
),
files AS (
    SELECT post_files.*, {separator} AS separator, fields AS header
    FROM post_files LEFT JOIN lines ON lines.file_id = post_files.file_id AND line_no = 1
),
file_records AS (
    SELECT files.* EXCLUDE (body), file_id || ':' || line_no AS id, fields
    FROM files JOIN lines USING (file_id)
    WHERE line_no > 1
)"""


def _field(name: str) -> str:
    return f"fields[list_position(header, '{name}')]"


def _is_valid_record(*required_columns: str) -> str:
    return (
        f"len(fields) = len(header) AND list_has_all(header, {list(required_columns)})"
    )


LOADED_POSTS = rf"""
WITH {_csv_records_cte(_DETECTED_SEPARATOR)}
SELECT file_id, batch_date, {_field("name")} AS author_name, {_field("IDs")} AS handle,
       {_field("stakeholder_categories")} AS stakeholder_categories,
       {_field("Contents")} AS contents, {_field("Sentiment")} AS original_sentiment,
       {_field("date")} AS posted,
       CASE WHEN regexp_full_match(
           posted, '\d{{4}}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?'
       ) THEN timezone('UTC', try_cast(
           posted || CASE WHEN regexp_matches(posted, '(Z|[+-]\d\d:\d\d)$') THEN '' ELSE 'Z' END
           AS TIMESTAMPTZ
       )) END AS posted_at
FROM file_records WHERE {_is_valid_record("Contents")}
"""

FILE_AUDIT = f"""
WITH {_csv_records_cte(_DETECTED_SEPARATOR)}
SELECT file_id, CASE WHEN body <> '' THEN separator END AS field_separator,
       coalesce(good, 0)::INT AS good_records, coalesce(bad, 0)::INT AS bad_records,
       CASE WHEN coalesce(body, '') = '' THEN 'empty'
            WHEN list_position(header, 'Contents') IS NULL THEN 'no_contents'
            WHEN bad_records > 0 THEN 'malformed'
            WHEN good_records = 0 THEN 'no_records'
            ELSE 'ok' END AS status,
       body IS NOT NULL AND row_number() OVER (
           PARTITION BY account_id, file_name, body ORDER BY landed_at, file_id
       ) > 1 AS is_repeat
FROM files LEFT JOIN (
    SELECT file_id, count(*) FILTER (len(fields) = len(header)) AS good,
           count(*) FILTER (len(fields) <> len(header)) AS bad
    FROM file_records GROUP BY file_id
) USING (file_id)
"""

FILE_CALENDAR = f"""
WITH calendar AS (
    SELECT account_id, day::DATE AS batch_date, {build_file_name_sql("day")} AS expected_name
    FROM (
        SELECT account_id, unnest((
            SELECT generate_series(min(batch_date), max(batch_date), INTERVAL 1 DAY) FROM post_files
        )) AS day
        FROM (SELECT DISTINCT account_id FROM post_files)
    )
)
SELECT calendar.*, count(file_id) AS files, min(landed_at) AS first_landed_at,
       CASE WHEN count(file_id) = 0 THEN 'missing'
            WHEN min(landed_at)::DATE > calendar.batch_date + 1 THEN 'late'
            ELSE 'on_time' END AS status
FROM calendar
LEFT JOIN post_files ON post_files.account_id = calendar.account_id AND file_name = expected_name
GROUP BY calendar.account_id, calendar.batch_date, expected_name
"""

DAILY_ENTITIES = f"""
WITH {_csv_records_cte("'|'")},
texts AS (
    SELECT *, replace({_field("Contents")}, '"', '') AS text
    FROM file_records WHERE {_is_valid_record("IDs", "Contents")}
),{CHUNKS}
SELECT file_id, batch_date, model_name,
       {_field("IDs")} AS handle, text AS contents, chunk, ner_label
FROM chunks JOIN texts USING (id)
"""

DATED_ENTITIES = f"""
WITH {_csv_records_cte("','")},
texts AS (
    SELECT *, {_field("Contents")} AS text
    FROM file_records
    WHERE {_is_valid_record("IDs", "Contents")} AND file_name = {build_file_name_sql("landed_at::DATE - 1")}
),{CHUNKS}
SELECT file_id, strftime(landed_at, '%Y%m%d') || model_name AS folder, model_name,
       {_field("IDs")} AS handle, text AS contents, chunk, ner_label
FROM chunks JOIN texts USING (id)
"""

DAILY_SENTIMENT = f"""
WITH {_csv_records_cte("'|'")},
texts AS (
    SELECT *, replace({_field("Contents")}, '"', '') AS text
    FROM file_records WHERE {_is_valid_record("Contents")}
),{SCORED}
SELECT file_id, batch_date, text AS document, mood AS sentiment,
       {_field("Sentiment")} AS original_sentiment
FROM scored
"""

CHAIN_SUMMARY = f"""
WITH {POST_RECORDS},
texts AS (
    SELECT response_id, record_no, batch_date, response_id || ':' || record_no AS id,
           replace(contents, '"', '') AS text
    FROM post_records
),{CHUNKS},{SCORED}
SELECT response_id, record_no, batch_date,
       count(*) FILTER (model_name = 'ner_diseases')::INT AS disease_chunks,
       count(*) FILTER (model_name = 'ner_posology')::INT AS posology_chunks,
       count(*) FILTER (model_name = 'ner_clinical')::INT AS clinical_chunks,
       mood AS sentiment
FROM scored LEFT JOIN chunks USING (id)
GROUP BY ALL
"""

EXPORTED_POSTS = """
SELECT unnest(['pipe', 'comma', 'pipe_headerless']) AS layout, post_id,
       nullif(author_name, '') AS author_name, nullif(handle, '') AS handle,
       nullif(stakeholder_categories, '') AS stakeholder_categories,
       nullif(contents, '') AS contents
FROM (SELECT DISTINCT * FROM posts)
"""
