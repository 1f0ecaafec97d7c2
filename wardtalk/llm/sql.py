"""DuckDB statements of what the reports compute, by the plainest method. The tests compare them."""

_WORDS_CTE = r"""
worded AS (
    SELECT doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n
    FROM worded
)"""


def _word_windows_cte(length: int) -> str:
    """``windows``: each run of that many words, with the place of its first one."""
    return f"""
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {length - 1} FOLLOWING
    ) AS run
    FROM words QUALIFY place + {length - 1} <= n
)"""


BASE_QUALITY_MEASURES = rf"""
WITH {_WORDS_CTE}, {_word_windows_cte(8)},
repeated AS (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1),
covered AS (SELECT DISTINCT doc_id, unnest(range(place, place + 8)) AS place FROM repeated),
lined AS (
    SELECT *, [
        line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')
    ] AS lines
    FROM worded
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       (SELECT count(*) FROM covered WHERE covered.doc_id = lined.doc_id) AS n_repeat_words,
FROM lined
"""

WORDS_WITHOUT_EARLIER_PASSAGES = f"""
WITH {_WORDS_CTE}, {_word_windows_cte(50)},
copied AS (FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY run)),
covered AS (SELECT DISTINCT doc_id, unnest(range(place, place + 50)) AS place FROM copied),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS joined
    FROM words ANTI JOIN covered USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(joined, '')) AS kept_sha256
FROM worded LEFT JOIN kept USING (doc_id)
"""

LONGEST_SITE_RULES = """
WITH rules (rule_host, rule_path) AS (
    VALUES ('net', '/'), ('example.net', '/en/'), ('example.com', '/de/'), ('org', '/fr/')
),
parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path,
       arg_max(rule_host || rule_path, length(rule_host || rule_path)) AS rule
FROM parts LEFT JOIN rules
    ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
GROUP BY ALL
"""

NEAR_COPY_LINK_COUNTS = f"""
WITH {_WORDS_CTE}, {_word_windows_cte(5)},
shingles AS (
    SELECT doc_id, run FROM windows
    UNION SELECT doc_id, coalesce(array_to_string(words, ' '), '') FROM worded WHERE len(words) < 5
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT own.doc_id FROM sized own JOIN sized other USING (run)
    WHERE own.doc_id <> other.doc_id
    GROUP BY own.doc_id, other.doc_id, own.size, other.size
    HAVING 5 * count(*) >= 4 * (own.size + other.size - count(*))
)
SELECT doc_id, count(links.doc_id) AS n_links
FROM documents LEFT JOIN links USING (doc_id) GROUP BY doc_id
"""
