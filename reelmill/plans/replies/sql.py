"""DuckDB reference queries for the expected output of the reply jobs."""

from reelmill.plans.shared_sql import (
    LATEST_REPLY_ORDER_BY,
    OBSERVATIONS_CTE,
    REPLIES_CTE,
    TITLE_ID_PATTERN,
    rating,
    release_date,
)

CLASSIFY_RESPONSES_SQL = f"""
WITH {REPLIES_CTE}
SELECT response_id, title_id, status, record_id, fields['TYPE'] AS record_type, fields['ERROR'] AS error_text
FROM replies
"""

FLATTEN_DETAIL_FIELDS_SQL = f"""
WITH {REPLIES_CTE}
SELECT response_id, field, json_type,
    CASE WHEN json_type NOT IN ('array', 'object') THEN text END AS text_value,
    CASE WHEN json_type IN ('array', 'object') THEN text END AS json_value
FROM replies JOIN members USING (response_id) WHERE status != 'unparsable'
"""

DETAIL_SCHEMA_DRIFT_SQL = f"""
WITH {REPLIES_CTE}
SELECT field, json_type, count(*) AS n_records,
    count(*) / (SELECT count(*) FROM replies WHERE status = 'stored') AS share,
    min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
    field IN (SELECT upper(column_name) FROM (DESCRIBE movie_records)) AS in_target
FROM replies JOIN members USING (response_id) WHERE status = 'stored' GROUP BY field, json_type
"""

VALIDATE_DETAIL_RECORDS_SQL = f"""
WITH {REPLIES_CTE},
checked AS (
    SELECT response_id, fields,
        unnest(['TITLEID', 'TITLE', 'YEAR', 'RUNTIME', 'USERRATING', 'USERVOTES', 'RELEASED']) AS field
    FROM replies WHERE status = 'stored')
SELECT response_id, field, CASE WHEN value IS NULL THEN 'missing' ELSE 'invalid' END AS problem, value
FROM (SELECT *, fields[field] AS value FROM checked)
WHERE value IS NULL OR NOT CASE
    WHEN field = 'TITLEID' THEN regexp_full_match(value, '{TITLE_ID_PATTERN}')
    WHEN field = 'TITLE' THEN value != ''
    WHEN value = 'N/A' THEN true
    WHEN field = 'YEAR' THEN regexp_full_match(value, '[0-9]{{4}}')
    WHEN field = 'RUNTIME' THEN regexp_full_match(value, '[0-9]+ min')
    WHEN field = 'USERRATING' THEN {rating("value")} IS NOT NULL
    WHEN field = 'USERVOTES' THEN regexp_full_match(value, '[0-9][0-9,]*')
    ELSE {release_date("value")} IS NOT NULL END
"""

RATING_CHANGES_SQL = f"""
WITH {OBSERVATIONS_CTE}
SELECT response_id, title_id, fetched_at, lag(fetched_at) OVER by_time AS previous_at,
    lag(rating) OVER by_time AS old_rating, rating AS new_rating
FROM observations WINDOW by_time AS (PARTITION BY title_id ORDER BY fetched_at, response_id)
QUALIFY old_rating != new_rating
"""

RESOLVE_ID_REDIRECTS_SQL = f"""
WITH RECURSIVE {REPLIES_CTE},
redirects AS (
    SELECT title_id, record_id AS next_id FROM replies WHERE record_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY title_id {LATEST_REPLY_ORDER_BY}) = 1 AND title_id != record_id),
walks AS (
    SELECT title_id, next_id AS reached, [title_id] AS visited FROM redirects
    UNION ALL SELECT walks.title_id, next_id, list_append(visited, reached)
    FROM walks JOIN redirects ON reached = redirects.title_id WHERE reached NOT IN visited),
ends AS (SELECT * FROM walks WHERE reached NOT IN (SELECT title_id FROM redirects))
SELECT title_id, next_id, reached AS final_id, len(visited)::INTEGER AS hops, reached IS NULL AS is_loop
FROM redirects LEFT JOIN ends USING (title_id)
"""
