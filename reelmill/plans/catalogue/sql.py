"""DuckDB reference queries for the title id table jobs."""

from reelmill.plans.shared_sql import (
    FILMS_CTE,
    FIRST_ORIGINALS_CTE,
    ORIGINAL_FLAG_EXPR,
    ORIGINALS_CTE,
    TITLE_ID_PATTERN,
    VALID_ID_EXPR,
    key,
)

LOAD_TITLE_IDS_SQL = f"""
WITH {FIRST_ORIGINALS_CTE}
SELECT title_id, title, false AS is_new FROM title_ids
UNION ALL SELECT title_id, title, true FROM first_originals ANTI JOIN title_ids USING (title_id)
"""

AUDIT_TITLE_LOADS_SQL = f"""
WITH {FIRST_ORIGINALS_CTE},
added AS (SELECT row_no, true AS is_added FROM first_originals ANTI JOIN title_ids USING (title_id))
SELECT dump_date, count(*) AS n_raw, count(*) FILTER ({ORIGINAL_FLAG_EXPR} = 1) AS n_original,
    count(*) FILTER ({ORIGINAL_FLAG_EXPR} = 1 AND {VALID_ID_EXPR}) AS n_valid,
    count(DISTINCT titleid) FILTER ({ORIGINAL_FLAG_EXPR} = 1 AND {VALID_ID_EXPR}) AS n_ids, count(is_added) AS n_new
FROM title_akas LEFT JOIN added USING (row_no) GROUP BY dump_date
"""

UPSERT_TITLE_IDS_SQL = f"""
WITH {ORIGINALS_CTE},
latest AS (
    SELECT * FROM originals
    QUALIFY row_number() OVER (PARTITION BY title_id ORDER BY dump_date DESC, row_no) = 1)
SELECT title_id, CASE WHEN dump_date IS NULL THEN min(stored.title) ELSE latest.title END AS title,
    dump_date AS last_seen,
    CASE WHEN count(stored.title_id) = 0 THEN 'inserted' WHEN dump_date IS NULL THEN 'kept'
        WHEN bool_or(stored.title IS DISTINCT FROM latest.title) THEN 'updated' ELSE 'unchanged' END AS action
FROM latest FULL JOIN title_ids stored USING (title_id)
WHERE title_id IS NOT NULL GROUP BY title_id, dump_date, latest.title
"""

REPAIR_TITLE_IDS_SQL = f"""
SELECT title_id, first(title ORDER BY uses DESC, title) FILTER (title IS NOT NULL) AS title,
    count(*) AS n_rows, count(DISTINCT title) AS n_titles
FROM (SELECT *, count(*) OVER (PARTITION BY title_id, title) AS uses FROM title_ids)
WHERE regexp_full_match(title_id, '{TITLE_ID_PATTERN}') GROUP BY title_id
"""

RECONCILE_CATALOGUE_SQL = """
WITH places AS (
    SELECT titleid AS id, 'dumps' AS place FROM title_akas
    UNION SELECT title_id, 'ids' FROM title_ids
    UNION SELECT title_id, 'ledger' FROM lookup_ledger
    UNION SELECT titleid, 'movies' FROM movie_records)
SELECT 'dumps' IN found AS in_dumps, 'ids' IN found AS in_ids, 'ledger' IN found AS in_ledger,
    'movies' IN found AS in_movies, count(*) AS n_ids, min(id) AS example_id
FROM (SELECT id, list(place) AS found FROM places WHERE id IS NOT NULL GROUP BY id) GROUP BY ALL
"""

CATALOGUE_COVERAGE_SQL = f"""
WITH {FILMS_CTE}
SELECT coalesce(lower(title_kinds.kind), 'unknown') AS kind, count(*) AS n_ids,
    count(*) FILTER (title_id IN (SELECT title_id FROM lookup_ledger)) AS n_tried,
    count(record_no) AS n_stored, count(rating) AS n_rated, n_stored / n_ids AS stored_share
FROM (SELECT DISTINCT title_id FROM title_ids WHERE title_id IS NOT NULL)
LEFT JOIN title_kinds USING (title_id) LEFT JOIN films USING (title_id) GROUP BY 1
"""

CLUSTER_DUPLICATE_FILMS_SQL = rf"""
WITH RECURSIVE names AS (
    SELECT DISTINCT title_id, start_year, {key("title")} AS name
    FROM title_akas JOIN title_kinds ON titleid = title_id WHERE kind = 'movie' AND title != '\N'),
links AS (SELECT DISTINCT a.title_id, b.title_id AS other FROM names a JOIN names b USING (start_year, name)),
reachable AS (
    SELECT * FROM links
    UNION SELECT reachable.title_id, links.other FROM reachable JOIN links ON reachable.other = links.title_id)
SELECT title_id, min(other) AS cluster_id, count(*) AS cluster_size
FROM reachable GROUP BY title_id HAVING cluster_size > 1
"""
