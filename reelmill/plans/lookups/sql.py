"""DuckDB reference queries for the lookup jobs."""

from reelmill.plans.shared_sql import (
    ATTEMPTS_CTE,
    CATALOGUE_CTE,
    LATEST_REPLIES_CTE,
    ON_SHOW_CTE,
    OPEN_IDS_CTE,
)

BACKLOG_BAG_DIFFERENCE_SQL = """
SELECT title_id AS titleid FROM title_ids EXCEPT ALL SELECT titleid FROM movie_records
"""

LEDGER_BACKLOG_SQL = f"""
WITH {ATTEMPTS_CTE}
SELECT title_id,
    CASE WHEN count(status) = 0 THEN 'new' WHEN bool_or(status = 'stored') THEN 'lost' ELSE 'retry' END
        AS reason,
    count(status) AS n_attempts, max(looked_up_at) AS last_attempt_at
FROM (SELECT title_id FROM title_ids WHERE title_id IS NOT NULL
    EXCEPT SELECT titleid FROM movie_records
    EXCEPT SELECT title_id FROM attempts WHERE status = 'other_type')
LEFT JOIN attempts USING (title_id) GROUP BY title_id
"""

RETRY_SCHEDULE_SQL = f"""
SELECT *,
    CASE WHEN 2 ** (n_attempts - 1) <= DATE '9999-12-31' - last_attempt_at::DATE
        THEN last_attempt_at + to_days((2 ** (n_attempts - 1))::INTEGER) END AS due_at,
    coalesce(due_at <= (SELECT max(looked_up_at) FROM lookup_ledger), false) AS is_due
FROM ({LEDGER_BACKLOG_SQL}) WHERE reason != 'new'
"""

SHOWING_FIRST_BATCH_SQL = f"""
WITH {OPEN_IDS_CTE}, {ON_SHOW_CTE}, {CATALOGUE_CTE},
flagged AS (
    SELECT title_id, title_id IN (SELECT title_id FROM catalogue JOIN on_show USING (title_key)) AS is_showing
    FROM open_ids)
SELECT title_id, row_number() OVER (ORDER BY is_showing DESC, md5(title_id || '42'))::INTEGER AS position,
    is_showing
FROM flagged QUALIFY position <= 50
"""

SCHEDULE_BACKLOG_SQL = f"""
WITH {OPEN_IDS_CTE},
queue AS (
    SELECT title_id, row_number() OVER (
        ORDER BY kind IS DISTINCT FROM 'movie', kind IS NOT NULL, start_year DESC NULLS LAST, title_id)
        AS position
    FROM open_ids LEFT JOIN title_kinds USING (title_id))
SELECT title_id, position,
    (SELECT max(looked_up_at)::DATE + 1 FROM lookup_ledger)
        + ((position - 1) // (SELECT nullif(100 * count(DISTINCT account_id), 0) FROM lookup_ledger))::INTEGER
        AS planned_date
FROM queue
"""

STALE_SHOWING_FILMS_SQL = f"""
WITH {ON_SHOW_CTE}, {CATALOGUE_CTE},
refreshed AS (
    SELECT title_id, max(looked_up_at) AS last_stored_at FROM lookup_ledger WHERE status = 'stored' GROUP BY ALL)
SELECT title_id, last_stored_at, count(DISTINCT cinema_id) AS n_cinemas
FROM on_show JOIN catalogue USING (title_key) LEFT JOIN refreshed USING (title_id)
WHERE title_id IN (SELECT titleid FROM movie_records)
    AND (last_stored_at + INTERVAL 168 HOURS < (SELECT max(scraped_at) FROM showing_log)) IS NOT FALSE
GROUP BY ALL
"""

ENRICH_MOVIE_DETAILS_SQL = f"""
WITH {OPEN_IDS_CTE}, {LATEST_REPLIES_CTE},
batch AS (
    SELECT title_id, coalesce(status, 'missing') AS outcome, CASE WHEN status = 'stored' THEN fields END AS movie
    FROM open_ids LEFT JOIN latest_replies USING (title_id) ORDER BY md5(title_id || '42') LIMIT 50)
SELECT title_id, outcome AS status, movie['TITLEID'] AS record_id, movie['TITLE'] AS title,
    movie['YEAR'] AS year, movie['USERRATING'] AS rating
FROM batch
"""

ENRICH_SHOWING_FILMS_SQL = f"""
WITH {ON_SHOW_CTE}, {CATALOGUE_CTE}, {LATEST_REPLIES_CTE},
reasons AS (
    SELECT title_id, CASE WHEN n_attempts = 0 THEN 'new' ELSE 'retry' END AS reason FROM ({LEDGER_BACKLOG_SQL})
    WHERE n_attempts = 0
        OR (SELECT max(looked_up_at)::DATE + 1 FROM lookup_ledger) - last_attempt_at::DATE >= 2 ** (n_attempts - 1)
    UNION ALL SELECT title_id, 'stale' FROM ({STALE_SHOWING_FILMS_SQL})),
queue AS (
    SELECT title_id, reason, count(DISTINCT cinema_id) AS n_cinemas,
        row_number() OVER (ORDER BY n_cinemas DESC, md5(title_id || '42'))
            <= (SELECT 100 * count(DISTINCT account_id) FROM lookup_ledger) AS is_served
    FROM reasons LEFT JOIN catalogue USING (title_id) LEFT JOIN on_show USING (title_key) GROUP BY title_id, reason)
SELECT title_id, reason, n_cinemas,
    CASE WHEN is_served THEN coalesce(r.status, 'missing') ELSE 'deferred' END AS status,
    CASE WHEN is_served AND r.status = 'stored' THEN fields['USERRATING'] END AS rating
FROM queue LEFT JOIN latest_replies r USING (title_id)
"""

LOOKUP_USAGE_DAILY_SQL = f"""
WITH {ATTEMPTS_CTE},
spaced AS (
    SELECT *, looked_up_at - lag(looked_up_at) OVER (PARTITION BY account_id ORDER BY looked_up_at) AS rest
    FROM attempts)
SELECT account_id, lookup_date, count(*) AS n_attempts, count(DISTINCT title_id) AS n_ids,
    count(*) FILTER (status = 'stored') AS n_stored, greatest(count(*) - 100, 0) AS n_over_limit,
    count(*) FILTER (rest < INTERVAL 100 MILLISECONDS) AS n_too_fast
FROM spaced GROUP BY ALL
"""

WASTED_LOOKUPS_SQL = f"""
WITH {ATTEMPTS_CTE},
settled AS (
    SELECT title_id, min(looked_up_at) AS settled_at,
        first(status ORDER BY looked_up_at, status != 'stored') AS settled_as
    FROM attempts WHERE status IN ('stored', 'other_type') GROUP BY ALL)
SELECT title_id, settled_at, settled_as, count(*) AS n_wasted, max(looked_up_at) AS last_wasted_at
FROM settled JOIN attempts USING (title_id) WHERE looked_up_at > settled_at GROUP BY ALL
"""
