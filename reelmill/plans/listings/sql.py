"""DuckDB SQL equivalents of the programme jobs."""

from reelmill.plans.shared_sql import LISTED_CTE

SHOWING_RUNS_SQL = f"""
WITH {LISTED_CTE},
numbered AS (
    SELECT *, max(scraped_at) OVER (PARTITION BY cinema_id) AS last_scrape,
        dense_rank() OVER (PARTITION BY cinema_id ORDER BY scraped_at)
            - row_number() OVER (PARTITION BY cinema_id, title_key ORDER BY scraped_at) AS scrapes_missed
    FROM listed)
SELECT cinema_id, title_key, min(scraped_at) AS first_seen, max(scraped_at) AS last_seen,
    count(*) AS n_scrapes, bool_or(scraped_at = last_scrape) AS is_current
FROM numbered GROUP BY cinema_id, title_key, scrapes_missed
"""

PROGRAMME_CHANGES_SQL = f"""
WITH {LISTED_CTE},
scrapes AS (SELECT cinema_id, scraped_at, list(title_key ORDER BY title_key) AS keys FROM listed GROUP BY ALL),
steps AS (
    SELECT *, lag(scraped_at) OVER by_time AS previous_at, lag(keys) OVER by_time AS old_keys
    FROM scrapes WINDOW by_time AS (PARTITION BY cinema_id ORDER BY scraped_at))
SELECT cinema_id, scraped_at, previous_at, [k FOR k IN keys IF k NOT IN old_keys] AS added,
    [k FOR k IN old_keys IF k NOT IN keys] AS dropped, len(list_intersect(keys, old_keys)) AS n_kept
FROM steps WHERE keys != old_keys
"""

WEEKLY_FILM_REACH_SQL = f"""
WITH {LISTED_CTE},
weeks AS (SELECT *, date_trunc('week', scraped_at)::DATE AS week_start FROM listed),
reach AS (SELECT week_start, title_key, count(DISTINCT cinema_id) AS n_cinemas FROM weeks GROUP BY ALL)
SELECT r.*,
    r.n_cinemas / (SELECT count(DISTINCT cinema_id) FROM weeks WHERE week_start = r.week_start) AS share,
    rank() OVER (PARTITION BY r.week_start ORDER BY r.n_cinemas DESC) AS week_rank,
    r.n_cinemas - coalesce(earlier.n_cinemas, 0) AS change
FROM reach r LEFT JOIN reach earlier ON earlier.title_key = r.title_key AND earlier.week_start = r.week_start - 7
"""
