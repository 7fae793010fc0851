"""DuckDB reference queries for the expected output of the streaming jobs after all input is processed."""

from reelmill.plans.shared_sql import (
    ATTEMPTS_CTE,
    CATALOGUE_CTE,
    FIRST_ORIGINALS_CTE,
    LISTED_CTE,
    NEWEST_MOVIES_CTE,
    OPEN_IDS_CTE,
    REPLIES_CTE,
)

STREAM_TITLE_IDS_SQL = f"""
WITH {FIRST_ORIGINALS_CTE}
SELECT title_id, title, dump_date AS first_dump FROM first_originals ANTI JOIN title_ids USING (title_id)
"""

STREAM_MOVIE_RECORDS_SQL = f"""
WITH {NEWEST_MOVIES_CTE}
SELECT title_id, response_id, fetched_at, fields['TITLE'] AS title, fields['USERRATING'] AS rating
FROM newest_movies
"""

STREAM_LOOKUP_REQUESTS_SQL = f"""
WITH {OPEN_IDS_CTE}, {CATALOGUE_CTE}, {LISTED_CTE}
SELECT title_id, scraped_at AS first_listed_at, cinema_id
FROM open_ids JOIN catalogue USING (title_id) JOIN listed USING (title_key)
QUALIFY row_number() OVER (PARTITION BY title_id ORDER BY scraped_at, cinema_id) = 1
"""

STREAM_LOOKUP_QUOTA_SQL = f"""
WITH {ATTEMPTS_CTE}
SELECT account_id, lookup_date, count(*) AS n_attempts, greatest(100 - count(*), 0) AS remaining,
    list(looked_up_at ORDER BY looked_up_at)[100] AS exhausted_at
FROM attempts GROUP BY ALL
"""

STREAM_LOOKUP_RUNS_SQL = f"""
WITH {ATTEMPTS_CTE},
spaced AS (
    SELECT *, looked_up_at - lag(looked_up_at) OVER (PARTITION BY account_id ORDER BY looked_up_at) AS rest
    FROM attempts),
numbered AS (
    SELECT *, count(*) FILTER (rest > INTERVAL 60 SECONDS) OVER (PARTITION BY account_id ORDER BY looked_up_at)
        AS run
    FROM spaced)
SELECT account_id, min(looked_up_at) AS started_at, max(looked_up_at) AS ended_at, count(*) AS n_attempts,
    count(*) FILTER (status = 'stored') AS n_stored
FROM numbered GROUP BY account_id, run
"""

STREAM_REPLY_FAILURES_SQL = f"""
WITH {REPLIES_CTE}
SELECT window_start, count(*) AS n_replies, count(*) FILTER (status IN ('unparsable', 'error')) AS n_failed,
    n_failed / n_replies AS failure_rate
FROM (SELECT status, time_bucket(INTERVAL 6 HOURS, fetched_at) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM replies)
GROUP BY window_start
"""
