"""DuckDB reference queries for the results of the movie table jobs."""

from reelmill.plans.shared_sql import (
    DECIMAL_PATTERN,
    FILMS_CTE,
    NEWEST_MOVIES_CTE,
    LATEST_REPLY_ORDER_BY,
    REPLIES_CTE,
    VOTES_EXPR,
    number,
    release_date,
    strip,
)

APPEND_EVOLVING_MOVIES_SQL = f"""
WITH {REPLIES_CTE},
inherited AS (
    SELECT upper(name) AS column_name, value AS n_old
    FROM (UNPIVOT (SELECT count(COLUMNS(* EXCLUDE record_no)) FROM movie_records) ON COLUMNS(*))),
appended AS (
    SELECT field AS column_name, count(text) AS n_appended
    FROM replies JOIN members USING (response_id) WHERE status = 'stored' GROUP BY field)
SELECT column_name, inherited.n_old IS NULL AS is_added, coalesce(inherited.n_old, 0) AS n_old,
    coalesce(appended.n_appended, 0) AS n_appended
FROM inherited FULL JOIN appended USING (column_name)
"""

UPSERT_MOVIE_RECORDS_SQL = f"""
WITH {NEWEST_MOVIES_CTE}, {FILMS_CTE},
compared AS (
    SELECT title_id, response_id, record_no, [title, userrating, uservotes] AS stored,
        [fields['TITLE'], fields['USERRATING'], fields['USERVOTES']] AS incoming,
        CASE WHEN response_id IS NULL THEN stored ELSE incoming END AS merged
    FROM newest_movies FULL JOIN films USING (title_id))
SELECT title_id, merged[1] AS title, merged[2] AS rating, merged[3] AS votes, response_id,
    CASE WHEN record_no IS NULL THEN 'inserted' WHEN response_id IS NULL THEN 'kept'
        WHEN stored IS DISTINCT FROM incoming THEN 'updated' ELSE 'unchanged' END AS action
FROM compared
"""

BACKFILL_MOVIE_DETAILS_SQL = f"""
WITH {REPLIES_CTE}
SELECT title_id, response_id, fetched_at, fields['TITLE'] AS title, fields['YEAR'] AS year,
    fields['USERRATING'] AS rating
FROM replies SEMI JOIN title_ids USING (title_id) ANTI JOIN movie_records ON title_id = titleid
WHERE status = 'stored' AND record_id = title_id
QUALIFY row_number() OVER (PARTITION BY title_id {LATEST_REPLY_ORDER_BY}) = 1
"""

TYPED_MOVIES_SQL = f"""
WITH {FILMS_CTE}
SELECT title_id, nullif(nullif(title, ''), 'N/A') AS title,
    {number("year", "[0-9]{4}", "INTEGER")} AS release_year, {release_date("released")} AS released_on,
    {number("runtime", "[0-9]+ min", "INTEGER")} AS minutes, rating, {VOTES_EXPR} AS votes,
    {number("boxoffice", "[$][0-9][0-9,]*", "BIGINT")} AS box_office, genres
FROM films
"""

SOURCE_RATINGS_SQL = f"""
WITH {FILMS_CTE},
entries AS (
    SELECT title_id, generate_subscripts(ratings, 1)::INTEGER AS position, unnest(ratings) AS entry FROM films),
scored AS (
    SELECT *, CASE
        WHEN regexp_full_match(entry.value, '{DECIMAL_PATTERN}%') THEN try_cast(rtrim(entry.value, '%') AS DOUBLE)
        WHEN regexp_full_match(entry.value, '{DECIMAL_PATTERN}/{DECIMAL_PATTERN}')
            THEN 100 * try_cast(split_part(entry.value, '/', 1) AS DOUBLE)
                / nullif(try_cast(split_part(entry.value, '/', 2) AS DOUBLE), 0) END AS points
    FROM entries)
SELECT title_id, position, entry.source, entry.value, CASE WHEN points <= 100 THEN points END AS score
FROM scored
"""

GENRE_DECADE_RATINGS_SQL = f"""
WITH {FILMS_CTE},
by_genre AS (
    SELECT rating, unnest(CASE WHEN len(genres) = 0 THEN ['UNKNOWN'] ELSE genres END || ['ALL']) AS genre,
        CASE WHEN regexp_full_match(year, '[0-9]{{4}}') THEN year[:3] || '0' ELSE 'UNKNOWN' END AS own_decade
    FROM films)
SELECT genre, decade, count(*) AS n_films, count(rating) AS n_rated, avg(rating) AS mean_rating
FROM (SELECT *, unnest([own_decade, 'ALL']) AS decade FROM by_genre) GROUP BY ALL
"""

TOP_MOVIES_PER_GENRE_SQL = f"""
WITH {FILMS_CTE}
SELECT genre, row_number() OVER (PARTITION BY genre ORDER BY rating DESC, votes DESC, title_id)::INTEGER
    AS position, title_id, title, rating, votes
FROM (SELECT unnest(genres) AS genre, title_id, title, rating, {VOTES_EXPR} AS votes FROM films)
WHERE rating IS NOT NULL AND votes >= 100 QUALIFY position <= 10
"""

PEOPLE_RATINGS_SQL = f"""
WITH {FILMS_CTE},
pieces AS (
    SELECT title_id, rating, 'director' AS role, unnest(string_split(director, ',')) AS piece FROM films
    UNION ALL SELECT title_id, rating, 'actor', unnest(string_split(actors, ',')) FROM films)
SELECT role, person, count(*) AS n_films, count(rating) AS n_rated, avg(rating) AS mean_rating,
    first(title_id ORDER BY rating DESC, title_id) FILTER (rating IS NOT NULL) AS best_title_id
FROM (SELECT DISTINCT title_id, rating, role, {strip("piece")} AS person FROM pieces)
WHERE person NOT IN ('', 'N/A') GROUP BY ALL
"""
