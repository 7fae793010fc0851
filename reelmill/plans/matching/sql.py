"""DuckDB reference queries for the matching jobs."""

from reelmill.plans.shared_sql import (
    CATALOGUE_CTE,
    FILMS_CTE,
    ORIGINAL_FLAG_EXPR,
    LISTED_CTE,
    LATEST_REPLY_ORDER_BY,
    OBSERVATIONS_CTE,
    ON_SHOW_CTE,
    VALID_ID_EXPR,
    key,
)

MATCH_LISTINGS_TO_IDS_SQL = f"""
WITH {LISTED_CTE}, {CATALOGUE_CTE}
SELECT title_key, title_id, count(DISTINCT cinema_id) AS n_cinemas, max(scraped_at) AS last_listed_at
FROM listed JOIN catalogue USING (title_key) GROUP BY ALL
"""

MATCH_LOCAL_TITLES_SQL = rf"""
WITH {LISTED_CTE},
names AS (
    SELECT DISTINCT {key("title")} AS title_key, titleid, region_code, {ORIGINAL_FLAG_EXPR} = 1 AS is_original
    FROM title_akas WHERE title != '\N' AND {VALID_ID_EXPR}),
best AS (
    SELECT cinema_id, title_key, titleid,
        CASE WHEN names.region_code = cinemas.region_code THEN 1 WHEN is_original THEN 2
            WHEN titleid IS NOT NULL THEN 3 ELSE 4 END AS level
    FROM (SELECT DISTINCT cinema_id, title_key FROM listed)
    LEFT JOIN cinemas USING (cinema_id) LEFT JOIN names USING (title_key)
    QUALIFY level = min(level) OVER (PARTITION BY cinema_id, title_key))
SELECT cinema_id, title_key, ['region', 'original', 'other', 'none'][level] AS matched_by,
    count(DISTINCT titleid) AS n_ids, CASE WHEN n_ids = 1 THEN min(titleid) END AS title_id
FROM best GROUP BY cinema_id, title_key, level
"""

RESOLVE_LISTING_FILM_SQL = f"""
WITH {LISTED_CTE}, {CATALOGUE_CTE}, {FILMS_CTE}
SELECT title_key, title_id, count(*) OVER (PARTITION BY title_key) AS n_candidates, start_year, rating
FROM catalogue SEMI JOIN listed USING (title_key)
LEFT JOIN title_kinds USING (title_id) LEFT JOIN films USING (title_id)
QUALIFY row_number() OVER (
    PARTITION BY title_key ORDER BY kind IS DISTINCT FROM 'movie', start_year DESC NULLS LAST, title_id) = 1
"""

AMBIGUOUS_TITLES_SQL = f"""
WITH {CATALOGUE_CTE}, {FILMS_CTE}
SELECT title_key, count(*) AS n_ids, count(rating) AS n_rated, min(rating) AS lowest_rating,
    max(rating) AS highest_rating
FROM catalogue LEFT JOIN films USING (title_id) GROUP BY title_key HAVING n_ids > 1
"""

BEST_RATED_PER_CITY_SQL = f"""
WITH {ON_SHOW_CTE}, {CATALOGUE_CTE}, {FILMS_CTE}
SELECT city, row_number() OVER (PARTITION BY city ORDER BY max(rating) DESC, title_key)::INTEGER AS position,
    title_key, max(rating) AS best_rating, count(DISTINCT cinema_id) AS n_cinemas
FROM on_show JOIN cinemas USING (cinema_id) JOIN catalogue USING (title_key) JOIN films USING (title_id)
WHERE city IS NOT NULL AND rating IS NOT NULL GROUP BY city, title_key QUALIFY position <= 3
"""

RATING_AS_OF_SHOWING_SQL = f"""
WITH {LISTED_CTE}, {CATALOGUE_CTE}, {OBSERVATIONS_CTE},
shown AS (SELECT DISTINCT title_key, scraped_at::DATE AS show_date FROM listed),
known AS (
    SELECT title_key, show_date, title_id, first(rating {LATEST_REPLY_ORDER_BY}) AS rating
    FROM shown JOIN catalogue USING (title_key) JOIN observations USING (title_id)
    WHERE fetched_at::DATE <= show_date GROUP BY ALL)
SELECT title_key, show_date, count(rating) AS n_rated, max(rating) AS best_rating
FROM shown LEFT JOIN known USING (title_key, show_date) GROUP BY ALL
"""
