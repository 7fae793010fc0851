"""DuckDB reference queries for the expected output of the table maintenance jobs."""

from reelmill.plans.catalogue.sql import REPAIR_TITLE_IDS_SQL
from reelmill.plans.matching.sql import MATCH_LISTINGS_TO_IDS_SQL
from reelmill.plans.movies.sql import TYPED_MOVIES_SQL
from reelmill.plans.shared_sql import NEWEST_MOVIES_CTE, LATEST_REPLY_ORDER_BY

PUBLISH_CATALOGUE_SQL = f"""
WITH ids AS ({REPAIR_TITLE_IDS_SQL}), typed AS ({TYPED_MOVIES_SQL}), listings AS ({MATCH_LISTINGS_TO_IDS_SQL})
SELECT title_id, count(DISTINCT ids.title_id) AS n_id_rows, count(DISTINCT typed.title_id) AS n_film_rows,
    count(listings.title_id) AS n_listing_rows, coalesce(min(ids.title), min(typed.title)) AS title,
    min(release_year) AS release_year, min(rating) AS rating, max(last_listed_at) AS last_listed_at
FROM ids FULL JOIN typed USING (title_id) FULL JOIN listings USING (title_id) GROUP BY 1
"""

ARCHIVE_LANDED_DATA_SQL = f"""
WITH {NEWEST_MOVIES_CTE},
landed AS (
    SELECT 'cinema_pages' AS table_name, page_id AS id, scraped_at::DATE AS landed_date,
        page_id IN (
            SELECT first(page_id ORDER BY scraped_at DESC, page_id DESC) FROM cinema_pages
            WHERE status = 200 GROUP BY cinema_id) AS lasts
    FROM cinema_pages
    UNION ALL
    SELECT 'detail_responses', response_id, fetched_at::DATE,
        response_id IN (
            SELECT first(response_id {LATEST_REPLY_ORDER_BY}) FROM detail_responses GROUP BY title_id
            UNION SELECT response_id FROM newest_movies)
    FROM detail_responses),
placed AS (SELECT *, lasts OR max(landed_date) OVER (PARTITION BY table_name) - landed_date < 7 AS stays FROM landed)
SELECT table_name, landed_date, count(*) AS n_landed, count(DISTINCT id) FILTER (stays) AS n_current,
    count(DISTINCT id) FILTER (NOT stays) AS n_archived
FROM placed GROUP BY ALL
"""
