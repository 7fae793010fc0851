"""DuckDB SQL equivalents of the dump jobs."""

from reelmill.plans.shared_sql import (
    FIRST_ORIGINALS_CTE,
    ORIGINAL_FLAG_EXPR,
    ORIGINALS_CTE,
    VALID_ID_EXPR,
    number,
    nullify_markers,
)

_ID_DUMP_GRID_CTE = f"""{ORIGINALS_CTE},
held AS (SELECT * FROM originals QUALIFY row_no = min(row_no) OVER (PARTITION BY dump_date, title_id)),
states AS (
    SELECT title_id, dump_date, title, row_no IS NOT NULL AS is_held,
        lag(title) OVER by_date AS old_title, lag(row_no IS NOT NULL) OVER by_date AS was_held
    FROM (SELECT title_id, unnest((SELECT list(DISTINCT dump_date) FROM title_akas)) AS dump_date
        FROM (SELECT DISTINCT title_id FROM held))
    LEFT JOIN held USING (title_id, dump_date)
    WINDOW by_date AS (PARTITION BY title_id ORDER BY dump_date))"""

CLEAN_TITLE_IDS_SQL = f"""
WITH {ORIGINALS_CTE}
SELECT dump_date, title_id, first(title ORDER BY row_no) AS title, count(*) AS n_originals
FROM originals GROUP BY ALL
"""

MOVIES_ONLY_IDS_SQL = f"""
WITH {FIRST_ORIGINALS_CTE}
SELECT title_id, title FROM first_originals JOIN title_kinds USING (title_id) WHERE kind = 'movie'
"""

LAND_TYPED_TITLES_SQL = f"""
SELECT row_no, dump_date, {nullify_markers("titleid")} AS title_id,
    {number("ordering", "[0-9]{1,9}", "INTEGER")} AS ordering, {nullify_markers("title")} AS title,
    {nullify_markers("region_code")} AS region_code, {nullify_markers("lang_code")} AS lang_code,
    {nullify_markers("types")} AS types, {nullify_markers("attributes")} AS attributes,
    CASE {ORIGINAL_FLAG_EXPR} WHEN 1 THEN true WHEN 0 THEN false END AS is_original
FROM title_akas
"""

QUARANTINE_TITLE_ROWS_SQL = f"""
SELECT row_no, dump_date, titleid, isoriginaltitle,
    CASE WHEN {nullify_markers("titleid")} IS NULL THEN 'missing_id'
        WHEN NOT {VALID_ID_EXPR} THEN 'bad_id'
        WHEN ({ORIGINAL_FLAG_EXPR} IN (0, 1)) IS NOT TRUE THEN 'bad_flag'
        WHEN {ORIGINAL_FLAG_EXPR} = 1 AND row_no > min(row_no) OVER (PARTITION BY dump_date, titleid, {ORIGINAL_FLAG_EXPR})
            THEN 'repeat_original' END AS reason
FROM title_akas QUALIFY reason IS NOT NULL
"""

HEAD_TITLE_ROWS_SQL = f"""
SELECT dump_date, stage, row_no, titleid, title
FROM (
    SELECT *, 'raw' AS stage FROM title_akas
    UNION ALL SELECT *, 'original' FROM title_akas WHERE {ORIGINAL_FLAG_EXPR} = 1
    UNION ALL SELECT *, 'clean' FROM title_akas WHERE {ORIGINAL_FLAG_EXPR} = 1 AND {VALID_ID_EXPR}
        QUALIFY row_no = min(row_no) OVER (PARTITION BY dump_date, titleid))
QUALIFY row_number() OVER (PARTITION BY dump_date, stage ORDER BY row_no) <= 5
"""

DUMP_CHANGES_SQL = f"""
WITH {_ID_DUMP_GRID_CTE}
SELECT dump_date, title_id,
    CASE WHEN NOT was_held THEN 'added' WHEN NOT is_held THEN 'removed' ELSE 'retitled' END AS change,
    old_title, title AS new_title
FROM states WHERE was_held IS NOT NULL AND (was_held != is_held OR title IS DISTINCT FROM old_title)
"""

TITLE_HISTORY_SQL = f"""
WITH {_ID_DUMP_GRID_CTE}
SELECT title_id, dump_date AS valid_from,
    lead(dump_date) OVER (PARTITION BY title_id ORDER BY dump_date) AS valid_to, title
FROM states WHERE was_held IS DISTINCT FROM is_held OR title IS DISTINCT FROM old_title
QUALIFY is_held
"""

PROFILE_DUMP_COLUMNS_SQL = r"""
SELECT dump_date, column_name, count(*) FILTER (text IS NULL) AS n_null,
    count(*) FILTER (text = '') AS n_empty, count(*) FILTER (text = '\N') AS n_marked,
    count(*) FILTER (text IN ('NA', 'N/A', 'None', 'null', 'NULL', 'nan', 'NaN')) AS n_lookalike,
    count(*) - n_null - n_empty - n_marked - n_lookalike AS n_other, max(length(text))::INTEGER AS max_length
FROM title_akas UNPIVOT INCLUDE NULLS (
    text FOR column_name IN (
        titleid, ordering, title, region_code, lang_code, types, attributes, isoriginaltitle))
GROUP BY dump_date, column_name
"""

TITLE_ALIAS_PROFILE_SQL = f"""
WITH names AS (
    SELECT titleid AS title_id, {nullify_markers("title")} AS name, {nullify_markers("region_code")} AS region,
        {ORIGINAL_FLAG_EXPR} = 1 AS is_original, count(DISTINCT region) OVER (PARTITION BY titleid, name) AS reach
    FROM title_akas WHERE {VALID_ID_EXPR})
SELECT title_id, count(*) AS n_rows, count(DISTINCT name) AS n_titles, count(DISTINCT region) AS n_regions,
    first(name ORDER BY reach DESC, name) FILTER (name IS NOT NULL) AS widest_title,
    bool_or(is_original IS TRUE) AS has_original
FROM names GROUP BY title_id
"""
