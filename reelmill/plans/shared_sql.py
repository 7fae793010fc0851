"""Shared DuckDB SQL fragments for the reference queries in the ``sql`` modules.

The queries read views named after the input tables. They favour readability over scalability and
share no logic with the Spark code, so they can validate its output independently.
"""

TITLE_ID_PATTERN = "[a-zA-Z]{2}[0-9]{7,8}"
DECIMAL_PATTERN = r"[0-9]+(\.[0-9]+)?"
WHITESPACE_PATTERN = r"[\t-\r\x1c-\x1f\x85\p{Z}]"


def strip(text: str) -> str:
    return f"regexp_replace({text}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def key(title: str) -> str:
    return f"nullif(lower({strip(title)}), '')"


def nullify_markers(text: str) -> str:
    return rf"nullif(nullif({text}, ''), '\N')"


def number(text: str, pattern: str, data_type: str) -> str:
    digits = f"regexp_replace({text}, '[^0-9]', '', 'g')"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_cast({digits} AS {data_type}) END"


def rating(text: str) -> str:
    value = f"try_cast({text} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({text}, '{DECIMAL_PATTERN}') AND {value} <= 10 THEN {value} END"


def release_date(text: str) -> str:
    parsed_date = f"try_strptime({text}, '%d %b %Y')::DATE"
    return f"CASE WHEN strftime({parsed_date}, '%d %b %Y') = {text} AND year({parsed_date}) > 0 THEN {parsed_date} END"


ORIGINAL_FLAG_EXPR = "try_cast(isoriginaltitle AS DOUBLE)"
VALID_ID_EXPR = f"regexp_full_match(titleid, '{TITLE_ID_PATTERN}')"
VOTES_EXPR = number("uservotes", "[0-9][0-9,]*", "BIGINT")

ORIGINALS_CTE = f"""
originals AS (
    SELECT dump_date, row_no, titleid AS title_id, {nullify_markers("title")} AS title
    FROM title_akas WHERE {ORIGINAL_FLAG_EXPR} = 1 AND {VALID_ID_EXPR})"""

FIRST_ORIGINALS_CTE = f"""{ORIGINALS_CTE},
first_originals AS (
    SELECT * FROM originals QUALIFY row_number() OVER (PARTITION BY title_id ORDER BY dump_date, row_no) = 1)"""

FILMS_CTE = f"""
films AS (
    SELECT *, titleid AS title_id, {rating("userrating")} AS rating,
        list_sort(list_distinct(
            [nullif({key("piece")}, 'n/a') FOR piece IN string_split(coalesce(genre, ''), ',')])) AS genres
    FROM movie_records WHERE titleid IS NOT NULL
    QUALIFY record_no = max(record_no) OVER (PARTITION BY titleid))"""

CATALOGUE_CTE = f"""
catalogue AS (
    SELECT DISTINCT title_id, {key("title")} AS title_key
    FROM title_ids WHERE title_id IS NOT NULL AND title_key IS NOT NULL)"""

LISTED_CTE = f"""
listed AS (
    SELECT DISTINCT cinema_id, scraped_at, {key("title")} AS title_key
    FROM showing_log WHERE title_key IS NOT NULL)"""

ON_SHOW_CTE = f"""{LISTED_CTE},
on_show AS (
    SELECT cinema_id, title_key FROM listed
    WHERE scraped_at = (SELECT max(scraped_at) FROM showing_log s WHERE s.cinema_id = listed.cinema_id))"""

OPEN_IDS_CTE = """
open_ids AS (
    SELECT title_id FROM title_ids WHERE title_id IS NOT NULL
    EXCEPT SELECT titleid FROM movie_records
    EXCEPT SELECT title_id FROM lookup_ledger)"""

ATTEMPTS_CTE = """
attempts AS (SELECT DISTINCT *, looked_up_at::DATE AS lookup_date FROM lookup_ledger)"""

REPLIES_CTE = """
bodies AS (
    SELECT DISTINCT response_id, title_id, fetched_at, CASE WHEN json_valid(body) THEN body END AS document
    FROM detail_responses),
members AS (
    SELECT response_id, upper(m.key) AS field, m.value ->> '$' AS text,
        CASE WHEN m.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN m.type = 'VARCHAR' THEN 'string' ELSE lower(m.type) END AS json_type
    FROM bodies, json_each(document) m WHERE json_type(document) = 'OBJECT'),
objects AS (
    SELECT response_id, title_id, fetched_at, list((field, text)) FILTER (field IS NOT NULL) AS entries,
        json_type(any_value(document)) = 'OBJECT' AND count(field) = count(DISTINCT field) AS is_record
    FROM bodies LEFT JOIN members USING (response_id) GROUP BY ALL),
replies AS (
    SELECT response_id, title_id, fetched_at, map_from_entries(CASE WHEN is_record THEN entries END) AS fields,
        CASE WHEN is_record IS NOT TRUE THEN 'unparsable' WHEN fields['TYPE'] IS NULL THEN 'error'
            WHEN fields['TYPE'] = 'movie' THEN 'stored' ELSE 'other_type' END AS status,
        fields['TITLEID'] AS record_id
    FROM objects)"""

LATEST_REPLY_ORDER_BY = "ORDER BY fetched_at DESC, response_id DESC"

LATEST_REPLIES_CTE = f"""{REPLIES_CTE},
latest_replies AS (SELECT * FROM replies QUALIFY row_number() OVER (PARTITION BY title_id {LATEST_REPLY_ORDER_BY}) = 1)"""

NEWEST_MOVIES_CTE = f"""{REPLIES_CTE},
newest_movies AS (
    SELECT record_id AS title_id, response_id, fetched_at, fields
    FROM replies WHERE status = 'stored' AND record_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY record_id {LATEST_REPLY_ORDER_BY}) = 1)"""

OBSERVATIONS_CTE = f"""{REPLIES_CTE},
observations AS (
    SELECT record_id AS title_id, response_id, fetched_at, {rating("fields['USERRATING']")} AS rating
    FROM replies WHERE status = 'stored' AND record_id IS NOT NULL AND rating IS NOT NULL)"""
