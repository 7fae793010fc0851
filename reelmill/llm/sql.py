"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[first:first + 4], ' ') AS shingle
    FROM (SELECT *, unnest(generate_series(1, greatest(len(words) - 4, least(len(words), 1)))) AS first FROM words)),
sets AS (
    SELECT doc_id, count(*) AS size, min(doc_id) OVER (PARTITION BY list(shingle ORDER BY shingle)) AS representative
    FROM shingles GROUP BY doc_id),
links AS (
    SELECT one.doc_id, other.doc_id AS partner
    FROM (FROM shingles JOIN sets USING (doc_id)) one
    JOIN (FROM shingles JOIN sets USING (doc_id)) other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))),
reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT reach.doc_id, partner FROM reach JOIN links ON reached = links.doc_id)
SELECT doc_id, coalesce(min(size), 0) AS n_shingles, min(reached) AS component_id,
    coalesce(min(representative), doc_id) AS representative
FROM reach LEFT JOIN sets USING (doc_id) GROUP BY doc_id
"""
