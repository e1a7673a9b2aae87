"""DuckDB reference queries that define the expected job output. Used only by tests."""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), numbered AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
           generate_subscripts(words, 1) AS place
    FROM worded
), shingled AS MATERIALIZED (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM numbered
    QUALIFY place <= greatest(n_words - 4, 1)
), sized AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingled USING (doc_id)
    GROUP BY doc_id
), overlapping AS (
    SELECT one.doc_id AS source, other.doc_id AS target, count(*) AS shared
    FROM shingled one JOIN shingled other USING (shingle)
    GROUP BY ALL
), linked AS MATERIALIZED (
    SELECT source, target
    FROM overlapping JOIN sized one ON one.doc_id = source JOIN sized other ON other.doc_id = target
    WHERE 100 * shared >= 80 * (one.n_shingles + other.n_shingles - shared)
), reached (doc_id, reaches) AS (
    SELECT doc_id, doc_id FROM sized
    UNION
    SELECT doc_id, target FROM reached JOIN linked ON reaches = source
)
SELECT doc_id, n_shingles, min(reaches) AS component_id
FROM sized JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
"""
