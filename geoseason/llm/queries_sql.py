"""Brute-force DuckDB reference SQL for the corpus queries that have exact results."""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id % 50 = 0 AND q.vec_id <> v.vec_id
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 5
"""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

BOILERPLATE_REPORT = rf"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS position,
           regexp_replace(unnest(keys), '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key
    FROM (
        SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts,
               string_split({_LOWERCASE_TEXT_SQL}, chr(10)) AS keys
        FROM documents
    )
), common AS (
    SELECT key FROM lines WHERE key <> '' GROUP BY key HAVING count(DISTINCT doc_id) >= 10
)
SELECT doc_id, count(*) AS n_lines, count(common.key) AS n_dropped,
       sha256(coalesce(
           string_agg(line, chr(10) ORDER BY position) FILTER (common.key IS NULL), ''
       )) AS kept_sha256
FROM lines LEFT JOIN common ON lines.key = common.key
GROUP BY doc_id
"""

NEAR_DUPLICATE_CLASSES = rf"""
WITH RECURSIVE sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[i + 1:i + 3], ' ')
        FOR i IN range(greatest(len(words) - 2, least(len(words), 1)))
    ]) AS shingles
    FROM (
        SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words
        FROM documents
    )
), members AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT other, origin FROM reached JOIN links ON doc_id = one WHERE origin < other
)
SELECT doc_id, len(shingles) AS n_shingles, min(origin) AS component_id,
       doc_id = min(origin) AS kept
FROM sets JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
"""
