"""Brute-force DuckDB reference queries that the tests use to verify the exact corpus jobs."""

QUANTISED_TOP_PRODUCTS = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT asking.vec_id AS query_id, other.vec_id, list_inner_product(asking.vector, other.vector)::BIGINT AS score
    FROM vectors AS asking JOIN vectors AS other ON asking.vec_id != other.vec_id
    WHERE asking.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 20
"""

JACCARD_CLASSES = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(lower(text), '[^\s\pZ]+') AS words FROM documents
), grams AS (
    SELECT DISTINCT doc_id, unnest([hash(words[i : i + 4]) FOR i IN range(1, greatest(len(words) - 3, 2))]) AS gram
    FROM split
    WHERE len(words) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM grams
), links AS (
    SELECT one.doc_id, other.doc_id AS partner
    FROM sized AS one JOIN sized AS other ON one.gram = other.gram AND one.doc_id != other.doc_id
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 5 * count(*) >= 4 * (one.size + other.size - count(*))
), reached(doc_id, member) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reached.doc_id, partner FROM reached JOIN links ON links.doc_id = member
)
SELECT doc_id, min(member) AS class_id, (SELECT count(*) FROM links WHERE links.doc_id = reached.doc_id) AS links
FROM reached
GROUP BY doc_id
"""
