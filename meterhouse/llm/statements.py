"""DuckDB reference implementations of the queries expressible in SQL, for independent validation on small data."""

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT DISTINCT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)::BIGINT) AS vector
    FROM embeddings
    WHERE vec_id IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scores AS (
    SELECT
        query.vec_id AS query_id,
        other.vec_id,
        coalesce(list_sum(list_transform(query.vector, lambda x, i: x * other.vector[i])), 0)::BIGINT AS score
    FROM vectors AS query JOIN vectors AS other ON query.vec_id <> other.vec_id
    WHERE query.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 10
"""

NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 4, 1) + 1), lambda i: list_aggregate(words[i : i + 4], 'string_agg', ' ')
    )) AS shingle
    FROM split
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT a, b
    FROM (
        SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
        FROM shingles x JOIN shingles y USING (shingle)
        GROUP BY ALL
    ) JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE a <> b AND 100 * common >= 80 * (x.n_shingles + y.n_shingles - common)
), reachable AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, b FROM reachable JOIN links ON other = a
)
SELECT doc_id, n_shingles, min(other) AS component_id, (SELECT count(*) FROM links WHERE a = doc_id) AS n_links
FROM sizes JOIN reachable USING (doc_id)
GROUP BY doc_id, n_shingles
"""
