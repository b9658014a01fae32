"""DuckDB reference queries for the reports in ``queries`` that can be expressed in SQL."""

WITHOUT_BOILERPLATE = """
WITH lines AS (
    SELECT doc_id, source, number, line, trim(line, ' ' || chr(9) || chr(13)) AS trimmed
    FROM (SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
          FROM (SELECT doc_id, source, string_split(text, chr(10)) AS parts
                FROM documents WHERE text <> ''))
), boilerplate AS (
    SELECT trimmed, true AS goes FROM lines WHERE trimmed <> ''
    GROUP BY trimmed HAVING count(DISTINCT source) >= 10
), cleaned AS (
    SELECT doc_id, count(*) AS n_lines, count(goes) AS n_removed_lines,
           string_agg(line, chr(10) ORDER BY number) FILTER (goes IS NULL) AS rest
    FROM lines LEFT JOIN boilerplate USING (trimmed) GROUP BY doc_id
)
SELECT doc_id, coalesce(n_lines, 0)::INTEGER AS n_lines,
       coalesce(n_removed_lines, 0)::INTEGER AS n_removed_lines,
       length(kept)::INTEGER AS n_kept_chars, sha256(kept) AS kept_sha256
FROM (SELECT *, CASE WHEN text IS NOT NULL THEN coalesce(rest, '') END AS kept
      FROM documents LEFT JOIN cleaned USING (doc_id))
"""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 5
"""
