"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase

LINE_DEDUP = rf"""
    WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
    lines AS (
        SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                            '{ascii_uppercase}', '{ascii_lowercase}') AS key
        FROM (SELECT doc_id, unnest(parts) AS line, unnest(range(len(parts))) AS place FROM split)),
    judged AS (SELECT *, key != '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS is_common FROM lines)
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (is_common) AS n_dropped,
        sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT is_common), '')) AS kept_sha256
    FROM judged GROUP BY doc_id"""

NEAREST_VECTORS = """
    WITH usable AS (
        SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
        WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
          AND len(list_filter(embedding, lambda x: x != 0)) > 0),
    scored AS (
        SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector) AS score
        FROM usable q JOIN usable c ON len(q.vector) = len(c.vector) AND q.vec_id != c.vec_id
        WHERE q.vec_id % 20 = 0)
    SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
    FROM scored QUALIFY rank <= 20"""
