"""DuckDB SQL for the vector jobs with deterministic results."""

NEAREST_VECTORS = """
WITH usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_cosine_similarity(q.v, c.v) AS similarity
    FROM (FROM usable ORDER BY vec_id LIMIT 1) q JOIN usable c ON len(c.v) = len(q.v) AND c.vec_id <> q.vec_id)
SELECT *, row_number() OVER (ORDER BY round(similarity, 9) DESC, vec_id)::INT AS rank FROM scored QUALIFY rank <= 25"""
