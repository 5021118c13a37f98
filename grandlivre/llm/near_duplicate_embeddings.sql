WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS (
    SELECT a.vec_id, b.vec_id AS other_id
    FROM usable a JOIN usable b ON a.vec_id <> b.vec_id
    WHERE CASE WHEN len(a.vector) = len(b.vector)
        THEN list_cosine_similarity(a.vector, b.vector) >= 0.95 END
), reach AS (
    SELECT vec_id, vec_id AS reached FROM embeddings
    UNION
    SELECT reach.vec_id, links.other_id FROM reach JOIN links ON links.vec_id = reach.reached
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reach.vec_id) AS n_links,
    min(reached) AS component_id, vec_id = min(reached) AS kept
FROM reach
GROUP BY vec_id
