WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding]) AND list_bool_or([x <> 0 FOR x IN embedding])
), links AS (
    SELECT a.vec_id, b.vec_id AS other_id FROM usable a JOIN usable b USING (label)
    WHERE a.vec_id <> b.vec_id
      AND CASE WHEN len(a.vector) = len(b.vector) THEN list_cosine_similarity(a.vector, b.vector) >= 0.93 END
), reachable AS (
    SELECT vec_id, vec_id AS other_id FROM embeddings
    UNION
    SELECT reachable.vec_id, links.other_id FROM reachable JOIN links ON links.vec_id = reachable.other_id
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reachable.vec_id) AS n_links,
       min(other_id) AS component_id, vec_id = min(other_id) AS kept
FROM reachable GROUP BY vec_id
