WITH e AS (
  SELECT vec_id AS id, list_transform(embedding, lambda v: CAST(v AS DOUBLE)) AS coords FROM embeddings
), p AS (
  SELECT * FROM e WHERE coords IS NOT NULL AND len(coords) = 64
    AND list_bool_and(list_transform(coords, lambda v: v IS NOT NULL AND isfinite(v)))
)
SELECT a.id, count(*) AS ball_count FROM p a JOIN p b ON sqrt(list_reduce(list_transform(range(1, len(a.coords) + 1), lambda i: (a.coords[i] - b.coords[i]) * (a.coords[i] - b.coords[i])), lambda acc, e: acc + e)) <= 1.2
GROUP BY a.id HAVING count(*) <= 3
