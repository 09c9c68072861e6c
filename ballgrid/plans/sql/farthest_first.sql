WITH RECURSIVE clean AS (
  SELECT DISTINCT point_id, set_id, x, y FROM points
  WHERE x IS NOT NULL AND y IS NOT NULL AND isfinite(x) AND isfinite(y)
), p AS (
  SELECT c.*, s.centers_k AS k FROM clean c JOIN point_sets s USING (set_id)
), t(set_id, k, ids, xs, ys, ds) AS (
  SELECT set_id, any_value(k), [min(point_id)], [arg_min(x, point_id)], [arg_min(y, point_id)], [CAST(NULL AS DOUBLE)]
  FROM p GROUP BY set_id
  UNION ALL
  SELECT t.set_id, t.k, list_append(t.ids, n.point_id), list_append(t.xs, n.x), list_append(t.ys, n.y), list_append(t.ds, n.md)
  FROM t, LATERAL (
    SELECT q.point_id, q.x, q.y,
      list_min(list_transform(range(1, len(t.ids) + 1), lambda i: sqrt((q.x - t.xs[i]) * (q.x - t.xs[i]) + (q.y - t.ys[i]) * (q.y - t.ys[i])))) AS md
    FROM p q WHERE q.set_id = t.set_id
    ORDER BY md DESC, q.point_id LIMIT 1
  ) n
  WHERE len(t.ids) < t.k AND n.md > 0
), last AS (
  SELECT * FROM t QUALIFY row_number() OVER (PARTITION BY set_id ORDER BY len(ids) DESC) = 1
)
SELECT set_id, CAST(r AS INTEGER) AS rank, ids[r] AS point_id, xs[r] AS x, ys[r] AS y, ds[r] AS dist
FROM last, range(1, len(ids) + 1) AS g(r)
