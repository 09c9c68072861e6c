WITH RECURSIVE dv AS (
  SELECT DISTINCT vec_id, set_id, coords FROM vectors
), clean AS (
  SELECT d.vec_id AS point_id, d.set_id, d.coords FROM dv d JOIN point_sets s USING (set_id)
  WHERE d.coords IS NOT NULL AND len(d.coords) = s.dim
    AND list_bool_and(list_transform(d.coords, lambda v: v IS NOT NULL AND isfinite(v)))
), p AS (
  SELECT c.*, s.centers_k AS k, c.point_id % s.groups_l AS g FROM clean c JOIN point_sets s USING (set_id)
), t(set_id, g, k, ids, cs) AS (
  SELECT set_id, g, any_value(k), [min(point_id)], [arg_min(coords, point_id)]
  FROM p GROUP BY set_id, g
  UNION ALL
  SELECT t.set_id, t.g, t.k, list_append(t.ids, n.point_id), list_append(t.cs, n.coords)
  FROM t, LATERAL (
    SELECT q.point_id, q.coords,
      list_min(list_transform(range(1, len(t.ids) + 1), lambda i: sqrt(list_reduce(list_transform(range(1, len(q.coords) + 1), lambda j: (q.coords[j] - t.cs[i][j]) * (q.coords[j] - t.cs[i][j])), lambda acc, e: acc + e)))) AS md
    FROM p q WHERE q.set_id = t.set_id AND q.g = t.g
    ORDER BY md DESC, q.point_id LIMIT 1
  ) n
  WHERE len(t.ids) < t.k AND n.md > 0
), last AS (
  SELECT * FROM t QUALIFY row_number() OVER (PARTITION BY set_id, g ORDER BY len(ids) DESC) = 1
), cs AS (
  SELECT DISTINCT set_id, ids[r] AS point_id, cs[r] AS coords, k FROM last, range(1, len(ids) + 1) AS gr(r)
), t2(set_id, k, ids, cs) AS (
  SELECT set_id, any_value(k), [min(point_id)], [arg_min(coords, point_id)] FROM cs GROUP BY set_id
  UNION ALL
  SELECT t2.set_id, t2.k, list_append(t2.ids, n.point_id), list_append(t2.cs, n.coords)
  FROM t2, LATERAL (
    SELECT q.point_id, q.coords,
      list_min(list_transform(range(1, len(t2.ids) + 1), lambda i: sqrt(list_reduce(list_transform(range(1, len(q.coords) + 1), lambda j: (q.coords[j] - t2.cs[i][j]) * (q.coords[j] - t2.cs[i][j])), lambda acc, e: acc + e)))) AS md
    FROM cs q WHERE q.set_id = t2.set_id
    ORDER BY md DESC, q.point_id LIMIT 1
  ) n
  WHERE len(t2.ids) < t2.k AND n.md > 0
), fin AS (
  SELECT * FROM t2 QUALIFY row_number() OVER (PARTITION BY set_id ORDER BY len(ids) DESC) = 1
), near AS (
  SELECT p.set_id, p.point_id,
    list_min(list_transform(range(1, len(f.ids) + 1), lambda i: sqrt(list_reduce(list_transform(range(1, len(p.coords) + 1), lambda j: (p.coords[j] - f.cs[i][j]) * (p.coords[j] - f.cs[i][j])), lambda acc, e: acc + e)))) AS dist,
    len(f.ids) AS num_centers
  FROM p JOIN fin f USING (set_id)
)
SELECT set_id, CAST(any_value(num_centers) AS BIGINT) AS num_centers, max(dist) AS radius FROM near GROUP BY set_id
