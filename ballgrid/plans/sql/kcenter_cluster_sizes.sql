WITH RECURSIVE clean AS (
  SELECT DISTINCT point_id, set_id, x, y FROM points
  WHERE x IS NOT NULL AND y IS NOT NULL AND isfinite(x) AND isfinite(y)
), p AS (
  SELECT c.*, s.centers_k AS k, c.point_id % s.groups_l AS g FROM clean c JOIN point_sets s USING (set_id)
), t(set_id, g, k, ids, xs, ys, ds) AS (
  SELECT set_id, g, any_value(k), [min(point_id)], [arg_min(x, point_id)], [arg_min(y, point_id)], [CAST(NULL AS DOUBLE)]
  FROM p GROUP BY set_id, g
  UNION ALL
  SELECT t.set_id, t.g, t.k, list_append(t.ids, n.point_id), list_append(t.xs, n.x), list_append(t.ys, n.y), list_append(t.ds, n.md)
  FROM t, LATERAL (
    SELECT q.point_id, q.x, q.y,
      list_min(list_transform(range(1, len(t.ids) + 1), lambda i: sqrt((q.x - t.xs[i]) * (q.x - t.xs[i]) + (q.y - t.ys[i]) * (q.y - t.ys[i])))) AS md
    FROM p q WHERE q.set_id = t.set_id AND q.g = t.g
    ORDER BY md DESC, q.point_id LIMIT 1
  ) n
  WHERE len(t.ids) < t.k AND n.md > 0
), last AS (
  SELECT * FROM t QUALIFY row_number() OVER (PARTITION BY set_id, g ORDER BY len(ids) DESC) = 1
), cs AS (
  SELECT DISTINCT set_id, ids[r] AS point_id, xs[r] AS x, ys[r] AS y, k FROM last, range(1, len(ids) + 1) AS gr(r)
), t2(set_id, k, ids, xs, ys) AS (
  SELECT set_id, any_value(k), [min(point_id)], [arg_min(x, point_id)], [arg_min(y, point_id)] FROM cs GROUP BY set_id
  UNION ALL
  SELECT t2.set_id, t2.k, list_append(t2.ids, n.point_id), list_append(t2.xs, n.x), list_append(t2.ys, n.y)
  FROM t2, LATERAL (
    SELECT q.point_id, q.x, q.y,
      list_min(list_transform(range(1, len(t2.ids) + 1), lambda i: sqrt((q.x - t2.xs[i]) * (q.x - t2.xs[i]) + (q.y - t2.ys[i]) * (q.y - t2.ys[i])))) AS md
    FROM cs q WHERE q.set_id = t2.set_id
    ORDER BY md DESC, q.point_id LIMIT 1
  ) n
  WHERE len(t2.ids) < t2.k AND n.md > 0
), fin AS (
  SELECT * FROM t2 QUALIFY row_number() OVER (PARTITION BY set_id ORDER BY len(ids) DESC) = 1
), dl AS (
  SELECT p.set_id, p.point_id,
    list_transform(range(1, len(f.ids) + 1), lambda i: sqrt((p.x - f.xs[i]) * (p.x - f.xs[i]) + (p.y - f.ys[i]) * (p.y - f.ys[i]))) AS ds,
    f.ids AS cids
  FROM p JOIN fin f USING (set_id)
), near AS (
  SELECT set_id, point_id, CAST(list_position(ds, list_min(ds)) AS INTEGER) AS center_rank, list_min(ds) AS dist, cids FROM dl
)
SELECT set_id, center_rank, any_value(cids[center_rank]) AS point_id, count(*) AS num_points, max(dist) AS max_dist FROM near GROUP BY set_id, center_rank
