WITH RECURSIVE p AS (
  SELECT 0 AS set_id, event_id AS point_id, CAST(user_id AS DOUBLE) AS x, CAST(value AS DOUBLE) AS y,
    50 AS k, event_id % 4 AS g, 10 AS m
  FROM events WHERE user_id IS NOT NULL AND value IS NOT NULL AND isfinite(CAST(value AS DOUBLE))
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
), near AS (
  SELECT p.set_id, p.point_id,
    list_min(list_transform(range(1, len(f.ids) + 1), lambda i: sqrt((p.x - f.xs[i]) * (p.x - f.xs[i]) + (p.y - f.ys[i]) * (p.y - f.ys[i])))) AS dist,
    len(f.ids) AS num_centers
  FROM p JOIN fin f USING (set_id)
), rad AS (
  SELECT set_id, max(dist) AS radius FROM near GROUP BY set_id
), rp AS (
  SELECT p.set_id, p.x, p.y, p.m, r.radius, r.radius / (2 * sqrt(2.0)) AS side FROM p JOIN rad r USING (set_id)
), gc AS (
  SELECT set_id, m, CAST(floor(x / side) AS BIGINT) AS cell_i, CAST(floor(y / side) AS BIGINT) AS cell_j, count(*) AS size
  FROM rp WHERE radius > 0 GROUP BY ALL
), gb AS (
  SELECT c.*, sum(CASE WHEN abs(o.cell_i - c.cell_i) <= 1 AND abs(o.cell_j - c.cell_j) <= 1 THEN o.size ELSE 0 END) AS n3, sum(o.size) AS n7
  FROM gc c JOIN gc o ON o.set_id = c.set_id
   AND o.cell_i BETWEEN c.cell_i - 3 AND c.cell_i + 3 AND o.cell_j BETWEEN c.cell_j - 3 AND c.cell_j + 3
  GROUP BY ALL
), zero AS (
  SELECT set_id, m, count(*) AS size FROM rp WHERE radius = 0 GROUP BY set_id, m, x, y
), totals AS (
  SELECT set_id, sum(CASE WHEN n3 <= m AND n7 <= m THEN size ELSE 0 END) AS sure, sum(CASE WHEN n3 <= m AND n7 > m THEN size ELSE 0 END) AS unc FROM gb GROUP BY set_id
  UNION ALL
  SELECT set_id, sum(CASE WHEN size <= m THEN size ELSE 0 END), 0 FROM zero GROUP BY set_id
)
SELECT r.radius, CAST(t.sure AS BIGINT) AS sure_outliers, CAST(t.unc AS BIGINT) AS uncertain_points
FROM rad r JOIN totals t USING (set_id)
