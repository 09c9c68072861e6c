WITH RECURSIVE clean AS (
  SELECT DISTINCT point_id, set_id, x, y FROM points
  WHERE x IS NOT NULL AND y IS NOT NULL AND isfinite(x) AND isfinite(y)
), p AS (
  SELECT c.*, s.centers_k AS k, c.point_id % s.groups_l AS g, s.max_ball_m AS m, r.run, md5(r.run || ':' || c.point_id) AS draw
  FROM clean c JOIN point_sets s USING (set_id), range(1, 11) AS r(run)
), t(set_id, run, g, k, ids, xs, ys, ds) AS (
  SELECT set_id, run, g, any_value(k), [arg_min(point_id, draw)], [arg_min(x, draw)], [arg_min(y, draw)], [CAST(NULL AS DOUBLE)]
  FROM p GROUP BY set_id, run, g
  UNION ALL
  SELECT t.set_id, t.run, t.g, t.k, list_append(t.ids, n.point_id), list_append(t.xs, n.x), list_append(t.ys, n.y), list_append(t.ds, n.md)
  FROM t, LATERAL (
    SELECT q.point_id, q.x, q.y,
      list_min(list_transform(range(1, len(t.ids) + 1), lambda i: sqrt((q.x - t.xs[i]) * (q.x - t.xs[i]) + (q.y - t.ys[i]) * (q.y - t.ys[i])))) AS md
    FROM p q WHERE q.set_id = t.set_id AND q.run = t.run AND q.g = t.g
    ORDER BY md DESC, q.point_id LIMIT 1
  ) n
  WHERE len(t.ids) < t.k AND n.md > 0
), last AS (
  SELECT * FROM t QUALIFY row_number() OVER (PARTITION BY set_id, run, g ORDER BY len(ids) DESC) = 1
), cs AS (
  SELECT DISTINCT set_id, run, md5(run || ':' || ids[r]) AS draw, ids[r] AS point_id, xs[r] AS x, ys[r] AS y, k FROM last, range(1, len(ids) + 1) AS gr(r)
), t2(set_id, run, k, ids, xs, ys) AS (
  SELECT set_id, run, any_value(k), [arg_min(point_id, draw)], [arg_min(x, draw)], [arg_min(y, draw)] FROM cs GROUP BY set_id, run
  UNION ALL
  SELECT t2.set_id, t2.run, t2.k, list_append(t2.ids, n.point_id), list_append(t2.xs, n.x), list_append(t2.ys, n.y)
  FROM t2, LATERAL (
    SELECT q.point_id, q.x, q.y,
      list_min(list_transform(range(1, len(t2.ids) + 1), lambda i: sqrt((q.x - t2.xs[i]) * (q.x - t2.xs[i]) + (q.y - t2.ys[i]) * (q.y - t2.ys[i])))) AS md
    FROM cs q WHERE q.set_id = t2.set_id AND q.run = t2.run
    ORDER BY md DESC, q.point_id LIMIT 1
  ) n
  WHERE len(t2.ids) < t2.k AND n.md > 0
), fin AS (
  SELECT * FROM t2 QUALIFY row_number() OVER (PARTITION BY set_id, run ORDER BY len(ids) DESC) = 1
), near AS (
  SELECT p.set_id, p.run, p.point_id,
    list_min(list_transform(range(1, len(f.ids) + 1), lambda i: sqrt((p.x - f.xs[i]) * (p.x - f.xs[i]) + (p.y - f.ys[i]) * (p.y - f.ys[i])))) AS dist,
    len(f.ids) AS num_centers
  FROM p JOIN fin f USING (set_id, run)
), rad AS (
  SELECT set_id, run, any_value(num_centers) AS num_centers, max(dist) AS radius FROM near GROUP BY set_id, run
), rp AS (
  SELECT p.set_id, p.run, p.x, p.y, p.m, r.radius, r.radius / (2 * sqrt(2.0)) AS side FROM p JOIN rad r USING (set_id, run)
), gc AS (
  SELECT set_id, run, m, CAST(floor(x / side) AS BIGINT) AS cell_i, CAST(floor(y / side) AS BIGINT) AS cell_j, count(*) AS size
  FROM rp WHERE radius > 0 GROUP BY ALL
), gb AS (
  SELECT c.*, sum(CASE WHEN abs(o.cell_i - c.cell_i) <= 1 AND abs(o.cell_j - c.cell_j) <= 1 THEN o.size ELSE 0 END) AS n3, sum(o.size) AS n7
  FROM gc c JOIN gc o ON o.set_id = c.set_id AND o.run = c.run
   AND o.cell_i BETWEEN c.cell_i - 3 AND c.cell_i + 3 AND o.cell_j BETWEEN c.cell_j - 3 AND c.cell_j + 3
  GROUP BY ALL
), zero AS (
  SELECT set_id, run, m, count(*) AS size FROM rp WHERE radius = 0 GROUP BY set_id, run, m, x, y
), totals AS (
  SELECT set_id, run, sum(CASE WHEN n3 <= m AND n7 <= m THEN size ELSE 0 END) AS sure, sum(CASE WHEN n3 <= m AND n7 > m THEN size ELSE 0 END) AS unc FROM gb GROUP BY set_id, run
  UNION ALL
  SELECT set_id, run, sum(CASE WHEN size <= m THEN size ELSE 0 END), 0 FROM zero GROUP BY set_id, run
)
SELECT set_id, CAST(run AS INTEGER) AS run, CAST(num_centers AS BIGINT) AS num_centers, radius,
  CAST(sure AS BIGINT) AS sure_outliers, CAST(unc AS BIGINT) AS uncertain_points
FROM rad JOIN totals USING (set_id, run)
