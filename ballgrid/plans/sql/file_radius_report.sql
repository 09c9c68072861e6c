WITH RECURSIVE dl AS (
  SELECT DISTINCT line_id, set_id, file_name, load_id, loaded_at, line_no, line FROM point_lines
), loads AS (
  SELECT load_id, any_value(file_name) AS file_name, any_value(set_id) AS set_id, max(loaded_at) AS loaded_at
  FROM dl GROUP BY load_id
), cur AS (
  SELECT file_name, first(load_id ORDER BY loaded_at DESC, load_id DESC) AS current_load FROM loads GROUP BY file_name
), parsed AS (
  SELECT d.*, s.dim, regexp_replace(d.line, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS txt
  FROM dl d LEFT JOIN point_sets s USING (set_id)
), fields AS (
  SELECT *, list_transform(string_split(txt, ','), lambda f: regexp_replace(f, '^[ \t]+|[ \t]+$', '', 'g')) AS fs
  FROM parsed
), vals AS (
  SELECT *, list_transform(fs, lambda f: TRY_CAST(f AS DOUBLE)) AS vs FROM fields
), checked AS (
  SELECT *, CASE
    WHEN dim IS NULL THEN 'unknown_set'
    WHEN txt = '' THEN 'blank'
    WHEN len(fs) <> dim THEN 'field_count'
    WHEN NOT list_bool_and(list_transform(fs, lambda f: regexp_matches(f, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'))) THEN 'not_a_number'
    WHEN NOT list_bool_and(list_transform(vs, lambda v: coalesce(isfinite(v), false))) THEN 'non_finite'
  END AS reason FROM vals
), current AS (
  SELECT c.* FROM checked c JOIN cur ON cur.current_load = c.load_id
), ingest AS (
  SELECT line_id, set_id, file_name, line_no, vs AS coords, vs[1] AS x, vs[2] AS y FROM current WHERE reason IS NULL
), p AS (
  SELECT i.line_id AS point_id, i.file_name AS set_id, i.set_id AS sid, i.coords, i.x, i.y,
    s.centers_k AS k, i.line_id % s.groups_l AS g, s.max_ball_m AS m
  FROM ingest i JOIN point_sets s USING (set_id)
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
SELECT r.set_id AS file_name, (SELECT any_value(sid) FROM p WHERE p.set_id = r.set_id) AS set_id,
  (SELECT count(*) FROM p WHERE p.set_id = r.set_id) AS num_points, r.radius,
  CAST(t.sure AS BIGINT) AS sure_outliers, CAST(t.unc AS BIGINT) AS uncertain_points
FROM rad r JOIN totals t USING (set_id)
