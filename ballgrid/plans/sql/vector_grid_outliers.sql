WITH dv AS (
  SELECT DISTINCT vec_id, set_id, coords FROM vectors
), checked AS (
  SELECT d.*, CASE
    WHEN d.coords IS NULL THEN 'null'
    WHEN s.dim IS NULL THEN 'unknown_set'
    WHEN len(d.coords) <> s.dim THEN 'wrong_length'
    WHEN list_bool_or(list_transform(d.coords, lambda v: v IS NULL)) THEN 'null_element'
    WHEN NOT list_bool_and(list_transform(d.coords, lambda v: isfinite(v))) THEN 'non_finite'
  END AS reason, s.radius_d AS d, s.max_ball_m AS m, s.list_k AS k
  FROM dv d LEFT JOIN point_sets s USING (set_id)
), p AS (
  SELECT * FROM checked WHERE reason IS NULL
), balls AS (
  SELECT a.set_id, a.vec_id, any_value(a.m) AS m, any_value(a.k) AS k, count(*) AS ball_count
  FROM p a JOIN p b ON a.set_id = b.set_id AND sqrt(list_reduce(list_transform(range(1, len(a.coords) + 1), lambda i: (a.coords[i] - b.coords[i]) * (a.coords[i] - b.coords[i])), lambda acc, e: acc + e)) <= a.d
  GROUP BY a.set_id, a.vec_id
), vx AS (
  SELECT set_id, d, m, coords[1] AS x, coords[2] AS y FROM p
), gp AS (
  SELECT set_id, m, CAST(floor(x / (d / (2 * sqrt(2.0)))) AS BIGINT) AS cell_i, CAST(floor(y / (d / (2 * sqrt(2.0)))) AS BIGINT) AS cell_j FROM vx 
), gc AS (
  SELECT set_id, m, cell_i, cell_j, count(*) AS size FROM gp GROUP BY ALL
), gb AS (
  SELECT c.*, sum(CASE WHEN abs(o.cell_i - c.cell_i) <= 1 AND abs(o.cell_j - c.cell_j) <= 1 THEN o.size ELSE 0 END) AS n3, sum(o.size) AS n7
  FROM gc c JOIN gc o ON o.set_id = c.set_id
   AND o.cell_i BETWEEN c.cell_i - 3 AND c.cell_i + 3 AND o.cell_j BETWEEN c.cell_j - 3 AND c.cell_j + 3
  GROUP BY ALL
), ga AS (
  SELECT set_id,
    CAST(coalesce(sum(CASE WHEN n3 <= m AND n7 <= m THEN size END), 0) AS BIGINT) AS sure_outliers,
    CAST(coalesce(sum(CASE WHEN n3 <= m AND n7 > m THEN size END), 0) AS BIGINT) AS uncertain_points
  FROM gb GROUP BY set_id
)
SELECT set_id, sure_outliers, uncertain_points FROM ga
