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
)
SELECT vec_id, set_id, coords FROM p
