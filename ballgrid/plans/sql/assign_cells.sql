WITH clean AS (
  SELECT DISTINCT point_id, set_id, x, y FROM points
  WHERE x IS NOT NULL AND y IS NOT NULL AND isfinite(x) AND isfinite(y)
), p AS (
  SELECT c.*, s.radius_d AS d, s.max_ball_m AS m, s.list_k AS k,
         s.radius_d / (2 * sqrt(2.0)) AS side
  FROM clean c JOIN point_sets s USING (set_id)
)
SELECT set_id, point_id, CAST(floor(x / side) AS BIGINT) AS cell_i, CAST(floor(y / side) AS BIGINT) AS cell_j FROM p
