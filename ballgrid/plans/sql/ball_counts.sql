WITH clean AS (
  SELECT DISTINCT point_id, set_id, x, y FROM points
  WHERE x IS NOT NULL AND y IS NOT NULL AND isfinite(x) AND isfinite(y)
), p AS (
  SELECT c.*, s.radius_d AS d, s.max_ball_m AS m, s.list_k AS k,
         s.radius_d / (2 * sqrt(2.0)) AS side
  FROM clean c JOIN point_sets s USING (set_id)
), balls AS (
  SELECT a.set_id, a.point_id, count(*) AS ball_count
  FROM p a JOIN p b ON a.set_id = b.set_id
   AND sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) <= a.d
  GROUP BY a.set_id, a.point_id
)
SELECT set_id, point_id, ball_count FROM balls
