WITH clean AS (
  SELECT DISTINCT point_id, set_id, x, y FROM points
  WHERE x IS NOT NULL AND y IS NOT NULL AND isfinite(x) AND isfinite(y)
), p AS (
  SELECT c.*, s.radius_d AS d, s.max_ball_m AS m, s.list_k AS k,
         s.radius_d / (2 * sqrt(2.0)) AS side
  FROM clean c JOIN point_sets s USING (set_id)
), cells AS (
  SELECT set_id, point_id, m, k, CAST(floor(x / side) AS BIGINT) AS cell_i, CAST(floor(y / side) AS BIGINT) AS cell_j FROM p
), counts AS (
  SELECT set_id, m, k, cell_i, cell_j, count(*) AS size FROM cells GROUP BY ALL
), blocks AS (
  SELECT c.set_id, c.m, c.cell_i, c.cell_j, c.size,
    CAST(sum(CASE WHEN abs(o.cell_i - c.cell_i) <= 1 AND abs(o.cell_j - c.cell_j) <= 1 THEN o.size ELSE 0 END) AS BIGINT) AS n3,
    CAST(sum(o.size) AS BIGINT) AS n7
  FROM counts c JOIN counts o ON o.set_id = c.set_id
   AND o.cell_i BETWEEN c.cell_i - 3 AND c.cell_i + 3 AND o.cell_j BETWEEN c.cell_j - 3 AND c.cell_j + 3
  GROUP BY c.set_id, c.m, c.cell_i, c.cell_j, c.size
), classified AS (
  SELECT *, CASE WHEN n3 > m THEN 'inlier' WHEN n7 <= m THEN 'sure' ELSE 'uncertain' END AS status FROM blocks
), approx AS (
  SELECT set_id,
    CAST(coalesce(sum(CASE WHEN status = 'sure' THEN size END), 0) AS BIGINT) AS sure_outliers,
    CAST(coalesce(sum(CASE WHEN status = 'uncertain' THEN size END), 0) AS BIGINT) AS uncertain_points
  FROM classified GROUP BY set_id
)
SELECT set_id, sure_outliers, uncertain_points FROM approx
