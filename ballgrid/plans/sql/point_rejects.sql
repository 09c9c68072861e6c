SELECT point_id, set_id,
  CASE WHEN x IS NULL OR y IS NULL THEN 'null' ELSE 'non_finite' END AS reason
FROM (SELECT DISTINCT point_id, set_id, x, y FROM points)
WHERE x IS NULL OR y IS NULL OR NOT isfinite(x) OR NOT isfinite(y)
