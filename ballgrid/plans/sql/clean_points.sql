SELECT DISTINCT point_id, set_id, x, y FROM points
WHERE x IS NOT NULL AND y IS NOT NULL AND isfinite(x) AND isfinite(y)
