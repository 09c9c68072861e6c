SELECT table_name, id, rule FROM (
  SELECT 'point_sets' AS table_name, set_id AS id, unnest([
    CASE WHEN NOT coalesce(radius_d > 0 AND isfinite(radius_d), false) THEN 'd_positive' END,
    CASE WHEN NOT coalesce(max_ball_m >= 1, false) THEN 'm_positive' END,
    CASE WHEN NOT coalesce(list_k >= 1, false) THEN 'k_positive' END,
    CASE WHEN NOT coalesce(centers_k >= 1, false) THEN 'centers_positive' END,
    CASE WHEN NOT coalesce(groups_l >= 1, false) THEN 'groups_positive' END,
    CASE WHEN NOT coalesce(dim >= 2 AND (stored_as <> 'points' OR dim = 2), false) THEN 'dim_valid' END
  ]) AS rule FROM point_sets
  UNION ALL
  SELECT 'feeds', feed_id, unnest([
    CASE WHEN NOT coalesce(phi > 0 AND phi <= 1, false) THEN 'phi_range' END,
    CASE WHEN NOT coalesce(epsilon > 0 AND epsilon < phi, false) THEN 'epsilon_range' END,
    CASE WHEN NOT coalesce(delta > 0 AND delta < 1, false) THEN 'delta_range' END
  ]) FROM feeds
) WHERE rule IS NOT NULL
