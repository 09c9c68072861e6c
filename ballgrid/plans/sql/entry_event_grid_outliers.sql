WITH ev AS (
  SELECT event_id AS id, CAST(user_id AS DOUBLE) AS x, CAST(value AS DOUBLE) AS y, 5.005 AS d, 10 AS m
  FROM events WHERE user_id IS NOT NULL AND value IS NOT NULL AND isfinite(CAST(value AS DOUBLE))
), ep AS (SELECT row_number() OVER () AS rid, * FROM ev), g0 AS (SELECT 0 AS k0, * FROM ep), gp AS (
  SELECT k0, m, CAST(floor(x / (d / (2 * sqrt(2.0)))) AS BIGINT) AS cell_i, CAST(floor(y / (d / (2 * sqrt(2.0)))) AS BIGINT) AS cell_j FROM g0 
), gc AS (
  SELECT k0, m, cell_i, cell_j, count(*) AS size FROM gp GROUP BY ALL
), gb AS (
  SELECT c.*, sum(CASE WHEN abs(o.cell_i - c.cell_i) <= 1 AND abs(o.cell_j - c.cell_j) <= 1 THEN o.size ELSE 0 END) AS n3, sum(o.size) AS n7
  FROM gc c JOIN gc o ON o.k0 = c.k0
   AND o.cell_i BETWEEN c.cell_i - 3 AND c.cell_i + 3 AND o.cell_j BETWEEN c.cell_j - 3 AND c.cell_j + 3
  GROUP BY ALL
), ga AS (
  SELECT k0,
    CAST(coalesce(sum(CASE WHEN n3 <= m AND n7 <= m THEN size END), 0) AS BIGINT) AS sure_outliers,
    CAST(coalesce(sum(CASE WHEN n3 <= m AND n7 > m THEN size END), 0) AS BIGINT) AS uncertain_points
  FROM gb GROUP BY k0
)
SELECT sure_outliers, uncertain_points FROM ga
