WITH ev AS (
  SELECT event_id AS id, CAST(user_id AS DOUBLE) AS x, CAST(value AS DOUBLE) AS y, 5.005 AS d, 10 AS m
  FROM events WHERE user_id IS NOT NULL AND value IS NOT NULL AND isfinite(CAST(value AS DOUBLE))
), ep AS (SELECT row_number() OVER () AS rid, * FROM ev)
SELECT a.id, count(*) AS ball_count FROM ep a JOIN ep b
  ON b.x BETWEEN a.x - a.d AND a.x + a.d AND sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) <= a.d
GROUP BY a.rid, a.id HAVING count(*) <= 10
