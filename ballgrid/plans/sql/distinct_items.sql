WITH occ AS (
  SELECT feed_id, pos, min(item) AS item, min(received_at) AS received_at FROM item_stream
  WHERE feed_id IN (SELECT feed_id FROM feeds) GROUP BY feed_id, pos
), len AS (
  SELECT feed_id, count(*) AS occurrences, CAST(greatest(floor(CAST(0.8 AS DOUBLE) * count(*)), 1) AS BIGINT) AS n
  FROM occ GROUP BY feed_id
), first AS (
  SELECT feed_id, pos, t, item FROM (
    SELECT o.*, row_number() OVER (PARTITION BY o.feed_id ORDER BY o.pos) AS t FROM occ o
  ) JOIN len USING (feed_id) WHERE t <= n
), c AS (
  SELECT f.feed_id, f.phi, f.epsilon, f.draw_salt, l.n,
    CAST(ceil(CAST(1 AS DOUBLE) / f.phi) AS BIGINT) AS m,
    ln(CAST(1 AS DOUBLE) / (f.delta * f.phi)) / f.epsilon AS r
  FROM feeds f JOIN len l USING (feed_id)
), counts AS (
  SELECT feed_id, item, count(*) AS freq FROM first GROUP BY feed_id, item
)
SELECT l.feed_id, l.n, count(*) AS occurrences, count(DISTINCT f.item) AS distinct_items
FROM len l JOIN first f USING (feed_id) GROUP BY l.feed_id, l.n
