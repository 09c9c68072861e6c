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
), runs AS (
  SELECT CAST(range AS INTEGER) AS run FROM range(1, 21)
), res AS (
  SELECT feed_id, run, slot, arg_max(item, t) AS item FROM (
    SELECT f.feed_id, run, f.t, f.item, CASE WHEN f.t <= c.m THEN f.t - 1 ELSE floor(CAST(CAST(('0x' || substr(md5(CAST(run AS VARCHAR) || ':slot:' || CAST(f.t AS VARCHAR)), 1, 13)) AS BIGINT) AS DOUBLE) / CAST(4503599627370496 AS DOUBLE) * c.m) END AS slot
    FROM first f JOIN c USING (feed_id) CROSS JOIN runs
    WHERE f.t <= c.m OR CAST(CAST(('0x' || substr(md5(CAST(run AS VARCHAR) || ':accept:' || CAST(f.t AS VARCHAR)), 1, 13)) AS BIGINT) AS DOUBLE) / CAST(4503599627370496 AS DOUBLE) <= CAST(c.m AS DOUBLE) / CAST(f.t AS DOUBLE)
  ) GROUP BY feed_id, run, slot
), adm AS (
  SELECT f.feed_id, run, f.item, min(f.t) AS first_t FROM first f JOIN c USING (feed_id) CROSS JOIN runs
  WHERE CAST(CAST(('0x' || substr(md5(CAST(run AS VARCHAR) || ':sticky:' || CAST(f.t AS VARCHAR)), 1, 13)) AS BIGINT) AS DOUBLE) / CAST(4503599627370496 AS DOUBLE) <= c.r / c.n GROUP BY f.feed_id, run, f.item
), sticky AS (
  SELECT f.feed_id, run, f.item, count(*) AS est_freq FROM first f JOIN adm a USING (feed_id, item)
  WHERE f.t >= a.first_t GROUP BY f.feed_id, run, f.item
), exact AS (
  SELECT feed_id, item FROM counts JOIN c USING (feed_id) WHERE freq >= c.phi * c.n
), reported AS (
  SELECT DISTINCT feed_id, 'reservoir' AS method, run, item FROM res
  UNION ALL
  SELECT feed_id, 'sticky', run, item FROM sticky JOIN c USING (feed_id) WHERE est_freq >= (c.phi - c.epsilon) * c.n
), hits AS (
  SELECT r.feed_id, method, run, count(*) AS num_reported, count(e.item) AS num_true
  FROM reported r LEFT JOIN exact e ON e.feed_id = r.feed_id AND e.item = r.item GROUP BY ALL
)
SELECT c.feed_id, method, run,
  CAST(CASE WHEN method = 'reservoir' THEN c.m ELSE (SELECT count(*) FROM sticky s WHERE s.feed_id = c.feed_id AND s.run = runs.run) END AS BIGINT) AS structure_size,
  coalesce(num_reported, 0) AS num_reported, coalesce(num_true, 0) AS num_true,
  (SELECT count(*) FROM exact e WHERE e.feed_id = c.feed_id) - coalesce(num_true, 0) AS num_missed
FROM c CROSS JOIN (VALUES ('reservoir'), ('sticky')) methods(method) CROSS JOIN runs
LEFT JOIN hits USING (feed_id, method, run)
