WITH occ AS (
  SELECT 0 AS feed_id, event_id + 1 AS pos, min(CAST(CAST(floor(value / 10) AS BIGINT) AS VARCHAR)) AS item
  FROM events WHERE value IS NOT NULL GROUP BY event_id
), len AS (
  SELECT 0 AS feed_id, CAST(greatest(floor(CAST(0.8 AS DOUBLE) * count(*)), 1) AS BIGINT) AS n FROM events
), first AS (
  SELECT o.feed_id, o.pos, o.pos AS t, o.item FROM occ o JOIN len USING (feed_id) WHERE o.pos <= len.n
), c AS (
  SELECT 0 AS feed_id, CAST(0.07 AS DOUBLE) AS phi, CAST(0.02 AS DOUBLE) AS epsilon, 42 AS draw_salt, l.n,
    CAST(ceil(CAST(1 AS DOUBLE) / CAST(0.07 AS DOUBLE)) AS BIGINT) AS m,
    ln(CAST(1 AS DOUBLE) / (CAST(0.1 AS DOUBLE) * CAST(0.07 AS DOUBLE))) / CAST(0.02 AS DOUBLE) AS r
  FROM len l
), counts AS (
  SELECT feed_id, item, count(*) AS freq FROM first GROUP BY feed_id, item
), res AS (
  SELECT feed_id, CAST(slot AS INTEGER) AS slot, arg_max(pos, t) AS pos, max(t) AS t, arg_max(item, t) AS item FROM (
    SELECT f.feed_id, f.pos, f.t, f.item,
      CASE WHEN f.t <= c.m THEN f.t - 1 ELSE floor(CAST(CAST(('0x' || substr(md5(CAST(c.draw_salt AS VARCHAR) || ':slot:' || CAST(f.t AS VARCHAR)), 1, 13)) AS BIGINT) AS DOUBLE) / CAST(4503599627370496 AS DOUBLE) * c.m) END AS slot
    FROM first f JOIN c USING (feed_id)
    WHERE f.t <= c.m OR CAST(CAST(('0x' || substr(md5(CAST(c.draw_salt AS VARCHAR) || ':accept:' || CAST(f.t AS VARCHAR)), 1, 13)) AS BIGINT) AS DOUBLE) / CAST(4503599627370496 AS DOUBLE) <= CAST(c.m AS DOUBLE) / CAST(f.t AS DOUBLE)
  ) GROUP BY feed_id, slot
), adm AS (
  SELECT f.feed_id, f.item, min(f.t) AS first_t FROM first f JOIN c USING (feed_id)
  WHERE CAST(CAST(('0x' || substr(md5(CAST(c.draw_salt AS VARCHAR) || ':sticky:' || CAST(f.t AS VARCHAR)), 1, 13)) AS BIGINT) AS DOUBLE) / CAST(4503599627370496 AS DOUBLE) <= c.r / c.n GROUP BY f.feed_id, f.item
), sticky AS (
  SELECT f.feed_id, f.item, count(*) AS est_freq, a.first_t FROM first f JOIN adm a USING (feed_id, item)
  WHERE f.t >= a.first_t GROUP BY f.feed_id, f.item, a.first_t
), exact AS (
  SELECT feed_id, item FROM counts JOIN c USING (feed_id) WHERE freq >= c.phi * c.n
), reported AS (
  SELECT feed_id, 'exact' AS method, item, (SELECT count(*) FROM counts k WHERE k.feed_id = e.feed_id) AS structure_size FROM exact e
  UNION ALL
  SELECT DISTINCT r.feed_id, 'reservoir', r.item, c.m FROM res r JOIN c USING (feed_id)
  UNION ALL
  SELECT s.feed_id, 'sticky', s.item, (SELECT count(*) FROM sticky k WHERE k.feed_id = s.feed_id)
  FROM sticky s JOIN c USING (feed_id) WHERE s.est_freq >= (c.phi - c.epsilon) * c.n
)
SELECT feed_id, method,
  CAST(row_number() OVER (PARTITION BY feed_id, method ORDER BY (TRY_CAST(CASE WHEN regexp_matches(regexp_replace(item, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '^[+-]?[0-9]+$') THEN regexp_replace(item, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') END AS BIGINT)) IS NULL, TRY_CAST(CASE WHEN regexp_matches(regexp_replace(item, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '^[+-]?[0-9]+$') THEN regexp_replace(item, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') END AS BIGINT), item) AS INTEGER) AS rank,
  item, (feed_id, item) IN (SELECT (feed_id, item) FROM exact) AS is_true,
  CAST(structure_size AS BIGINT) AS structure_size,
  count(*) OVER (PARTITION BY feed_id, method) AS num_reported
FROM reported
