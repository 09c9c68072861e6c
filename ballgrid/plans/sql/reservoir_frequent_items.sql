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
), res AS (
  SELECT feed_id, CAST(slot AS INTEGER) AS slot, arg_max(pos, t) AS pos, max(t) AS t, arg_max(item, t) AS item FROM (
    SELECT f.feed_id, f.pos, f.t, f.item,
      CASE WHEN f.t <= c.m THEN f.t - 1 ELSE floor(CAST(CAST(('0x' || substr(md5(CAST(c.draw_salt AS VARCHAR) || ':slot:' || CAST(f.t AS VARCHAR)), 1, 13)) AS BIGINT) AS DOUBLE) / CAST(4503599627370496 AS DOUBLE) * c.m) END AS slot
    FROM first f JOIN c USING (feed_id)
    WHERE f.t <= c.m OR CAST(CAST(('0x' || substr(md5(CAST(c.draw_salt AS VARCHAR) || ':accept:' || CAST(f.t AS VARCHAR)), 1, 13)) AS BIGINT) AS DOUBLE) / CAST(4503599627370496 AS DOUBLE) <= CAST(c.m AS DOUBLE) / CAST(f.t AS DOUBLE)
  ) GROUP BY feed_id, slot
)
SELECT feed_id, CAST(row_number() OVER (PARTITION BY feed_id ORDER BY (TRY_CAST(CASE WHEN regexp_matches(regexp_replace(item, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '^[+-]?[0-9]+$') THEN regexp_replace(item, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') END AS BIGINT)) IS NULL, TRY_CAST(CASE WHEN regexp_matches(regexp_replace(item, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '^[+-]?[0-9]+$') THEN regexp_replace(item, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') END AS BIGINT), item) AS INTEGER) AS rank, item
FROM (SELECT DISTINCT feed_id, item FROM res)
