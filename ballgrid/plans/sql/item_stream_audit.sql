WITH occ AS (
  SELECT feed_id, pos, min(item) AS item, min(received_at) AS received_at FROM item_stream GROUP BY feed_id, pos
), marked AS (
  SELECT *, received_at > min(received_at) OVER (PARTITION BY feed_id ORDER BY pos DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS late
  FROM occ
)
SELECT r.feed_id, r.rows, o.occurrences, r.rows - o.occurrences AS redelivered_rows, o.min_pos, o.max_pos,
  o.max_pos - o.min_pos + 1 - o.occurrences AS missing_positions, o.late_rows, o.non_integer_items, o.distinct_items
FROM (SELECT feed_id, count(*) AS rows FROM item_stream GROUP BY feed_id) r
JOIN (SELECT feed_id, count(*) AS occurrences, min(pos) AS min_pos, max(pos) AS max_pos,
        count(*) FILTER (WHERE late) AS late_rows,
        count(*) FILTER (WHERE (TRY_CAST(CASE WHEN regexp_matches(regexp_replace(item, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '^[+-]?[0-9]+$') THEN regexp_replace(item, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') END AS BIGINT)) IS NULL) AS non_integer_items,
        count(DISTINCT item) AS distinct_items
      FROM marked GROUP BY feed_id) o USING (feed_id)
