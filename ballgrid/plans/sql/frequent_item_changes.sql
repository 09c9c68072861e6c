WITH daily AS (
  SELECT feed_id, day, item, count(*) AS freq FROM (
    SELECT feed_id, pos, min(item) AS item, CAST(min(received_at) AS DATE) AS day FROM item_stream GROUP BY feed_id, pos
  ) GROUP BY ALL
), totals AS (
  SELECT feed_id, day, sum(freq) AS total, lag(day) OVER (PARTITION BY feed_id ORDER BY day) AS day_before FROM daily GROUP BY feed_id, day
), frequent AS (
  SELECT feed_id, day, item FROM daily JOIN totals USING (feed_id, day) JOIN feeds USING (feed_id)
  WHERE freq >= phi * CAST(total AS DOUBLE)
), both_days AS (
  SELECT feed_id, day, item FROM frequent
  UNION
  SELECT t.feed_id, t.day, f.item FROM totals t JOIN frequent f ON f.feed_id = t.feed_id AND f.day = t.day_before
)
SELECT b.feed_id, b.day, b.item, coalesce(d.freq, 0) AS freq,
  CASE WHEN n.item IS NULL THEN 'dropped' WHEN p.item IS NULL THEN 'new' ELSE 'kept' END AS status
FROM both_days b JOIN totals t USING (feed_id, day)
LEFT JOIN daily d ON d.feed_id = b.feed_id AND d.day = b.day AND d.item = b.item
LEFT JOIN frequent n ON n.feed_id = b.feed_id AND n.day = b.day AND n.item = b.item
LEFT JOIN frequent p ON p.feed_id = b.feed_id AND p.day = t.day_before AND p.item = b.item
