SELECT feed_id, pos, min(item) AS item, min(received_at) AS received_at
FROM item_stream WHERE feed_id IS NOT NULL AND pos IS NOT NULL AND item IS NOT NULL
GROUP BY feed_id, pos
