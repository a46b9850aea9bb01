SELECT DISTINCT user_id, product_id FROM user_events
WHERE user_id IS NOT NULL AND user_id <> '' AND product_id IS NOT NULL
