SELECT DISTINCT event_id, user_id, product_id, event_type, event_ts,
       coalesce(user_id IS NOT NULL AND user_id <> '' AND product_id IS NOT NULL, false) AS ok
FROM user_events
