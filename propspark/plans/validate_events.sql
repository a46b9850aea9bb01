WITH ev AS (SELECT DISTINCT event_id, user_id, product_id, event_type FROM user_events),
ids AS (SELECT DISTINCT product_id FROM products WHERE product_id IS NOT NULL),
checked AS (
  SELECT event_id, CASE
    WHEN user_id IS NULL OR user_id = '' THEN 'user_id'
    WHEN product_id IS NULL THEN 'product_id'
    WHEN product_id NOT IN (SELECT product_id FROM ids) THEN 'unknown_product'
    WHEN event_type IS NULL OR event_type NOT IN ('view', 'click', 'add_to_cart', 'purchase') THEN 'event_type'
  END AS reason FROM ev
)
SELECT event_id, reason FROM checked WHERE reason IS NOT NULL
