WITH ev AS (
  SELECT DISTINCT event_id, user_id, product_id, event_type FROM user_events
  WHERE user_id IS NOT NULL AND user_id <> '' AND product_id IS NOT NULL
),
cat AS (
  SELECT product_id,
         arg_max(category, updated_at) AS category,
         arg_max(price, updated_at) AS price,
         arg_max(avg_rating, updated_at) AS avg_rating,
         arg_max(popularity_score, updated_at) AS popularity_score
  FROM products WHERE product_id IS NOT NULL GROUP BY product_id
),
vcat AS (
  SELECT * FROM cat
  WHERE price IS NOT NULL AND NOT isnan(price) AND price > 0 AND isfinite(price)
    AND avg_rating IS NOT NULL AND NOT isnan(avg_rating) AND avg_rating BETWEEN 0 AND 5
    AND popularity_score IS NOT NULL AND NOT isnan(popularity_score) AND popularity_score BETWEEN 0 AND 1
),
pairs AS (
  SELECT user_id, product_id, count(*) AS interactions,
         max(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) AS purchased
  FROM ev GROUP BY user_id, product_id
),
ucat AS (
  SELECT p.user_id, c.category, sum(p.interactions) AS n
  FROM pairs p JOIN vcat c USING (product_id) WHERE c.category IS NOT NULL GROUP BY 1, 2
),
top AS (
  SELECT user_id, category AS top_category, n AS events FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, category COLLATE "C" ASC) AS r FROM ucat
  ) WHERE r = 1
),
users AS (SELECT DISTINCT user_id FROM ev),
feat AS (
  SELECT u.user_id, c.product_id, false AS is_cold_start,
         coalesce(p.interactions, 0)::BIGINT AS interactions, c.price, c.avg_rating, c.popularity_score,
         CASE WHEN c.category = t.top_category THEN 1 ELSE 0 END AS user_affinity_match
  FROM users u CROSS JOIN vcat c
  LEFT JOIN pairs p ON p.user_id = u.user_id AND p.product_id = c.product_id
  LEFT JOIN top t ON t.user_id = u.user_id
),
train AS (
  SELECT p.user_id, p.product_id, p.interactions, c.price, c.avg_rating, c.popularity_score,
         CASE WHEN c.category = t.top_category THEN 1 ELSE 0 END AS user_affinity_match, p.purchased
  FROM pairs p JOIN vcat c USING (product_id) LEFT JOIN top t ON t.user_id = p.user_id
),
scored_train AS (
  SELECT user_id, product_id, purchased,
    1.0 / (1.0 + exp(-(-1.0 + 0.6 * ((interactions - 0.8) / 2.5) - 0.3 * ((price - 250) / 400.0)
      + 0.15 * ((avg_rating - 3.3) / 1.0) + 0.25 * ((popularity_score - 0.3) / 0.25)
      + 0.3 * ((user_affinity_match - 0.2) / 0.4)))) AS score
  FROM train
),
req AS (
  SELECT DISTINCT CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.user_id') = 'VARCHAR'
                       THEN json_extract_string(body, '$.user_id') END AS user_id
  FROM rec_requests
),
wanted AS (SELECT user_id FROM req WHERE user_id IS NOT NULL),
ffu AS (
  SELECT * FROM feat WHERE user_id IN (SELECT user_id FROM wanted)
  UNION ALL
  SELECT w.user_id, c.product_id, true, 0::BIGINT, c.price, c.avg_rating, c.popularity_score, 0
  FROM wanted w CROSS JOIN vcat c WHERE w.user_id NOT IN (SELECT user_id FROM users)
)
SELECT * FROM ffu
