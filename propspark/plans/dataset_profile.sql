WITH ev AS (SELECT DISTINCT event_id, user_id, product_id FROM user_events),
per_user AS (SELECT user_id, count(*) AS n FROM ev WHERE user_id IS NOT NULL AND user_id <> '' GROUP BY user_id),
cat AS (SELECT product_id, arg_max(price, updated_at) AS price FROM products WHERE product_id IS NOT NULL GROUP BY product_id),
runs AS (
  SELECT file_name, regexp_extract(file_name, '^predictions_([0-9]{14})_', 1) AS stamp FROM score_snapshots
  WHERE regexp_full_match(file_name, 'predictions_[0-9]{14}_[0-9a-f]{8}\.csv') GROUP BY file_name
),
latest AS (SELECT file_name FROM runs ORDER BY stamp DESC, file_name DESC LIMIT 1),
scores AS (
  SELECT recommendation_score AS s FROM score_snapshots
  WHERE file_name IN (SELECT file_name FROM latest) AND recommendation_score IS NOT NULL AND NOT isnan(recommendation_score)
)
SELECT
  (SELECT count(*) FROM ev) AS event_rows,
  (SELECT count(DISTINCT user_id) FROM ev WHERE user_id <> '') AS event_users,
  (SELECT count(DISTINCT product_id) FROM ev) AS event_products,
  (SELECT count(DISTINCT product_id) FROM products) AS catalog_products,
  (SELECT list(DISTINCT category ORDER BY category COLLATE "C") FROM products WHERE category IS NOT NULL) AS categories,
  (SELECT min(n) FROM per_user) AS events_per_user_min,
  (SELECT avg(n) FROM per_user) AS events_per_user_avg,
  (SELECT max(n) FROM per_user) AS events_per_user_max,
  (SELECT quantile_cont(price, 0.25) FROM cat WHERE NOT isnan(price) AND isfinite(price)) AS price_q1,
  (SELECT quantile_cont(price, 0.5) FROM cat WHERE NOT isnan(price) AND isfinite(price)) AS price_median,
  (SELECT quantile_cont(price, 0.75) FROM cat WHERE NOT isnan(price) AND isfinite(price)) AS price_q3,
  (SELECT min(s) FROM scores) AS score_min,
  (SELECT max(s) FROM scores) AS score_max
