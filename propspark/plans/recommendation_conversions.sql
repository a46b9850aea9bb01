WITH runs AS (
  SELECT file_name, regexp_extract(file_name, '_([0-9a-f]{8})\.csv$', 1) AS run_hash,
         strptime(regexp_extract(file_name, '_([0-9]{14})_', 1), '%Y%m%d%H%M%S')::TIMESTAMPTZ AS run_at
  FROM (SELECT DISTINCT file_name FROM score_snapshots) WHERE regexp_full_match(file_name, 'predictions_[0-9]{14}_[0-9a-f]{8}\.csv')
),
stored AS (
  SELECT file_name, user_id, product_id, is_cold_start, recommendation_score FROM score_snapshots
  WHERE user_id <> '' AND product_id <> '' AND is_cold_start IS NOT NULL AND interactions >= 0 AND price > 0 AND NOT isnan(price)
    AND avg_rating BETWEEN 0 AND 5 AND popularity_score BETWEEN 0 AND 1 AND user_affinity_match IN (0, 1) AND recommendation_score BETWEEN 0 AND 1
),
requests AS (
  SELECT request_id, received_at::TIMESTAMPTZ AS received_at,
         CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.user_id') = 'VARCHAR' THEN json_extract_string(body, '$.user_id') END AS user_id
  FROM rec_requests WHERE endpoint = 'GET /recommendation'
),
asked AS (
  SELECT r.*, (SELECT max({'run_at': run_at, 'run_hash': run_hash, 'file_name': file_name}) FROM runs WHERE run_at <= r.received_at) AS run
  FROM requests r WHERE regexp_full_match(user_id, 'u_[0-9]{4,}')
),
flags AS (SELECT file_name, user_id, arg_min(is_cold_start, product_id) AS cold FROM stored GROUP BY ALL),
answered AS (SELECT a.*, coalesce(f.cold, true) AS cold FROM asked a LEFT JOIN flags f ON f.file_name = a.run.file_name AND f.user_id = a.user_id),
cat AS (SELECT product_id, arg_max(popularity_score, updated_at) AS popularity_score FROM products WHERE product_id IS NOT NULL GROUP BY product_id),
popular AS (SELECT product_id FROM cat WHERE popularity_score IS NOT NULL ORDER BY popularity_score DESC, product_id LIMIT 10),
best AS (
  SELECT file_name, user_id, product_id FROM stored
  QUALIFY row_number() OVER (PARTITION BY file_name, user_id ORDER BY recommendation_score DESC, product_id) <= 10
),
items AS (
  SELECT a.request_id, b.product_id FROM answered a JOIN best b ON b.file_name = a.run.file_name AND b.user_id = a.user_id WHERE NOT a.cold
  UNION ALL SELECT a.request_id, p.product_id FROM answered a, popular p WHERE a.cold
),
purchases AS (SELECT DISTINCT event_id, user_id, product_id, event_ts::TIMESTAMPTZ AS event_ts FROM user_events WHERE event_type = 'purchase'),
bought AS (
  SELECT a.request_id, count(DISTINCT i.product_id) AS bought_items, count(*) AS purchases, min(p.event_ts) AS first_purchase_at
  FROM answered a JOIN items i USING (request_id) JOIN purchases p ON p.user_id = a.user_id AND p.product_id = i.product_id
  WHERE p.event_ts >= a.received_at AND p.event_ts < a.received_at + INTERVAL 168 HOURS GROUP BY 1
)
SELECT a.request_id, a.user_id, a.run.run_hash AS run_hash, a.cold AS cold_start_flag,
       (SELECT count(*) FROM items i WHERE i.request_id = a.request_id)::INT AS items,
       coalesce(b.bought_items, 0) AS bought_items, coalesce(b.purchases, 0) AS purchases, b.first_purchase_at
FROM answered a LEFT JOIN bought b USING (request_id)
