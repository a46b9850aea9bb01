WITH runs AS (
  SELECT *, regexp_extract(file_name, '^predictions_([0-9]{14})_([0-9a-f]{8})\.csv$', 2) AS run_hash,
         regexp_extract(file_name, '^predictions_([0-9]{14})_([0-9a-f]{8})\.csv$', 1) AS stamp
  FROM score_snapshots WHERE regexp_full_match(file_name, 'predictions_[0-9]{14}_[0-9a-f]{8}\.csv')
),
checked AS (
  SELECT *, CASE
    WHEN user_id IS NULL OR user_id = '' THEN 'user_id'
    WHEN product_id IS NULL OR product_id = '' THEN 'product_id'
    WHEN is_cold_start IS NULL THEN 'is_cold_start'
    WHEN interactions IS NULL OR interactions < 0 THEN 'interactions'
    WHEN price IS NULL OR isnan(price) OR price <= 0 THEN 'price'
    WHEN avg_rating IS NULL OR isnan(avg_rating) OR avg_rating < 0 OR avg_rating > 5 THEN 'avg_rating'
    WHEN popularity_score IS NULL OR isnan(popularity_score) OR popularity_score < 0 OR popularity_score > 1 THEN 'popularity_score'
    WHEN user_affinity_match IS NULL OR isnan(user_affinity_match) OR user_affinity_match NOT IN (0, 1) THEN 'user_affinity_match'
    WHEN recommendation_score IS NULL OR isnan(recommendation_score) OR recommendation_score < 0 OR recommendation_score > 1 THEN 'recommendation_score'
  END AS failed_rule FROM runs
),
latest AS (SELECT file_name FROM runs GROUP BY file_name, stamp ORDER BY stamp DESC, file_name DESC LIMIT 1),
previous AS (SELECT file_name FROM runs GROUP BY file_name, stamp ORDER BY stamp DESC, file_name DESC LIMIT 1 OFFSET 1),
stored AS (SELECT user_id, product_id, is_cold_start, interactions, price, avg_rating, popularity_score, user_affinity_match, recommendation_score
           FROM checked WHERE failed_rule IS NULL AND file_name IN (SELECT file_name FROM latest)),
ev AS (
  SELECT DISTINCT event_id, user_id, product_id, event_type FROM user_events
  WHERE user_id IS NOT NULL AND user_id <> '' AND product_id IS NOT NULL
),
labels AS (SELECT user_id, product_id, max(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) AS purchased FROM ev GROUP BY 1, 2),
evaluation AS (
  SELECT r.run_hash, r.user_id, r.product_id, r.recommendation_score, l.purchased AS actual_purchase,
         CASE WHEN r.recommendation_score IS NULL OR isnan(r.recommendation_score) THEN NULL
              WHEN r.recommendation_score > 0.5 THEN 1 ELSE 0 END AS predicted_purchase
  FROM runs r JOIN labels l USING (user_id, product_id)
)
SELECT run_hash, user_id, product_id, CASE WHEN recommendation_score IS NULL OR isnan(recommendation_score) THEN NULL WHEN recommendation_score > 0.5 THEN 1 ELSE 0 END AS predicted_purchase FROM runs
