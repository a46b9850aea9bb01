-- continues shared/feature_steps.sql
, old_ev AS (
  SELECT DISTINCT event_id, user_id, product_id FROM user_events
  WHERE user_id IS NOT NULL AND user_id <> '' AND product_id IS NOT NULL AND received_at < TIMESTAMPTZ '2026-06-15 00:00:00+00'
),
old_pairs AS (SELECT user_id, product_id, count(*) AS interactions FROM old_ev GROUP BY ALL),
old_categories AS (SELECT user_id, category, sum(interactions) AS n FROM old_pairs JOIN vcat USING (product_id) WHERE category IS NOT NULL GROUP BY ALL),
old_top AS (SELECT user_id, category FROM old_categories QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n DESC, category COLLATE "C") = 1),
old_feat AS (
  SELECT u.user_id, c.product_id, coalesce(p.interactions, 0) AS interactions, CASE WHEN c.category = t.category THEN 1 ELSE 0 END AS user_affinity_match
  FROM (SELECT DISTINCT user_id FROM old_ev) u CROSS JOIN vcat c
  LEFT JOIN old_pairs p ON p.user_id = u.user_id AND p.product_id = c.product_id LEFT JOIN old_top t ON t.user_id = u.user_id
),
both_times AS (
  SELECT f.*, o.user_id IS NULL AS is_new, o.interactions AS was_interactions, o.user_affinity_match AS was_match
  FROM feat f LEFT JOIN old_feat o USING (user_id, product_id)
)
SELECT user_id, product_id, CASE WHEN is_new THEN 'new' ELSE 'changed' END AS change, interactions, price, avg_rating, popularity_score, user_affinity_match,
       CASE WHEN NOT is_new THEN 1.0 / (1.0 + exp(-(-1.0 + 0.6 * ((was_interactions - 0.8) / 2.5) - 0.3 * ((price - 250) / 400.0) + 0.15 * (avg_rating - 3.3)
         + 0.25 * ((popularity_score - 0.3) / 0.25) + 0.3 * ((was_match - 0.2) / 0.4)))) END AS previous_score,
       1.0 / (1.0 + exp(-(-1.0 + 0.6 * ((interactions - 0.8) / 2.5) - 0.3 * ((price - 250) / 400.0) + 0.15 * (avg_rating - 3.3)
         + 0.25 * ((popularity_score - 0.3) / 0.25) + 0.3 * ((user_affinity_match - 0.2) / 0.4)))) AS recommendation_score
FROM both_times WHERE is_new OR interactions <> was_interactions OR user_affinity_match <> was_match
