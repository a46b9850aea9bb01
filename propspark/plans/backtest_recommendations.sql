-- continues shared/feature_steps.sql
, purchases AS (
  SELECT DISTINCT user_id, product_id FROM user_events JOIN vcat USING (product_id)
  WHERE user_id <> '' AND event_type = 'purchase' AND event_ts >= TIMESTAMPTZ '2026-07-17 00:00:00+00'
),
buyers AS (SELECT DISTINCT user_id FROM purchases),
past AS (
  SELECT DISTINCT event_id, user_id, product_id FROM user_events
  WHERE user_id IN (FROM buyers) AND product_id IS NOT NULL AND event_ts < TIMESTAMPTZ '2026-07-17 00:00:00+00'
),
past_pairs AS (SELECT user_id, product_id, count(*) AS interactions FROM past GROUP BY ALL),
past_categories AS (SELECT user_id, category, sum(interactions) AS n FROM past_pairs JOIN vcat USING (product_id) WHERE category IS NOT NULL GROUP BY ALL),
past_top AS (SELECT user_id, category FROM past_categories QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n DESC, category COLLATE "C") = 1),
scored AS (
  SELECT u.user_id, c.product_id,
         0.6 * ((coalesce(p.interactions, 0) - 0.8) / 2.5) - 0.3 * ((c.price - 250) / 400.0) + 0.15 * (c.avg_rating - 3.3)
           + 0.25 * ((c.popularity_score - 0.3) / 0.25) + 0.3 * ((CASE WHEN c.category = t.category THEN 1 ELSE 0 END - 0.2) / 0.4) AS score
  FROM (SELECT DISTINCT user_id FROM past) u CROSS JOIN vcat c
  LEFT JOIN past_pairs p ON p.user_id = u.user_id AND p.product_id = c.product_id LEFT JOIN past_top t ON t.user_id = u.user_id
),
popular AS (SELECT product_id FROM vcat ORDER BY popularity_score DESC, product_id LIMIT 10),
lists AS (
  SELECT 'popularity' AS list_name, user_id, product_id FROM buyers, popular
  UNION ALL SELECT 'model', user_id, product_id FROM buyers, popular WHERE user_id NOT IN (SELECT user_id FROM past)
  UNION ALL (SELECT 'model', user_id, product_id FROM scored QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product_id) <= 10)
),
per_user AS (
  SELECT list_name, l.user_id, count(*) AS listed, count(p.user_id) AS hits
  FROM lists l LEFT JOIN purchases p ON p.user_id = l.user_id AND p.product_id = l.product_id GROUP BY ALL
)
SELECT n.list_name, (SELECT count(*) FROM buyers) AS users, coalesce(sum(listed), 0)::BIGINT AS listed, (SELECT count(*) FROM purchases) AS bought,
       coalesce(sum(hits), 0)::BIGINT AS hits, coalesce(sum(hits) / nullif(sum(listed), 0), 0)::DOUBLE AS precision,
       coalesce(sum(hits) / nullif((SELECT count(*) FROM purchases), 0), 0)::DOUBLE AS recall,
       coalesce(count(*) FILTER (hits > 0) / nullif((SELECT count(*) FROM buyers), 0), 0)::DOUBLE AS hit_rate
FROM (VALUES ('model'), ('popularity')) n(list_name) LEFT JOIN per_user USING (list_name) GROUP BY n.list_name
