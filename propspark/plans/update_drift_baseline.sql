-- continues shared/feature_steps.sql
, old_pairs AS (
  SELECT user_id, product_id, count(DISTINCT event_id) AS interactions FROM user_events
  WHERE user_id <> '' AND product_id IS NOT NULL AND received_at < TIMESTAMPTZ '2026-06-15 00:00:00+00' GROUP BY ALL
),
old_categories AS (SELECT user_id, category, sum(interactions) AS n FROM old_pairs JOIN vcat USING (product_id) WHERE category IS NOT NULL GROUP BY ALL),
old_top AS (SELECT user_id, category FROM old_categories QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n DESC, category COLLATE "C") = 1),
samples AS (
  SELECT false AS old, interactions, price, avg_rating, popularity_score, user_affinity_match FROM train
  UNION ALL
  SELECT true, interactions, price, avg_rating, popularity_score, CASE WHEN c.category = t.category THEN 1 ELSE 0 END
  FROM old_pairs JOIN vcat c USING (product_id) LEFT JOIN old_top t USING (user_id)
),
long AS (
  SELECT old, unnest(['interactions', 'price', 'avg_rating', 'popularity_score', 'user_affinity_match']) AS feature,
         unnest([interactions::DOUBLE, price, avg_rating, popularity_score, user_affinity_match::DOUBLE]) AS value FROM samples
)
SELECT feature, value, count(*) FILTER (old) AS previous_rows, count(*) FILTER (NOT old) AS rows
FROM long GROUP BY feature, value HAVING count(*) FILTER (old) <> count(*) FILTER (NOT old)
