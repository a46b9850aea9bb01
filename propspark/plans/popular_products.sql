WITH cat AS (
  SELECT product_id,
         arg_max(category, updated_at) AS category, arg_max(price, updated_at) AS price,
         arg_max(avg_rating, updated_at) AS avg_rating, arg_max(popularity_score, updated_at) AS popularity_score
  FROM products WHERE product_id IS NOT NULL GROUP BY product_id
),
vcat AS (
  SELECT * FROM cat
  WHERE price IS NOT NULL AND NOT isnan(price) AND price > 0 AND isfinite(price)
    AND avg_rating IS NOT NULL AND NOT isnan(avg_rating) AND avg_rating BETWEEN 0 AND 5
    AND popularity_score IS NOT NULL AND NOT isnan(popularity_score) AND popularity_score BETWEEN 0 AND 1
)
SELECT rank::INT AS rank, 'cold_start' AS user_id, product_id, category, price, avg_rating, popularity_score,
       0::BIGINT AS interactions, 0 AS user_affinity_match, true AS is_cold_start, popularity_score AS recommendation_score
FROM (SELECT *, row_number() OVER (ORDER BY popularity_score DESC, product_id) AS rank FROM vcat)
WHERE rank <= 10
