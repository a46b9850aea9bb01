WITH latest AS (
  SELECT product_id,
         arg_max(category, updated_at) AS category, arg_max(price, updated_at) AS price,
         arg_max(avg_rating, updated_at) AS avg_rating, arg_max(popularity_score, updated_at) AS popularity_score,
         count(*) AS versions
  FROM products WHERE product_id IS NOT NULL GROUP BY product_id
)
SELECT product_id, category, price, avg_rating, popularity_score,
       coalesce(price IS NOT NULL AND NOT isnan(price) AND isfinite(price) AND price > 0
         AND avg_rating IS NOT NULL AND NOT isnan(avg_rating) AND avg_rating BETWEEN 0 AND 5
         AND popularity_score IS NOT NULL AND NOT isnan(popularity_score) AND popularity_score BETWEEN 0 AND 1, false) AS valid,
       versions
FROM latest
