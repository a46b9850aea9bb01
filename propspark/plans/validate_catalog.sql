WITH rows AS (SELECT * FROM products WHERE product_id IS NOT NULL),
reasons AS (
  SELECT product_id, 'category' AS reason FROM rows
    WHERE category IS NULL OR category NOT IN ('beleza', 'casa', 'eletronicos', 'esporte', 'livros', 'moda')
  UNION ALL SELECT product_id, 'price' FROM rows WHERE price IS NULL OR isnan(price) OR price <= 0 OR NOT isfinite(price)
  UNION ALL SELECT product_id, 'avg_rating' FROM rows WHERE avg_rating IS NULL OR isnan(avg_rating) OR avg_rating < 0 OR avg_rating > 5
  UNION ALL SELECT product_id, 'popularity_score' FROM rows
    WHERE popularity_score IS NULL OR isnan(popularity_score) OR popularity_score < 0 OR popularity_score > 1
)
SELECT product_id, reason, count(*) AS rows FROM reasons GROUP BY 1, 2
UNION ALL
SELECT product_id, 'duplicate_id', count(*) FROM rows GROUP BY product_id HAVING count(*) > 1
