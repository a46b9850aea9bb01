-- continues shared/feature_steps.sql
SELECT u.user_id, c.product_id FROM users u CROSS JOIN vcat c
