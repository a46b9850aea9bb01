-- continues shared/feature_steps.sql
SELECT user_id, product_id, purchased FROM pairs
