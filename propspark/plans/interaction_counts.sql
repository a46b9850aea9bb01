-- continues shared/feature_steps.sql
SELECT user_id, product_id, interactions FROM pairs
