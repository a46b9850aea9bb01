-- continues shared/feature_steps.sql
SELECT user_id, product_id, score, purchased FROM scored_train
