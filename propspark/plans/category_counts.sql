-- continues shared/feature_steps.sql
SELECT user_id, category, n AS events FROM ucat
