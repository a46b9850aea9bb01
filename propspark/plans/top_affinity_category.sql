-- continues shared/feature_steps.sql
SELECT user_id, top_category, events FROM top
