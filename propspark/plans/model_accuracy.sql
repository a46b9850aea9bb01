-- continues shared/feature_steps.sql
SELECT count(*) AS rows, coalesce(avg(CASE WHEN (score > 0.5)::INT = purchased THEN 1.0 ELSE 0.0 END), 0) AS accuracy FROM scored_train
