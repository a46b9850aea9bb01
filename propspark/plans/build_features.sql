-- continues shared/feature_steps.sql
SELECT * FROM feat
