-- continues shared/feature_steps.sql
SELECT *, 1.0 / (1.0 + exp(-(-1.0 + 0.6 * ((interactions - 0.8) / 2.5) - 0.3 * ((price - 250) / 400.0)
      + 0.15 * ((avg_rating - 3.3) / 1.0) + 0.25 * ((popularity_score - 0.3) / 0.25)
      + 0.3 * ((user_affinity_match - 0.2) / 0.4)))) AS recommendation_score FROM feat
