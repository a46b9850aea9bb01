WITH files AS (SELECT file_name, count(*) AS rows FROM score_snapshots GROUP BY file_name)
SELECT file_name,
       regexp_full_match(file_name, 'predictions_[0-9]{14}_[0-9a-f]{8}\.csv') AS accepted,
       CASE WHEN regexp_full_match(file_name, 'predictions_[0-9]{14}_[0-9a-f]{8}\.csv')
            THEN regexp_extract(file_name, '_([0-9a-f]{8})\.csv$', 1) END AS run_hash,
       CASE WHEN regexp_full_match(file_name, 'predictions_[0-9]{14}_[0-9a-f]{8}\.csv')
            THEN strptime(regexp_extract(file_name, '_([0-9]{14})_', 1), '%Y%m%d%H%M%S') END AS run_at,
       rows
FROM files
