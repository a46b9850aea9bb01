WITH req AS (
  SELECT request_id, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.user_id') = 'VARCHAR'
                          THEN json_extract_string(body, '$.user_id') END AS user_id
  FROM rec_requests
),
users AS (SELECT DISTINCT user_id FROM user_events WHERE user_id IS NOT NULL)
SELECT user_id, count(*) AS requests FROM req WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users) GROUP BY user_id
