WITH parsed AS (
  SELECT line_id, instance, line, json_valid(line) AS ok FROM api_log_lines
),
rec AS (
  SELECT line_id, instance, line,
         CASE WHEN json_type(line, '$.timestamp') = 'VARCHAR' THEN CAST(json_extract_string(line, '$.timestamp') AS TIMESTAMPTZ) END AS ts,
         CASE WHEN json_type(line, '$.latency_ms') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(line, '$.latency_ms') AS DOUBLE) END AS latency_ms,
         CASE WHEN json_type(line, '$.is_error') = 'BOOLEAN' THEN CAST(json_extract(line, '$.is_error') AS BOOLEAN) END AS is_error,
         CASE WHEN json_type(line, '$.is_cold_start') = 'BOOLEAN' THEN CAST(json_extract(line, '$.is_cold_start') AS BOOLEAN) END AS is_cold_start
  FROM parsed
  WHERE ok AND json_type(CASE WHEN ok THEN line END) = 'OBJECT'
    AND json_type(CASE WHEN ok THEN line END, '$.event') = 'VARCHAR'
    AND json_extract_string(CASE WHEN ok THEN line END, '$.event') = 'api_request_metric'
),
records AS (
  SELECT min(line_id) AS line_id, instance, any_value(ts) AS ts, any_value(latency_ms) AS latency_ms,
         any_value(is_error) AS is_error, any_value(is_cold_start) AS is_cold_start
  FROM rec GROUP BY instance, line
)
SELECT line_id, instance, ts, latency_ms, is_error, is_cold_start FROM records
