WITH lines AS (
  SELECT scrape_id, pos, trim(raw, E' \t\r\n\x0b\x0c') AS line
  FROM metric_scrapes, unnest(regexp_split_to_array(body, '\r\n|\r|\n')) WITH ORDINALITY AS t(raw, pos)
),
kept AS (
  SELECT scrape_id, pos,
         CASE WHEN contains(line, '{') AND contains(line, 'quantile="0.5"') THEN 'recommendations_api_latency_ms_p50'
              WHEN contains(line, '{') AND contains(line, 'quantile="0.95"') THEN 'recommendations_api_latency_ms_p95'
              WHEN NOT contains(line, '{') THEN regexp_extract(line, '^(.*) [^ ]*$', 1) END AS name,
         TRY_CAST(regexp_extract(line, '([^ ]*)$', 1) AS DOUBLE) AS value
  FROM lines WHERE line <> '' AND NOT starts_with(line, '#')
)
SELECT scrape_id, name, arg_max(value, pos) AS value FROM kept
WHERE name IS NOT NULL AND name <> '' AND value IS NOT NULL GROUP BY scrape_id, name
