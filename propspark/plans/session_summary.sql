WITH ok AS (
  SELECT run_id, session, latency_ms,
         row_number() OVER (PARTITION BY run_id, session ORDER BY latency_ms) AS r,
         count(*) OVER (PARTITION BY run_id, session) AS n
  FROM load_results WHERE status_code = 200 AND latency_ms IS NOT NULL
),
picks AS (
  SELECT run_id, session, n, avg(latency_ms) AS avg_ms, quantile_cont(latency_ms, 0.5) AS p50,
         least(greatest((19 * (n + 1)) // 20, 1), n - 1) AS j
  FROM ok GROUP BY run_id, session, n
),
p95 AS (
  SELECT p.run_id, p.session,
         CASE WHEN p.n = 1 THEN max(o.latency_ms)
              ELSE (max(o.latency_ms) FILTER (WHERE o.r = p.j) * (20 - (19 * (p.n + 1) - 20 * p.j))
                    + max(o.latency_ms) FILTER (WHERE o.r = p.j + 1) * (19 * (p.n + 1) - 20 * p.j)) / 20.0 END AS p95
  FROM picks p JOIN ok o USING (run_id, session) GROUP BY p.run_id, p.session, p.n, p.j
),
counts AS (
  SELECT run_id, session, count(*) AS requests, count(*) FILTER (WHERE status_code = 200) AS ok,
         count(*) FILTER (WHERE cold_start_flag) AS cold_responses
  FROM load_results GROUP BY run_id, session
)
SELECT c.run_id, c.session, c.requests, c.ok, c.requests - c.ok AS errors, c.cold_responses,
       round(p.avg_ms, 2) AS avg_ms, round(p.p50, 2) AS p50_ms, round(q.p95, 2) AS p95_ms
FROM counts c LEFT JOIN picks p USING (run_id, session) LEFT JOIN p95 q USING (run_id, session)
