WITH
-- include: job_lines
SELECT c.worker_ip, c.line_no, c.job_id, c.m.name AS endpoint_name, c.logged_at AS claimed_at,
       o.logged_at AS ended_at,
       CASE WHEN rest = 'completed successfully.' THEN 'completed'
            WHEN rest IS NOT NULL THEN 'failed'
            WHEN c.logged_at < TIMESTAMP '2026-02-28' THEN 'stale' ELSE 'running' END AS state
FROM claims c LEFT JOIN outcomes o
    ON o.worker_ip = c.worker_ip AND o.job_id = c.job_id
   AND o.logged_at BETWEEN c.logged_at AND c.logged_at + INTERVAL 25 HOUR
QUALIFY row_number() OVER (PARTITION BY c.worker_ip, c.line_no ORDER BY o.logged_at, o.line_no) = 1
