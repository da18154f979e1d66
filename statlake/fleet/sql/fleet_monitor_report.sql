WITH lines AS (
    SELECT DISTINCT worker_ip, log_name, line_no, if(log_name = 'runner.log', log_line, '') AS line
    FROM worker_logs
),
workers AS (
    SELECT worker_ip, count(*) FILTER (contains(line, 'Starting ')) AS started,
           count(*) FILTER (contains(line, 'Completed ')) AS completed,
           count(*) FILTER (contains(line, 'FAILED ')) AS failed,
           (min_by(regexp_extract(line, '\d+/(\d+)', 1), line_no)
               FILTER (regexp_matches(line, '\d+/\d+')))::BIGINT AS assigned,
           max_by(regexp_extract(line, 'Starting (\S*)', 1), line_no)
               FILTER (contains(line, 'Starting ')) AS current_endpoint
    FROM lines GROUP BY worker_ip
)
SELECT *, CASE WHEN started = 0 THEN 'IDLE' WHEN started > completed + failed THEN 'RUNNING'
               ELSE 'DONE' END AS state
FROM workers
UNION ALL
SELECT NULL, coalesce(sum(COLUMNS(['started', 'completed', 'failed', 'assigned'])), 0)::BIGINT,
       NULL, NULL
FROM workers
