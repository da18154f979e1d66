-- The claims and outcomes among the distinct lines of worker.log.
worker_lines AS (
    SELECT DISTINCT worker_ip, line_no,
           regexp_extract(log_line, '(?s)^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3} - [A-Z]+ - (.*)$', 1)
               AS message,
           try_strptime(left(log_line, 23), '%Y-%m-%d %H:%M:%S,%g') AS logged_at
    FROM worker_logs WHERE log_name = 'worker.log'
),
claims AS (
    SELECT *, regexp_extract(message, '(?s)^Claimed job #(-?\d+): (.+)$', ['id', 'name']) AS m,
           try_cast(m['id'] AS BIGINT) AS job_id
    FROM worker_lines WHERE logged_at IS NOT NULL AND job_id IS NOT NULL
),
outcomes AS (
    SELECT *, regexp_extract(message, '(?s)^Job #(-?\d+) \(.+?\) (.*)$', ['id', 'rest']) AS m,
           try_cast(m['id'] AS BIGINT) AS job_id, m['rest'] AS rest
    FROM worker_lines WHERE logged_at IS NOT NULL AND job_id IS NOT NULL
)
