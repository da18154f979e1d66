WITH jobs AS (
    SELECT *, regexp_extract(extra_args, '--since-season\s+(\S+)', 1) AS since,
           regexp_extract(extra_args, '--until-season\s+(\S+)', 1) AS until,
           epoch_us(completed_at) - epoch_us(started_at) AS micros
    FROM job_queue
)
SELECT id, endpoint_name, status, worker_ip, count(*) OVER (PARTITION BY status) AS jobs_in_status,
       CASE status WHEN 'pending' THEN ' ' WHEN 'running' THEN '>' WHEN 'completed' THEN '+'
                   WHEN 'failed' THEN 'X' ELSE '?' END AS icon,
       CASE WHEN since <> '' THEN since WHEN until <> '' THEN '...' END AS since_season,
       CASE WHEN until <> '' THEN until WHEN since <> '' THEN '...' END AS until_season,
       sign(micros) * ((abs(micros) + 180000000) // 360000000) / 10 AS duration_hours,
       if(completed_at IS NULL, strftime(started_at, '%m-%d %H:%M'), NULL) AS running_since,
       nullif(left(error_message, 60), '') AS error_text
FROM jobs
