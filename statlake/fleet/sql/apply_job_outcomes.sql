WITH
-- include: job_lines
,
endings AS (
    SELECT *, CASE WHEN regexp_full_match(rest, 'failed with exit code -?\d+')
                       THEN 'Exit code ' || split_part(rest, ' ', -1)
                   WHEN rest = 'timed out' THEN 'Timed out after 24 hours'
                   WHEN prefix(rest, 'error: ') THEN substr(rest, 8, 500) END AS error_text
    FROM outcomes WHERE rest = 'completed successfully.' OR error_text IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY worker_ip, job_id)
)
SELECT id,
       CASE WHEN job_id IS NULL THEN status WHEN error_text IS NULL THEN 'completed'
            ELSE 'failed' END AS status,
       coalesce(logged_at, completed_at) AS completed_at,
       if(job_id IS NULL, error_message, error_text) AS error_message, job_id IS NOT NULL AS changed
FROM job_queue q
LEFT JOIN endings e ON e.job_id = q.id AND e.worker_ip = q.worker_ip AND q.status = 'running'
