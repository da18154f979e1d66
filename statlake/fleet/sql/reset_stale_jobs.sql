SELECT id, endpoint_name, if(stale, 'pending', status) AS status,
       if(stale, NULL, worker_ip) AS worker_ip, if(stale, NULL, started_at) AS started_at,
       stale AS was_reset, if(stale, worker_ip, NULL) AS previous_worker
FROM (SELECT *, (status = 'running' AND started_at < TIMESTAMP '2026-02-28') IS TRUE AS stale
      FROM job_queue)
