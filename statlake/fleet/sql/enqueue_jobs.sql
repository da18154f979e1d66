WITH shards AS (
    SELECT endpoint_name, min(y) AS since, max(y) AS until, any_value(shard_count) AS n
    FROM endpoints, range(1996, 2026) AS years(y) WHERE priority = 'high' AND latest_version
    GROUP BY endpoint_name, (y - 1996) // ceil(30 / greatest(shard_count, 1))::INT
),
candidates AS (
    SELECT endpoint_name,
           if(n > 1, printf('--since-season %d-%02d --until-season %d-%02d',
                            since, (since + 1) % 100, until, (until + 1) % 100), '') AS extra_args
    FROM shards
)
SELECT endpoint_name, extra_args, count(id) AS active_jobs,
       if(active_jobs = 0, 'added', 'skipped') AS action
FROM candidates
LEFT JOIN (FROM job_queue WHERE status IN ('pending', 'running')) USING (endpoint_name, extra_args)
GROUP BY endpoint_name, extra_args
