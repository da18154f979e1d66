WITH spaced AS (
    SELECT *, fetched_at > lag(fetched_at) OVER (PARTITION BY worker_ip ORDER BY fetched_at)
                           + INTERVAL 5 MINUTE AS after_gap
    FROM (SELECT DISTINCT * FROM api_responses) WHERE worker_ip IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY worker_ip ORDER BY fetched_at) AS n
    FROM spaced
)
SELECT worker_ip, min(fetched_at) AS first_call_at, max(fetched_at) AS last_call_at,
       count(*) AS calls, count(error_message) AS failures,
       sum(coalesce(elapsed_ms, 0))::BIGINT AS busy_ms
FROM numbered GROUP BY worker_ip, n
