WITH loads AS (
    SELECT *, count(*) OVER (PARTITION BY worker_ip ORDER BY epoch_us(fetched_at)
                             RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW) AS call_load
    FROM (SELECT DISTINCT response_id, worker_ip, fetched_at FROM api_responses)
    WHERE worker_ip IS NOT NULL
)
SELECT worker_ip, fetched_at::DATE AS call_date, count(*) AS calls, max(call_load) AS peak_load,
       first(fetched_at ORDER BY call_load DESC, fetched_at) AS peak_at,
       count(*) FILTER (call_load > 33) AS calls_over_limit
FROM loads GROUP BY ALL
