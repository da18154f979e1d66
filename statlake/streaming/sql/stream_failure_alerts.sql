WITH periods AS (
    SELECT DISTINCT response_id, worker_ip, fetched_at, error_message,
           time_bucket(INTERVAL 5 MINUTE, fetched_at) - to_minutes(unnest([0, 5])) AS window_start
    FROM api_responses WHERE worker_ip IS NOT NULL
)
SELECT worker_ip, window_start, window_start + INTERVAL 10 MINUTE AS window_end, count(*) AS calls,
       count(error_message) AS failures,
       left(last(error_message ORDER BY fetched_at, response_id)
                FILTER (error_message IS NOT NULL), 60) AS last_error
FROM periods GROUP BY worker_ip, window_start HAVING calls >= 5 AND failures >= calls / 2
