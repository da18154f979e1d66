SELECT league_name, endpoint_name, params, count(DISTINCT response_id) AS approx_calls,
       (sum(count(DISTINCT response_id)) OVER ())::BIGINT AS total_calls
FROM api_responses WHERE attempt = 1 AND params IS NOT NULL
GROUP BY league_name, endpoint_name, params
QUALIFY approx_calls * 500 > total_calls
