WITH
-- include: replies
,
requests AS (
    SELECT league_name, endpoint_name, request_id, bool_or(has_data) AS answered,
           bool_or(attempt > 1) AS tried_again, bool_or(has_data AND attempt <= 1) AS at_once
    FROM replies GROUP BY ALL
)
SELECT league_name, endpoint_name, count(request_id) AS attempted,
       count(*) FILTER (answered) AS processed, count(*) FILTER (NOT answered) AS failed,
       count(*) FILTER (tried_again) AS retried,
       count(*) FILTER (answered AND NOT at_once) AS rescued,
       floor(1000 * processed / greatest(attempted, 1) + 0.5) / 10 AS success_rate
FROM (SELECT league_name, endpoint_name FROM leagues, endpoints)
FULL JOIN requests USING (league_name, endpoint_name)
GROUP BY league_name, endpoint_name
