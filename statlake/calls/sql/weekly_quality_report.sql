WITH
-- include: replies
,
classed AS (
    SELECT *, date_trunc('week', fetched_at)::DATE AS week_start,
           CASE WHEN error_message IS NOT NULL THEN 'error' WHEN NOT readable THEN 'unreadable'
                WHEN NOT has_data THEN 'empty' ELSE 'good' END AS class
    FROM replies
    JOIN (SELECT response_id, count(*) AS copies
        FROM api_responses GROUP BY ALL) USING (response_id)
)
SELECT week_start, endpoint_name, count(*) AS calls, count(*) FILTER (class = 'error') AS errors,
       count(*) FILTER (class = 'unreadable') AS unreadable,
       count(*) FILTER (class = 'empty') AS empty_replies, count(*) FILTER (class = 'good') AS good,
       sum(if(class = 'good', all_rows, 0))::BIGINT AS data_rows,
       count(*) FILTER (landed_at > fetched_at + INTERVAL 1 HOUR) AS late_calls,
       (sum(copies) - calls)::BIGINT AS repeated_rows, 100 * good / calls AS good_pct,
       good_pct >= 99.5 AS meets_target
FROM classed GROUP BY GROUPING SETS ((week_start, endpoint_name), (week_start))
