WITH
-- include: replies
SELECT league_name, endpoint_name, suffix, count(DISTINCT response_id) AS responses,
       sum(row_count)::BIGINT AS row_count, min(fetched_at) AS first_collected_at,
       max(fetched_at) AS last_collected_at
FROM datasets WHERE row_count > 0 GROUP BY ALL
