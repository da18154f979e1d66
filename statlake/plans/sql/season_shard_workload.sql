WITH
-- include: game_requests
,
shards AS (
    SELECT endpoint_name,
           ((y - 1996) // ceil(30 / greatest(coalesce(shard_count, 1), 1))::INT + 1)::INT
               AS shard_no,
           min(y) AS since, max(y) AS until
    FROM game_endpoints, range(1996, 2026) AS years(y) WHERE is_core GROUP BY ALL
),
counted AS (
    SELECT s.*, count(game_id) AS games, count(*) FILTER (NOT in_primary) AS missing_games
    FROM shards s LEFT JOIN game_requests r
        ON r.endpoint_name = s.endpoint_name AND r.start_year BETWEEN since AND until
    GROUP BY ALL
),
latency AS (
    SELECT endpoint_name, avg(elapsed_ms) / 1000 AS mean_seconds
    FROM (SELECT DISTINCT * FROM api_responses) GROUP BY ALL
)
SELECT endpoint_name, shard_no, since || '-' || right((since + 1)::VARCHAR, 2) AS since_season,
       until || '-' || right((until + 1)::VARCHAR, 2) AS until_season, games, missing_games,
       missing_games * (1.8 + coalesce(mean_seconds, 0)) / 3600 AS estimated_hours,
       estimated_hours > 24 AS over_limit
FROM counted LEFT JOIN latency USING (endpoint_name)
