WITH
-- include: game_requests
,
firsts AS (
    SELECT league_name, endpoint_name, game_id, min(data_collected_date)::DATE AS collected_on
    FROM game_stats SEMI JOIN games USING (league_name, game_id) WHERE dataset = 'a' GROUP BY ALL
),
days AS (
    SELECT league_name, endpoint_name, collected_on, count(*) AS new_games,
           sum(count(*)) OVER (PARTITION BY league_name, endpoint_name
                               ORDER BY collected_on)::BIGINT AS covered_games
    FROM firsts WHERE collected_on IS NOT NULL GROUP BY league_name, endpoint_name, collected_on
)
SELECT days.*, size - covered_games AS remaining_games, 100 * covered_games / size AS covered_pct
FROM days JOIN (SELECT league_name, count(*) AS size FROM games GROUP BY ALL) USING (league_name)
