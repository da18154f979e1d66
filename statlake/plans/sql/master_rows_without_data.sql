WITH master_rows AS (
    SELECT unnest(['GameBoxBasicV3', 'GameBoxWorkloadV3']) AS endpoint_name, league_name,
           game_id AS id_value, season
    FROM master_games
    UNION ALL SELECT 'PlayerCareer', league_name, player_id::VARCHAR, season FROM master_players
),
stored AS (
    SELECT endpoint_name, league_name, game_id AS id_value FROM game_stats
    WHERE dataset = 'a' AND endpoint_name <> 'PlayerCareer'
    UNION SELECT endpoint_name, league_name, player_id::VARCHAR FROM keyed_stats
    WHERE dataset = 'a' AND endpoint_name = 'PlayerCareer'
)
FROM master_rows m
WHERE id_value NOT IN (SELECT id_value FROM stored s
                       WHERE s.endpoint_name = m.endpoint_name AND s.league_name = m.league_name
                         AND s.id_value IS NOT NULL)
