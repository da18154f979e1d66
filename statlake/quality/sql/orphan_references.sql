WITH used AS (
    SELECT 'game_stats' AS table_name, league_name,
           unnest(['game_id', 'player_id', 'team_id']) AS column_name,
           unnest([game_id, player_id::VARCHAR, team_id::VARCHAR]) AS id_value FROM game_stats
    UNION ALL SELECT 'player_game_logs', league_name, unnest(['game_id', 'player_id', 'team_id']),
           unnest([game_id, player_id::VARCHAR, team_id::VARCHAR]) FROM player_game_logs
    UNION ALL SELECT 'keyed_stats', league_name, unnest(['player_id', 'team_id']),
           unnest([player_id, team_id])::VARCHAR FROM keyed_stats
    UNION ALL SELECT 'master_games', league_name, unnest(['home_team_id', 'away_team_id']),
           unnest([home_team_id, away_team_id])::VARCHAR FROM master_games
    UNION ALL SELECT 'master_players', league_name, 'team_id', team_id::VARCHAR FROM master_players
),
listed AS (
    SELECT 'game_id' AS kind, league_name, game_id AS id_value FROM master_games
    UNION SELECT 'player_id', league_name, player_id::VARCHAR FROM master_players
    UNION SELECT 'team_id', league_name, team_id::VARCHAR FROM master_teams
)
SELECT table_name, column_name, league_name, id_value, count(*) AS row_count
FROM used u ANTI JOIN listed m
    ON m.league_name = u.league_name AND m.id_value = u.id_value AND suffix(column_name, kind)
WHERE id_value IS NOT NULL GROUP BY ALL
