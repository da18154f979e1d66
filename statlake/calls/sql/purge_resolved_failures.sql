WITH stored AS (
    SELECT lower(league_name || '_' || endpoint_name) AS endpoint_prefix,
           unnest(['game_id', 'gameid']) AS id_column, game_id AS id_value, true AS hit
    FROM game_stats
    UNION SELECT lower(league_name || '_' || endpoint_name),
           unnest(['player_id', 'playerid', 'team_id', 'teamid', 'player_season_combinations']),
           unnest([player_id, player_id, team_id, team_id]::VARCHAR[]
                  || [player_id || '_' || season]),
           true
    FROM keyed_stats
)
SELECT id, endpoint_prefix, id_column, id_value, hit IS NOT NULL AS resolved
FROM failed_api_calls LEFT JOIN stored USING (endpoint_prefix, id_column, id_value)
