SELECT DISTINCT endpoint_name, league_name, player_id, season,
       EXISTS (FROM failed_api_calls
               WHERE endpoint_prefix = lower(r.league_name || '_' || r.endpoint_name)
                 AND id_column = 'player_season_combinations'
                 AND id_value = r.player_id || '_' || r.season) AS failed
FROM (FROM endpoints, master_players) r
ANTI JOIN keyed_stats USING (endpoint_name, league_name, player_id, season)
WHERE required_params = ['player_id', 'season'] AND priority <> 'None'
  AND player_id IS NOT NULL AND season IS NOT NULL
