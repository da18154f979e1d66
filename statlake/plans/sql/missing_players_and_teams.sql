WITH ids AS (
    SELECT league_name, player_id AS entity_id, 'player_id' AS id_column FROM master_players
    UNION SELECT league_name, team_id, 'team_id' FROM master_teams
)
SELECT e.endpoint_name, i.*,
       row_number() OVER (PARTITION BY e.endpoint_name, i.league_name ORDER BY entity_id DESC)
           AS work_rank
FROM endpoints e JOIN ids i ON e.required_params = [i.id_column]
WHERE entity_id IS NOT NULL
  AND NOT EXISTS (FROM keyed_stats s
                  WHERE s.endpoint_name = e.endpoint_name AND s.league_name = i.league_name
                    AND if(i.id_column = 'player_id', s.player_id, s.team_id) = entity_id)
  AND NOT EXISTS (FROM failed_api_calls f
                  WHERE f.endpoint_prefix = lower(i.league_name || '_' || e.endpoint_name)
                    AND f.id_column IN (i.id_column, replace(i.id_column, '_', ''))
                    AND f.id_value = entity_id::VARCHAR)
