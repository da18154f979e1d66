WITH ids AS (
    SELECT 'from_mastergames' AS source, league_name, game_id AS id_value FROM master_games
    UNION SELECT 'from_masterplayers', league_name, player_id::VARCHAR FROM master_players
    UNION SELECT 'from_masterteams', league_name, team_id::VARCHAR FROM master_teams
),
stored AS (
    SELECT 'from_mastergames' AS source, endpoint_name, league_name, game_id AS id_value
    FROM game_stats
    UNION SELECT 'from_masterplayers', endpoint_name, league_name, player_id::VARCHAR
    FROM keyed_stats
    UNION SELECT 'from_masterteams', endpoint_name, league_name, team_id::VARCHAR FROM keyed_stats
),
driven AS (
    SELECT endpoint_name,
           list_filter(param_sources, lambda p: p.param_name || p.param_source IS NOT NULL)
               AS known,
           list_filter(known, lambda p: p.param_source IN
               ('from_mastergames', 'from_masterplayers', 'from_masterteams')) AS from_masters,
           from_masters[1].param_source AS source
    FROM endpoints WHERE len(from_masters) = 1
)
SELECT endpoint_name, league_name, id_value,
       list_filter(list_transform(known, lambda p: p.param_name || '=' || CASE p.param_source
           WHEN source THEN id_value
           WHEN 'current_season' THEN if(season_format = 'two_year', '2025-26', '2025')
           WHEN 'dynamic_date_range' THEN
               CASE WHEN p.param_name ILIKE '%from%' THEN '2026-01-30'
                    WHEN p.param_name ILIKE '%to%' THEN '2026-03-01' END
           ELSE p.param_source END), lambda entry: entry IS NOT NULL) AS request
FROM driven JOIN ids USING (source) JOIN leagues USING (league_name)
ANTI JOIN stored USING (source, endpoint_name, league_name, id_value)
WHERE id_value IS NOT NULL
