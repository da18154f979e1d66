WITH work AS (
-- include: plans.plan_missing_work
),
named AS (
    SELECT work.*,
           list_sort(list_distinct(list_concat(required_params, [
               s.param_name FOR s IN param_sources
               IF regexp_full_match(s.param_name, '(league_id|season)(_nullable)?')
           ]))) AS names,
           MAP {'league_id': league_id, 'game_id': game_id, 'season_type': season_type,
                'player_id': player_id::VARCHAR, 'team_id': team_id::VARCHAR,
                'season': coalesce(season, if(season_format = 'two_year', '2025-26', '2025'))
           } AS known
    FROM work JOIN endpoints USING (endpoint_name) JOIN leagues USING (league_name)
)
SELECT * EXCLUDE (names, known),
       coalesce([n || '=' || known[regexp_replace(n, '_nullable$', '')] FOR n IN names
                 IF known[regexp_replace(n, '_nullable$', '')] IS NOT NULL], []) AS request,
       coalesce([n FOR n IN names IF known[regexp_replace(n, '_nullable$', '')] IS NULL], [])
           AS unfilled
FROM named
