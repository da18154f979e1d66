WITH
-- include: seasons
,
league_wide AS (
    SELECT endpoint_name,
           list_transform(required_params, lambda p: regexp_replace(p, '_nullable$', '')) AS needs
    FROM endpoints
    WHERE master IS NULL AND list_contains(needs, 'season')
      AND NOT list_has_any(needs, ['game_id', 'player_id', 'team_id'])
)
SELECT e.endpoint_name, s.league_name, s.season, t.season_type,
       if(list_contains(needs, 'league_id'), s.league_id, NULL) AS league_id
FROM seasons s, league_wide e LEFT JOIN season_types t ON list_contains(needs, 'season_type')
WHERE NOT EXISTS (FROM keyed_stats k
                  WHERE k.dataset = 'a' AND k.endpoint_name = e.endpoint_name
                    AND k.league_name = s.league_name AND k.season = s.season
                    AND (t.season_type IS NULL OR k.season_type = t.season_type))
