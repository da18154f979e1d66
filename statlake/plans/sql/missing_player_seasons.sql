WITH
-- include: seasons
,
grid AS (
    SELECT endpoint_name, league_name, player_id, season, start_year
    FROM endpoints,
         (SELECT DISTINCT league_name, player_id FROM master_players WHERE player_id IS NOT NULL)
         JOIN seasons USING (league_name)
    WHERE required_params = ['player_id', 'season'] AND priority <> 'None'
)
SELECT *, EXISTS (FROM master_players m
                  WHERE m.league_name = g.league_name AND m.player_id = g.player_id
                    AND m.season = g.season) AS listed
FROM grid g
ANTI JOIN (FROM keyed_stats WHERE dataset = 'a')
    USING (endpoint_name, league_name, player_id, season)
