WITH
-- include: seasons
,
grid AS (
    SELECT endpoint_name, league_name, team_id, season
    FROM endpoints,
         (SELECT DISTINCT league_name, team_id FROM master_teams WHERE team_id IS NOT NULL)
         JOIN seasons USING (league_name)
    WHERE required_params = ['team_id', 'season']
)
SELECT *, (SELECT count(DISTINCT game_id) FROM master_games m
           WHERE m.league_name = g.league_name AND m.season = g.season
             AND g.team_id IN (m.home_team_id, m.away_team_id)) AS listed_games
FROM grid g
ANTI JOIN (FROM keyed_stats WHERE dataset = 'a') USING (endpoint_name, league_name, team_id, season)
