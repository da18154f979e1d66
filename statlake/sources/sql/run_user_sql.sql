SELECT league_name, season, home_team_id AS team_id,
       (SELECT max(full_name) FROM master_teams t
        WHERE t.league_name = g.league_name AND t.team_id = g.home_team_id) AS full_name,
       count(DISTINCT game_id) AS home_games,
       count(DISTINCT game_id) FILTER (is_stored) AS stored_games
FROM (
    SELECT *, EXISTS (FROM game_stats s
                      WHERE s.endpoint_name = 'GameBoxBasicV3' AND s.dataset = 'a'
                        AND s.league_name = m.league_name AND s.game_id = m.game_id) AS is_stored
    FROM master_games m
) g
GROUP BY league_name, season, home_team_id
