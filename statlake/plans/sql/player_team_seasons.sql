SELECT league_name, player_id, team_id, season, count(DISTINCT game_id) AS games,
       EXISTS (FROM keyed_stats k
               WHERE k.endpoint_name = 'PlayerShotMotion' AND k.dataset = 'a'
                 AND k.league_name = l.league_name AND k.player_id = l.player_id
                 AND k.team_id = l.team_id AND k.season = l.season) AS collected
FROM player_game_logs l
WHERE player_id IS NOT NULL AND team_id IS NOT NULL AND season IS NOT NULL
GROUP BY league_name, player_id, team_id, season
