WITH
-- include: seasons
,
rules AS (
    SELECT endpoint_name,
           list_transform(required_params, lambda p: regexp_replace(p, '_nullable$', '')) AS needs,
           CASE WHEN coalesce(len(needs), 0) = 0 THEN 'keyless'
                WHEN combination_type = 'player_team_season' THEN 'triple'
                WHEN 'game_id' IN needs THEN 'game'
                WHEN 'player_id' IN needs THEN 'player'
                WHEN 'team_id' IN needs THEN 'team'
                WHEN 'season' IN needs THEN 'season' END AS rule,
           list_contains(needs, 'season') AS by_season,
           list_contains(needs, 'season_type') AS by_type
    FROM endpoints WHERE master IS NULL AND priority <> 'None'
),
entities AS (
    SELECT 'keyless' AS rule, league_name FROM leagues
    UNION BY NAME SELECT 'season' AS rule, league_name FROM leagues
    UNION BY NAME SELECT 'game' AS rule, league_name, game_id FROM master_games
        WHERE game_id IS NOT NULL
    UNION BY NAME SELECT 'player' AS rule, league_name, player_id FROM master_players
        WHERE player_id IS NOT NULL
    UNION BY NAME SELECT 'team' AS rule, league_name, team_id FROM master_teams
        WHERE team_id IS NOT NULL
    UNION BY NAME SELECT 'triple' AS rule, league_name, player_id, team_id, season
        FROM player_game_logs
        WHERE player_id IS NOT NULL AND team_id IS NOT NULL AND season IS NOT NULL
),
requests AS (
    SELECT r.rule, e.league_name, r.endpoint_name, e.game_id, e.player_id, e.team_id,
           coalesce(e.season, s.season) AS season, t.season_type
    FROM rules r JOIN entities e USING (rule) SEMI JOIN leagues USING (league_name)
    LEFT JOIN seasons s
        ON s.league_name = e.league_name AND r.by_season AND r.rule IN ('player', 'team', 'season')
    LEFT JOIN season_types t ON r.by_type AND r.rule = 'season'
),
stored AS (FROM keyed_stats WHERE dataset = 'a'),
covered AS (
    SELECT league_name, endpoint_name, game_id FROM game_stats WHERE dataset = 'a'
    UNION BY NAME SELECT league_name, endpoint_name, player_id, team_id, season FROM stored
    UNION BY NAME SELECT league_name, endpoint_name, player_id, season FROM stored
    UNION BY NAME SELECT league_name, endpoint_name, player_id FROM stored
    UNION BY NAME SELECT league_name, endpoint_name, team_id, season FROM stored
    UNION BY NAME SELECT league_name, endpoint_name, team_id FROM stored
    UNION BY NAME SELECT league_name, endpoint_name, season FROM stored
    UNION BY NAME SELECT league_name, endpoint_name, season, season_type FROM stored
)
(SELECT * EXCLUDE (rule) FROM requests EXCEPT FROM covered)
UNION SELECT * EXCLUDE (rule) FROM requests WHERE rule = 'keyless'
