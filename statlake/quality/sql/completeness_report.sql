WITH
-- include: game_requests
,
master_rows AS (
    SELECT league_name, 'master_games' AS name FROM master_games
    UNION ALL SELECT league_name, 'master_players' FROM master_players
    UNION ALL SELECT league_name, 'master_teams' FROM master_teams
),
listed AS (SELECT DISTINCT league_name, game_id FROM master_games),
stored AS (SELECT DISTINCT league_name, endpoint_name, game_id FROM game_stats WHERE dataset = 'a'),
per_game AS (
    SELECT league_name, 'per_game' AS section, endpoint_name AS name,
           (SELECT count(*) FROM listed u WHERE u.league_name = l.league_name) AS universe,
           (SELECT count(*) FROM stored s
            WHERE s.league_name = l.league_name AND s.endpoint_name = e.endpoint_name) AS present,
           (SELECT count(*) FROM game_requests r
            WHERE r.league_name = l.league_name AND r.endpoint_name = e.endpoint_name
              AND NOT in_primary)
           + (SELECT count(*) FROM listed u
              WHERE u.league_name = l.league_name AND game_id IS NULL) AS missing
    FROM leagues l, game_endpoints e WHERE is_core
)
SELECT l.league_name, 'master' AS section, n.name, count(m.name) AS row_count
FROM leagues l JOIN (VALUES ('master_games'), ('master_players'), ('master_teams')) n(name) ON true
LEFT JOIN master_rows m ON m.league_name = l.league_name AND m.name = n.name
GROUP BY ALL
UNION ALL BY NAME
SELECT l.league_name, 'keyed' AS section, name, count(dataset) AS row_count,
       if(name = 'SeasonDuels', count(DISTINCT season),
          count(DISTINCT (team_id, season)) FILTER (dataset IS NOT NULL)) AS distinct_keys
FROM leagues l JOIN (VALUES ('SeasonDuels'), ('TeamSquad'), ('TeamSeasonLogs')) n(name) ON true
LEFT JOIN keyed_stats k ON k.league_name = l.league_name AND endpoint_name = name AND dataset = 'a'
GROUP BY l.league_name, name
UNION ALL BY NAME
SELECT *, CASE WHEN universe = 0 THEN 'EMPTY' WHEN missing = 0 THEN 'complete'
               ELSE 'gaps (' || 100 * present // universe || '%)' END AS verdict
FROM per_game
UNION ALL BY NAME
SELECT league_name, 'gated' AS section, endpoint_name AS name,
       if(league_name IN (SELECT league_name FROM player_game_logs), 'READY', 'BLOCKED') AS verdict
FROM leagues, endpoints WHERE combination_type = 'player_team_season'
