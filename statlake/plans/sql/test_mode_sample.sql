WITH
-- include: seasons
,
games AS (
    SELECT DISTINCT league_name, game_id,
           dense_rank() OVER (PARTITION BY league_name ORDER BY game_id) AS n
    FROM master_games WHERE game_id IS NOT NULL
),
players AS (
    SELECT DISTINCT league_name, player_id,
           dense_rank() OVER (PARTITION BY league_name ORDER BY player_id) AS n
    FROM master_players WHERE player_id IS NOT NULL
),
teams AS (
    SELECT DISTINCT league_name, team_id,
           dense_rank() OVER (PARTITION BY league_name ORDER BY team_id) AS n
    FROM master_teams WHERE team_id IS NOT NULL
),
samples AS (
    SELECT league_name, 'game' AS kind, game_id FROM games WHERE n <= 10
    UNION BY NAME SELECT league_name, 'player' AS kind, player_id FROM players WHERE n <= 10
    UNION BY NAME SELECT league_name, 'team' AS kind, team_id FROM teams WHERE n <= 10
    UNION BY NAME SELECT league_name, 'player_season' AS kind, player_id, season
        FROM players JOIN seasons USING (league_name) WHERE n <= 5 AND start_year >= 2024
        QUALIFY row_number() OVER (PARTITION BY league_name ORDER BY player_id, season) <= 10
    UNION BY NAME SELECT league_name, 'team_season' AS kind, team_id, season
        FROM teams JOIN seasons USING (league_name) WHERE n <= 3 AND start_year >= 2024
    UNION BY NAME SELECT league_name, 'season_type' AS kind, season, season_type
        FROM seasons, season_types
        WHERE start_year >= 2025 AND season_type IN ('Regular Season', 'Playoffs')
    UNION BY NAME SELECT league_name, 'player_team_season' AS kind, player_id, team_id, season
        FROM player_game_logs WHERE COLUMNS(['player_id', 'team_id', 'season']) IS NOT NULL
        QUALIFY dense_rank() OVER (
            PARTITION BY league_name ORDER BY season DESC, player_id, team_id) <= 10
)
FROM samples SEMI JOIN leagues USING (league_name)
