WITH entries AS (
    SELECT DISTINCT league_name, player_id, game_date, game_id, team_id FROM player_game_logs
    WHERE COLUMNS(['player_id', 'game_date', 'game_id', 'team_id']) IS NOT NULL
),
moves AS (
    SELECT *, team_id IS DISTINCT FROM lag(team_id) OVER career AS moved FROM entries
    WINDOW career AS (PARTITION BY league_name, player_id ORDER BY game_date, game_id, team_id)
),
numbered AS (
    SELECT *, (count(*) FILTER (moved) OVER career)::INT AS stint_no FROM moves
    WINDOW career AS (PARTITION BY league_name, player_id ORDER BY game_date, game_id, team_id)
)
SELECT league_name, player_id, stint_no, team_id, min(game_date) AS first_date,
       max(game_date) AS last_date, count(*) AS games,
       lag(team_id) OVER (PARTITION BY league_name, player_id ORDER BY stint_no) AS previous_team_id
FROM numbered GROUP BY league_name, player_id, stint_no, team_id
