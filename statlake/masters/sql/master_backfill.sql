WITH
-- include: replies
,
-- include: listings
,
batch AS (
    SELECT 'teams' AS stage, league_name, team_id::VARCHAR AS key_text, age FROM listed_teams
    UNION ALL SELECT 'players', league_name, player_id || ' ' || p_season, age FROM listed_players
    UNION ALL SELECT 'games', league_name, game_id, age FROM listed_games
)
SELECT stage, league_name, count(age) AS batch_rows, count(age) - count(key_text) AS null_key_rows,
       null_key_rows + count(DISTINCT key_text) AS table_rows
FROM (SELECT unnest(['teams', 'players', 'games']) AS stage, league_name FROM leagues)
LEFT JOIN batch USING (stage, league_name)
GROUP BY stage, league_name
