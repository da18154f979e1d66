SELECT 'master_games' AS table_name, league_name, count(*) AS row_count,
       count(DISTINCT game_id) AS distinct_ids, max(updated_at) AS last_updated_at,
       max(game_date)::TIMESTAMP AS high_water_mark
FROM master_games GROUP BY ALL
UNION ALL SELECT 'master_players', league_name, count(*), count(DISTINCT player_id),
                 max(updated_at), max(last_updated)
FROM master_players GROUP BY ALL
UNION ALL SELECT 'master_teams', league_name, count(*), count(DISTINCT team_id), max(updated_at),
                 max(last_updated)
FROM master_teams GROUP BY ALL
