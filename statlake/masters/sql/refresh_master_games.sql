WITH
-- include: replies
,
-- include: listings
,
batch AS (
    SELECT game_id, league_name, p_season AS season, p_type AS season_type, game_date,
           figures[1] AS home_team_id, figures[2] AS away_team_id, figures[3] AS home_points,
           figures[4] AS away_points
    FROM listed_games
    LEFT JOIN (SELECT league_name, max(game_date) AS mark FROM master_games GROUP BY ALL)
        USING (league_name)
    WHERE mark IS NULL OR game_date > mark
    QUALIFY game_id IS NULL OR age = min(age) OVER (PARTITION BY league_name, game_id)
)
SELECT b.*, data_source, created_at, TIMESTAMP '2026-03-01' AS updated_at
FROM master_games JOIN batch b USING (league_name, game_id)
UNION ALL SELECT *, 'stats_api', TIMESTAMP '2026-03-01', TIMESTAMP '2026-03-01'
FROM batch ANTI JOIN master_games USING (league_name, game_id)
UNION ALL SELECT * EXCLUDE (season_id, matchup, collection_run_id)
FROM master_games ANTI JOIN batch USING (league_name, game_id)
