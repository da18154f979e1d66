WITH games AS (
    SELECT league_name, game_id,
           max(season) FILTER (regexp_full_match(season, '\d{4}(-\d\d)?')) AS season
    FROM master_games GROUP BY ALL
),
all_rows AS (
    SELECT 'game_stats' AS table_name, * FROM game_stats LEFT JOIN games USING (league_name, game_id)
    UNION ALL BY NAME SELECT 'keyed_stats' AS table_name, * FROM keyed_stats
    UNION ALL BY NAME SELECT 'player_game_logs' AS table_name, * FROM player_game_logs
)
SELECT table_name, league_name, endpoint_name,
       try_cast(regexp_extract(season, '^(\d{4})(-\d\d)?$', 1) AS INT) AS season_start_year,
       count(*) AS row_count, count(DISTINCT player_id) AS players, sum(points)::BIGINT AS points,
       max(data_collected_date) AS last_collected_at
FROM all_rows GROUP BY ALL
