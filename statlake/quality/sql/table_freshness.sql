WITH
-- include: game_requests
,
stored AS (FROM game_stats UNION ALL BY NAME FROM keyed_stats)
SELECT league_name, endpoint_name, dataset, count(*) AS row_count,
       max(data_collected_date) AS last_collected_at,
       epoch(TIMESTAMP '2026-03-01' - last_collected_at) / 3600 AS age_hours,
       max(game_date) AS newest_game_date,
       ((SELECT max(game_date) FROM master_games m WHERE m.league_name = s.league_name)
        - newest_game_date)::INT AS lag_days
FROM stored s LEFT JOIN games USING (league_name, game_id)
GROUP BY league_name, endpoint_name, dataset
